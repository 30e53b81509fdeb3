"""Tests that amounts beyond the decimal range are handled like any other, using exact fractions as the reference."""

import sys
from fractions import Fraction

import pytest

from paysieve import schemas
from paysieve.operators.dashboard import compute_fraud_losses
from paysieve.operators.skew import HOT_KEY_ROWS
from paysieve.operators.spikes import (
    compute_spike_free_averages,
    detect_trailing_spikes,
    with_prior_average,
)
from paysieve.plans.streams import spike_vs_running_average_stream
from paysieve.session import scoped_conf
from paysieve.sources.datasets import EVENTS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    add_parquet_file,
    make_event,
    frame,
    collect_sorted_rows,
)

HISTORIES = {
    "ann": [10.0, 10.0, 10.0, 10.0, 1e24, 100.0],
    "bob": [10.0, 1e300, 1e24, 10.0, 2e24, 10.0, 10.0, 10.0, 31.0, 9e24],
    "cy": [1e300, 1e24, -1e300, 2e24, 5.0],
    "di": [sys.float_info.max, sys.float_info.max, *[1.0] * 6, sys.float_info.max],
}
# Payments are two days apart, so a trailing 7-day window contains up to three prior payments.
PAYMENTS = [
    make_event(user_id=user, amount=amount, event_time=timestamp_at(days=2 * index))
    for user, amounts in HISTORIES.items()
    for index, amount in enumerate(amounts)
]


def mean(amounts):
    return sum(map(Fraction, amounts)) / len(amounts)


def compute_expected_spikes(remembered=100):
    return [
        (user, amount, len(prior_amounts), float(mean(prior_amounts)))
        for user, amounts in HISTORIES.items()
        for index, amount in enumerate(amounts)
        if (prior_amounts := amounts[:index][-remembered:])
        and amount > 3 * mean(prior_amounts)
    ]


def test_prior_average_handles_oversized_amounts(spark):
    spikes = with_prior_average(frame(spark, PAYMENTS)).filter("spike_flag")
    assert_same_rows(
        collect_sorted_rows(spikes, "user_id", "amount", "prior_count", "prior_avg"),
        compute_expected_spikes(),
    )


def test_trailing_average_handles_oversized_amounts(spark):
    spikes = detect_trailing_spikes(frame(spark, PAYMENTS))
    assert_same_rows(
        collect_sorted_rows(
            spikes, "user_id", "amount", "trailing_count", "trailing_avg"
        ),
        compute_expected_spikes(remembered=3),
    )


def test_streaming_running_average_handles_oversized_amounts(spark, tmp_path):
    for is_first_batch in (True, False):
        batch = [
            row
            for row in PAYMENTS
            if (row["received_at"] < timestamp_at(days=5)) == is_first_batch
        ]
        add_parquet_file(EVENTS.path(tmp_path), batch, EVENTS.schema)
        spikes = spike_vs_running_average_stream(
            spark, tmp_path, work_dir=tmp_path / "work"
        )
    assert_same_rows(
        collect_sorted_rows(spikes, "user_id", "amount", "prior_count", "prior_avg"),
        compute_expected_spikes(),
    )


@pytest.mark.parametrize("hot_key_rows", [100, 2], ids=["in one walk", "pass by pass"])
def test_spike_free_averages_handle_oversized_amounts(spark, hot_key_rows):
    def compute_expected_row(user):
        inliers = positive_amounts = [
            amount for amount in HISTORIES[user] if amount > 0
        ]
        passes = 0
        while (
            remaining := [amount for amount in inliers if amount <= 3 * mean(inliers)]
        ) != inliers:
            inliers, passes = remaining, passes + 1
        return (
            user,
            len(inliers),
            len(positive_amounts) - len(inliers),
            float(mean(inliers)),
            passes,
        )

    with scoped_conf(spark, {HOT_KEY_ROWS: str(hot_key_rows)}):
        assert_same_rows(
            collect_sorted_rows(compute_spike_free_averages(frame(spark, PAYMENTS))),
            map(compute_expected_row, HISTORIES),
        )


def test_fraud_losses_handle_oversized_amounts(spark):
    fraud_events = [
        make_event(amount=amount, is_fraud=True) for amount in (0.1, 0.2, 1e24, 1e300)
    ]
    losses = compute_fraud_losses(
        frame(spark, fraud_events), frame(spark, [], schemas.FRAUD_REPORT)
    )
    assert collect_sorted_rows(
        losses, "caught_amount", "missed_amount", "held_up_amount"
    ) == [(1e300, 0.3, 0.0)]
