"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date, timedelta

import pytest

from paysieve import RuleConfig, schemas
from paysieve.operators.audit import measure_partition_skew
from paysieve.operators.casework import group_alerts_into_cases
from paysieve.operators.dashboard import compute_amount_drift, compute_fraud_losses
from paysieve.operators.evaluation import evaluate_watermark_delays
from paysieve.operators.labels import compute_verdict_delays
from paysieve.operators.mining import rule_candidates
from paysieve.operators.networks import propagate_risk
from tests.support import timestamp_at, make_event, frame, collect_sorted_rows

MONDAY = date(2025, 3, 3)


def reports(spark, *verdicts):
    columns = "report_id", "transaction_id", "is_fraud", "reported_at"
    rows = [
        dict(zip(columns, (report_id, *verdict)))
        for report_id, verdict in enumerate(verdicts)
    ]
    return frame(spark, rows, schemas.FRAUD_REPORT)


def test_fraud_losses_deduplicate_events_and_prefer_verdict_over_label(spark):
    events = [
        *[make_event(transaction_id="caught", amount=2000.0, is_fraud=True)] * 2,
        make_event(transaction_id="missed", amount=30.0),
        make_event(transaction_id="cleared", amount=7.5, country="NG", is_fraud=True),
        make_event(transaction_id="refund", amount=-5.0, is_fraud=True),
    ]
    reports_df = reports(
        spark, ("missed", True, timestamp_at(1)), ("cleared", False, timestamp_at(1))
    )
    assert collect_sorted_rows(
        compute_fraud_losses(frame(spark, events), reports_df)
    ) == [(MONDAY, "USD", 2000.0, 30.0, 7.5)]


def test_verdict_delays_use_first_report_time_and_latest_verdict(spark):
    events_df = frame(
        spark, [make_event(transaction_id=transaction_id) for transaction_id in "abc"]
    )
    reports_df = reports(
        spark,
        ("a", True, timestamp_at(hours=47)),
        ("a", False, timestamp_at(days=9)),
        ("b", True, timestamp_at(days=-1)),
        ("c", None, timestamp_at()),
    )
    assert collect_sorted_rows(compute_verdict_delays(events_df, reports_df)) == [
        (0, 1, 1, 0),
        (1, 1, 0, 1),
    ]


def test_partition_skew_counts_null_keys_as_messages_but_not_as_keys(spark):
    keys_by_partition = {0: [b"bob", b"bob", b"ann", b"ann", *[None] * 4], 1: [None]}
    rows = [
        {"topic_partition": partition, "msg_key": key}
        for partition, keys in keys_by_partition.items()
        for key in keys
    ]
    skew_df = measure_partition_skew(frame(spark, rows, schemas.MESSAGE))
    assert collect_sorted_rows(skew_df) == [
        (0, 8, 2, "ann", 0.25),
        (1, 1, 0, None, None),
    ]


def test_risk_propagates_one_merchant_hop_per_iteration(spark):
    transactions = [
        ("ann", "x", True),
        ("bob", "x", False),
        ("bob", "y", False),
        ("cy", "y", False),
    ]
    events_df = frame(
        spark,
        [
            make_event(user_id=user_id, merchant_id=merchant_id, is_fraud=is_fraud)
            for user_id, merchant_id, is_fraud in transactions
        ],
    )
    # Iteration 1: merchant risks are 1/2 and 0, user risks 3/4, 1/8 and 0. Iteration 2: merchant risks are 7/16 and 1/16.
    risk_scores = collect_sorted_rows(
        propagate_risk(events_df, iterations=2), "user_id", "risk"
    )
    assert risk_scores == [("ann", 23 / 32), ("bob", 1 / 8), ("cy", 1 / 32)]


def test_short_watermark_delay_misses_alert_when_sixth_event_is_late(spark):
    events = [
        *[make_event()] * 5,
        make_event(user_id="bob", event_time=timestamp_at(10)),
        make_event(received_at=timestamp_at(11)),
    ]
    evaluation_df = evaluate_watermark_delays(
        frame(spark, events), allowance_minutes=(5, 6)
    )
    assert collect_sorted_rows(evaluation_df) == [(5, 1, 0, 1), (6, 0, 1, 0)]


def test_drift_is_measured_against_the_first_week(spark):
    events = [make_event(amount=5.0)] * 2 + [
        make_event(amount=50.0, event_time=timestamp_at(days=7))
    ] * 2
    # With add-one smoothing, the bin proportions shift from 3/4 and 1/4 to 1/4 and 3/4.
    weekly_drift = collect_sorted_rows(
        compute_amount_drift(frame(spark, events), bounds=[10]), "week_start", "drift"
    )
    assert weekly_drift == [
        (MONDAY, 0.0),
        (date(2025, 3, 10), pytest.approx(math.log(3))),
    ]


@pytest.mark.parametrize(
    "window, cases",
    [
        (
            5,
            [
                (0, 65, 3, "geo_anomaly,velocity_fraud", "HIGH"),
                (126, 126, 1, "geo_anomaly", "MEDIUM"),
            ],
        ),
        # Windows are epoch-aligned, so this one spans minute -60 to minute 120.
        (
            180,
            [
                (0, 0, 1, "geo_anomaly", "MEDIUM"),
                (65, 126, 3, "geo_anomaly,velocity_fraud", "HIGH"),
            ],
        ),
    ],
)
def test_velocity_alert_is_assigned_to_case_by_window_end(spark, window, cases):
    events = [make_event()] * 5 + [
        make_event(country="NG", event_time=timestamp_at(minute))
        for minute in (0, 65, 126)
    ]
    cases_df = group_alerts_into_cases(
        frame(spark, events), RuleConfig(velocity_window=timedelta(minutes=window))
    )
    assert collect_sorted_rows(cases_df) == [
        ("ann", timestamp_at(start), timestamp_at(end), *rest)
        for start, end, *rest in cases
    ]


def test_rule_candidates_include_only_minimal_qualifying_combination(spark):
    fraud_events = [make_event(merchant_id="m", country="FR", is_fraud=True)] * 3
    legitimate_events = [make_event(merchant_id="m"), make_event(country="FR")] * 10
    holdout_events = [
        make_event(
            merchant_id="m",
            country="FR",
            received_at=timestamp_at(days=2),
            is_fraud=label,
        )
        for label in (True, False)
    ]
    candidates_df = rule_candidates(
        frame(spark, fraud_events + legitimate_events + holdout_events),
        test_from=timestamp_at(days=1),
    )
    assert collect_sorted_rows(candidates_df) == [(None, "m", "FR", None, 3, 3, 2, 1)]
