"""Tests for cases the SQL comparison does not cover: non-default parameters, long chains and large lists."""

from random import Random

import pytest
from pyspark.sql import functions as F

from paysieve import RuleConfig
from paysieve.operators import evaluation
from paysieve.operators.casework import throttle_alerts
from paysieve.operators.geography import flag_watchlisted
from paysieve.operators.networks import connected_components
from paysieve.operators.spikes import compute_spike_free_averages, with_prior_average
from paysieve.sources.datasets import EVENTS, RULE_SETTINGS, WATCHLIST
from tests.support import timestamp_at, make_event, frame, collect_sorted_rows


def test_long_chain_forms_one_connected_component(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), (500, 501), (501, 500), (900, 900)]
    components = connected_components(spark.sql(f"VALUES {', '.join(map(str, edges))}"))
    assert collect_sorted_rows(components) == [
        *((node, 0) for node in range(200)),
        (500, 500),
        (501, 500),
    ]


def test_suppressed_alerts_do_not_extend_cooldown(spark):
    events = [
        make_event(country="NG", event_time=timestamp_at(minute))
        for minute in (0, 0, 59, 60, 119, 121)
    ]
    sent_alerts = throttle_alerts(frame(spark, events))
    assert collect_sorted_rows(sent_alerts, "event_time", "suppressed_count") == [
        (timestamp_at(0), 2),
        (timestamp_at(60), 1),
        (timestamp_at(121), 0),
    ]


def test_spike_free_average_excludes_spikes_masked_by_larger_ones(spark):
    events = [
        make_event(amount=amount) for amount in [1.0] * 10 + [50.0, 50.0, 10_000.0]
    ]
    assert collect_sorted_rows(compute_spike_free_averages(frame(spark, events))) == [
        ("ann", 10, 3, 1.0, 2)
    ]


@pytest.mark.parametrize(
    "multiplier, earlier, at_limit, above",
    [(3.0, 0.7, 2.1, 2.11), (2.5, 0.01, 0.02, 0.03), (1.1, 10.0, 11.0, 11.01)],
)
def test_prior_average_spike_threshold_is_exact_to_the_cent(
    spark, multiplier, earlier, at_limit, above
):
    events = [
        make_event(amount=earlier),
        *(
            make_event(amount=amount, event_time=timestamp_at(1))
            for amount in (at_limit, above)
        ),
    ]
    flagged = with_prior_average(
        frame(spark, events), RuleConfig(amount_spike_multiplier=multiplier)
    )
    assert collect_sorted_rows(flagged, "amount", "spike_flag") == [
        (earlier, False),
        (at_limit, False),
        (above, True),
    ]


def test_watchlist_flags_match_with_and_without_broadcast(spark, awkward_dir):
    events = EVENTS.read(spark, awkward_dir).select(
        "transaction_id", "country", "event_time"
    )
    watchlist = WATCHLIST.read(spark, awkward_dir)
    assert collect_sorted_rows(
        flag_watchlisted(events, watchlist, max_broadcast=0)
    ) == collect_sorted_rows(flag_watchlisted(events, watchlist))


@pytest.mark.parametrize("values_per_scan", [16, evaluation.VALUES_PER_SCAN])
def test_backtest_supports_any_number_of_candidates(spark, values_per_scan):
    candidates = range(20)
    settings = [
        {"setting_id": threshold, "high_amount_threshold": float(threshold)}
        for threshold in candidates
    ]
    events = frame(spark, [make_event(amount=float(amount)) for amount in range(21)])
    report = evaluation.backtest(
        events, frame(spark, settings, RULE_SETTINGS.schema), values_per_scan
    )
    counts = collect_sorted_rows(report, "rule_name", "setting_id", "alert_count")
    assert len(counts) == 4 * len(candidates)
    assert [row for row in counts if row[2]] == [
        *(("high_amount", threshold, 20 - threshold) for threshold in candidates),
        *(("velocity_fraud", threshold, 1) for threshold in candidates),
    ]


@pytest.mark.parametrize(
    "rows, minutes",
    [(20_000, [1, 5]), (80_000, [1, 5]), (20_000, [1, 2, 3, 5, 7, 10, 15, 60])],
)
def test_backtest_windows_per_task_stay_bounded_with_more_rows_and_durations(
    spark, monkeypatch, rows, minutes
):
    monkeypatch.setattr(evaluation, "_WINDOWS_PER_TASK", 4000, raising=False)
    hourly_events = spark.range(rows).select(
        F.floor(F.col("id") / 4).cast("string").alias("user_id"),
        F.timestamp_seconds(F.col("id") * 3600).alias("event_time"),
        F.lit(False).alias("is_fraud"),
    )
    windows = evaluation._aggregate_windows(hourly_events, minutes)
    windows_per_task = [
        count for _, count in windows.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(windows_per_task) == rows * len(minutes)
    assert max(windows_per_task) < 6000
