"""Unit tests for the four fraud rules and their alerts."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from paysieve import RuleConfig
from paysieve.operators.alerts import build_row_alerts, unified_alerts
from paysieve.operators.rules import (
    FLAG_COLUMNS,
    flag_amount_spike,
    flag_high_amount,
    flag_risky_country,
    flag_transactions,
)
from paysieve.operators.velocity import (
    detect_burst_sessions,
    detect_card_testing,
    detect_split_payments,
    detect_trailing_velocity,
    detect_velocity_windows,
)
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    collect_sorted_column,
    make_event,
    frame,
    collect_sorted_rows,
)


def make_payments(minutes, **fields):
    return [make_event(event_time=timestamp_at(minute), **fields) for minute in minutes]


@pytest.mark.parametrize(
    "amount, flagged",
    [
        (1500.0, True),
        (1000.01, True),
        (NAN, True),
        (1000.0, False),
        (200.0, False),
        (None, False),
    ],
)
def test_high_amount(spark, amount, flagged):
    result = flag_high_amount(frame(spark, [make_event(amount=amount)]))
    assert collect_sorted_rows(result, "fraud_flag", "fraud_reason") == [
        (flagged, "high_amount" if flagged else None)
    ]


@pytest.mark.parametrize(
    "country, flagged",
    [
        ("NG", True),
        ("IR", True),
        ("IN", False),
        ("ng", False),
        (" NG", False),
        (None, False),
    ],
)
def test_risky_country(spark, country, flagged):
    result = flag_risky_country(frame(spark, [make_event(country=country)]))
    assert collect_sorted_rows(result, "geo_flag", "geo_reason") == [
        (flagged, "high_risk_country" if flagged else None)
    ]


@pytest.mark.parametrize(
    "amount, average, flagged",
    [
        (900.0, 90.0, True),
        (0.01, 0.0, True),
        (NAN, 90.0, True),
        (300.0, 150.0, False),
        (900.0, 300.0, False),
        (NAN, NAN, False),
        (900.0, None, False),
    ],
)
def test_amount_spike(spark, amount, average, flagged):
    result = flag_amount_spike(
        frame(spark, [make_event(amount=amount, user_avg_amount=average)])
    )
    reason = "amount_spike_3x_average" if flagged else None
    assert collect_sorted_rows(result, "amount_spike_flag", "amount_spike_reason") == [
        (flagged, reason)
    ]


def test_flags_can_be_recomputed_with_custom_config(spark):
    flagged_df = flag_transactions(
        frame(spark, [make_event(amount=60.0, user_avg_amount=50.0, country="NG")])
    )
    custom_rules = RuleConfig(
        high_amount_threshold=55, amount_spike_multiplier=1.1, geo_risk_countries=()
    )
    assert collect_sorted_rows(flagged_df, *FLAG_COLUMNS) == [(False, True, False)]
    assert collect_sorted_rows(
        flag_transactions(flagged_df, custom_rules), *FLAG_COLUMNS
    ) == [(True, False, True)]


def test_velocity_requires_count_above_threshold_per_user_and_window(spark):
    events = [
        *make_payments([0, 1, 2, 3, 4, 4.5], user_id="six"),
        *make_payments([0, 1, 2, 3, 4], user_id="five"),
        *make_payments([0, 1, 2], user_id="three"),
        *make_payments([0, 1, 2, 3, 4, 5], user_id="last one at the window's end"),
        *make_payments([7] * 6, user_id=None),
        *[make_event(user_id="untimed", event_time=None)] * 6,
    ]
    assert collect_sorted_rows(detect_velocity_windows(frame(spark, events))) == [
        (None, 6, timestamp_at(5), timestamp_at(10)),
        ("six", 6, timestamp_at(0), timestamp_at(5)),
    ]


def test_velocity_uses_custom_threshold_and_window(spark):
    rules = RuleConfig(velocity_threshold=1, velocity_window=timedelta(hours=1))
    assert collect_sorted_rows(
        detect_velocity_windows(frame(spark, make_payments([0, 59, 60])), rules)
    ) == [("ann", 2, timestamp_at(0), timestamp_at(60))]


def test_trailing_velocity_detects_burst_spanning_tumbling_windows(spark):
    result = detect_trailing_velocity(
        frame(spark, make_payments([1, 3, 4, 4, 5, 6, 7]))
    )
    assert collect_sorted_rows(
        result, "event_time", "trailing_count", "missed_by_fixed_window"
    ) == [(timestamp_at(7), 6, True)]


def test_gap_equal_to_window_duration_does_not_close_session(spark):
    sessions = detect_burst_sessions(
        frame(spark, make_payments([0, 5, 10, 15, 20, 25, 30.001]))
    )
    assert collect_sorted_rows(sessions) == [
        ("ann", timestamp_at(0), timestamp_at(30), 6, 50.0)
    ]


def test_split_payment_detection_ignores_duplicates(spark):
    duplicate_events = [make_event(user_id="bob", amount=600.0)] * 2
    split_events = [
        make_event(transaction_id="a", amount=600.0),
        make_event(transaction_id="b", amount=400.01),
    ]
    assert collect_sorted_rows(
        detect_split_payments(frame(spark, duplicate_events + split_events))
    ) == [("ann", "shop", timestamp_at(0), 2, 1000.01)]


def test_card_testing_detection_ignores_high_activity_account(spark):
    def make_purchases(user_id, amounts):
        return [
            make_event(user_id=user_id, merchant_id=f"shop{i}", amount=amount)
            for i, amount in enumerate(amounts)
        ]

    events = make_purchases("thief", [1.0, 2.0, 10.0, 900.0]) + make_purchases(
        "busy", [1.0] * 3 + [50.0] * 3
    )
    assert collect_sorted_rows(detect_card_testing(frame(spark, events))) == [
        ("thief", timestamp_at(0), 4, 3)
    ]


def test_unified_alerts_combines_all_four_rules(spark):
    events = [
        make_event(
            transaction_id="bad", amount=1500.0, user_avg_amount=200.0, country="NG"
        ),
        *make_payments([1] * 5),
    ]
    alerts = unified_alerts(frame(spark, events)).filter(
        F.col("triggered_at") == F.current_timestamp()
    )
    assert_same_rows(
        collect_sorted_rows(
            alerts,
            "rule_name",
            "severity",
            "transaction_id",
            "user_id",
            "window_start",
            "window_end",
        ),
        [
            ("high_amount", "HIGH", "bad", "ann", None, None),
            ("geo_anomaly", "MEDIUM", "bad", "ann", None, None),
            ("amount_spike", "HIGH", "bad", "ann", None, None),
            ("velocity_fraud", "HIGH", None, "ann", timestamp_at(0), timestamp_at(5)),
        ],
    )


def test_alert_ids_are_deterministic_and_unique_for_similar_keys(spark):
    similar_keys = [
        ("a", None),
        ("a", ""),
        ("a", "null"),
        ("a|b", "c"),
        ("a", "b|c"),
        ('a","b', "c"),
        ("a", 'b","c'),
    ]
    events = [
        make_event(
            transaction_id=transaction_id, user_id=user_id, amount=2000.0, country="RU"
        )
        for transaction_id, user_id in similar_keys
    ]
    alert_ids = collect_sorted_column(
        build_row_alerts(frame(spark, events)), "alert_id"
    )
    assert len(set(alert_ids) - {None}) == 2 * len(similar_keys)
    assert (
        collect_sorted_column(build_row_alerts(frame(spark, events[::-1])), "alert_id")
        == alert_ids
    )
