"""Velocity rules that detect many payments within a short period.

Rows without an event time are skipped, duplicates are counted, and null user IDs are grouped as one user.
Windows are half-open and aligned to the epoch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.times import (
    HOUR,
    explode_window_deltas,
    floor_time,
    format_interval,
    add_micros,
    add_duration,
    get_watermark_offset,
    with_watermark,
)
from paysieve.functions.values import finite_or_null, sum_money, present
from paysieve.operators.rules import HIGH
from paysieve.operators.running import (
    TiePolicy,
    sum_agg,
    with_running_aggregates,
    with_group_aggregates,
)
from paysieve.session import materialize

VELOCITY_RULE = "velocity_fraud"
VELOCITY_SEVERITY = HIGH
VELOCITY_COLUMNS = ("user_id", "transaction_count", "window_start", "window_end")


def window_start(rules: RuleConfig = DEFAULT_RULES) -> Column:
    """Return the start of the row's velocity window, or null if the event time is missing."""
    return floor_time("event_time", rules.velocity_window).alias("window_start")


def detect_velocity_windows(
    events: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    slide: timedelta | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return per-user windows whose transaction count exceeds the threshold, with any extra ``aggregates``.

    Pass ``slide`` to use sliding windows that start at that interval. When streaming, a window is emitted
    and its state evicted once the watermark passes its end; rows that arrive after that are dropped.
    """
    slide_duration = slide or rules.velocity_window
    offset_micros = get_watermark_offset(slide_duration) if events.isStreaming else 0
    return (
        with_watermark(events, "event_time", rules.velocity_watermark, offset_micros)
        .groupBy(
            "user_id",
            F.window(
                "event_time",
                format_interval(rules.velocity_window),
                format_interval(slide_duration),
            ),
        )
        .agg(
            F.count("*").alias("transaction_count"),
            *(column.alias(name) for name, column in aggregates.items()),
        )
        .filter(F.col("transaction_count") > rules.velocity_threshold)
        .withColumns(
            {
                "window_start": add_micros("window.start", -offset_micros),
                "window_end": add_micros("window.end", -offset_micros),
            }
        )
        .select(*VELOCITY_COLUMNS, *aggregates)
    )


def detect_burst_sessions(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return session windows of any duration whose transaction count exceeds the threshold.

    A session continues while a user's payments are at most ``rules.velocity_window`` apart, and ends
    that long after the last payment.
    """
    offset_micros = get_watermark_offset() if events.isStreaming else 0
    return (
        with_watermark(events, "event_time", rules.velocity_watermark, offset_micros)
        .groupBy(
            "user_id",
            F.session_window("event_time", format_interval(rules.velocity_window)),
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.max(finite_or_null("amount")).alias("max_amount"),
        )
        .filter(F.col("transaction_count") > rules.velocity_threshold)
        .select(
            "user_id",
            add_micros("session_window.start", -offset_micros).alias("session_start"),
            add_micros("session_window.end", -offset_micros).alias("session_end"),
            "transaction_count",
            "max_amount",
        )
    )


def recount_windows(events: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Recompute velocity alert windows from historical events, and count the on-time rows in each.

    A row is on time if it was received before its window's end plus the watermark delay.
    """
    is_on_time = F.col("received_at") < add_duration(
        "window_start", rules.velocity_window + rules.velocity_watermark
    )
    return (
        events.filter(present("event_time"))
        .select("user_id", "received_at", window_start(rules))
        .groupBy("user_id", "window_start")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(is_on_time).alias("on_time_count"),
        )
        .filter(F.col("transaction_count") > rules.velocity_threshold)
        .withColumn("window_end", add_duration("window_start", rules.velocity_window))
        .select(*VELOCITY_COLUMNS, "on_time_count")
    )


def get_velocity_alert_transactions(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the transactions in velocity alert windows, each with its alert's ``window_start`` and count."""
    windowed_df = events.filter(present("event_time")).select("*", window_start(rules))
    counts_df = with_group_aggregates(
        windowed_df,
        ["user_id", "window_start"],
        {"transaction_count": sum_agg(F.lit(1))},
    )
    return counts_df.filter(F.col("transaction_count") > rules.velocity_threshold)


def detect_trailing_velocity(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return rows where the user's count in the trailing window ending at that row exceeds the threshold.

    Adds ``trailing_count`` and ``missed_by_fixed_window``, which is true if the row's tumbling window
    raises no alert. Both come from one pass of running sums per user: a payment contributes +1 at its
    event time and -1 one window length later, and alert windows are tracked the same way.
    """
    valid_df = events.filter(present("event_time"))
    payment_deltas_df = valid_df.select(
        "*", explode_window_deltas("event_time", rules.velocity_window)
    )
    alerts_df = materialize(
        detect_velocity_windows(valid_df, rules).select("user_id", "window_start")
    )
    alert_deltas_df = alerts_df.select(
        "user_id", explode_window_deltas("window_start", rules.velocity_window)
    )
    deltas_df = payment_deltas_df.unionByName(
        alert_deltas_df.withColumnRenamed("_step", "_opens"), allowMissingColumns=True
    )
    aggs = {
        "trailing_count": sum_agg(F.col("_step")),
        "_open_alerts": sum_agg(F.coalesce("_opens", F.lit(0))),
    }
    return (
        with_running_aggregates(
            deltas_df, ["user_id"], F.col("_at"), aggs, TiePolicy.INCLUDE
        )
        .filter(
            (F.col("_step") == 1) & (F.col("trailing_count") > rules.velocity_threshold)
        )
        .select(
            *events.columns,
            "trailing_count",
            (F.col("_open_alerts") == 0).alias("missed_by_fixed_window"),
        )
    )


def detect_split_payments(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Detect a user's payments to one merchant in one window that exceed the amount threshold only in total.

    Payments are deduplicated by transaction ID, keeping the largest amount, so retries are not double-counted.
    """
    group_keys = ["user_id", "merchant_id", "window_start"]
    amount = F.col("amount")
    return (
        events.filter(present("user_id", "merchant_id", "event_time"))
        .filter((amount > 0) & (amount <= rules.high_amount_threshold))
        .groupBy("user_id", "merchant_id", window_start(rules), "transaction_id")
        .agg(F.max(amount).alias("amount"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("payment_count"), sum_money(amount).alias("total_amount")
        )
        .filter(F.col("total_amount") > rules.high_amount_threshold)
    )


def detect_card_testing(
    events: DataFrame,
    max_probe_amount: float = 10.0,
    min_merchants: int = 3,
    window: timedelta = HOUR,
) -> DataFrame:
    """Detect windows in which a user makes small payments at many merchants, a sign of card testing.

    A merchant counts as probed if none of the user's positive amounts there exceeds ``max_probe_amount``.
    More than half of the window's merchants must be probed, to avoid flagging accounts that are just busy.
    """
    is_probed = F.col("largest") <= max_probe_amount
    return (
        events.filter(
            present("user_id", "merchant_id", "event_time") & (F.col("amount") > 0)
        )
        .groupBy(
            "user_id",
            floor_time("event_time", window).alias("window_start"),
            "merchant_id",
        )
        .agg(F.max("amount").alias("largest"))
        .groupBy("user_id", "window_start")
        .agg(
            F.count("*").alias("merchant_count"),
            F.count_if(is_probed).alias("probed_count"),
        )
        .filter(
            (F.col("probed_count") >= min_merchants)
            & (F.col("probed_count") * 2 > F.col("merchant_count"))
        )
    )
