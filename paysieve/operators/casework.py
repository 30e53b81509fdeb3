"""Alert management for analysts: case grouping, notification throttling and daily rankings.

Rows without a user id or an event time are excluded; duplicate rows produce duplicate alerts.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.times import HOUR, to_micros, add_duration, utc_date
from paysieve.functions.values import present
from paysieve.operators.alerts import (
    SEVERITIES,
    total_alert_count,
    count_alerts_per_window,
    explode_rule_matches,
)
from paysieve.operators.rules import HIGH, MEDIUM
from paysieve.operators.running import (
    TiePolicy,
    min_agg,
    split_large_groups,
    sum_agg,
    with_running_aggregates,
)
from paysieve.operators.skew import salted_lookup_join
from paysieve.operators.velocity import VELOCITY_RULE
from paysieve.session import materialize

_THROTTLE_KEYS = ["user_id", "rule_name"]


def group_alerts_into_cases(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES, gap: timedelta = HOUR
) -> DataFrame:
    """Sessionize each user's alerts into cases in which consecutive alerts are at most ``gap`` apart.

    A velocity alert is timed at its window's end. Alerts within ``gap`` share a case, so they are
    pre-aggregated before sorting: the rows per user are bounded by the time range, regardless of volume.
    """
    if gap <= timedelta(0):
        raise ValueError("the gap between cases must be positive")
    user_window = Window.partitionBy("user_id").orderBy("first", "last")
    case_expiry = F.max(add_duration("last", gap)).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _preaggregate_alerts(events, rules, gap)
        .withColumn("opens_case", F.col("first") > case_expiry)
        .withColumn("case_number", F.count_if("opens_case").over(user_window))
        .groupBy("user_id", "case_number")
        .agg(
            F.min("first").alias("case_start"),
            F.max("last").alias("case_end"),
            F.sum(total_alert_count()).alias("alert_count"),
            F.concat_ws(
                ",", *(F.when(F.sum(name) > 0, name) for name in sorted(SEVERITIES))
            ).alias("rule_names"),
            F.when(F.sum(total_alert_count(HIGH)) > 0, HIGH)
            .otherwise(MEDIUM)
            .alias("severity"),
        )
        .drop("case_number")
    )


def _preaggregate_alerts(
    events: DataFrame, rules: RuleConfig, gap: timedelta
) -> DataFrame:
    """Count alerts in intervals no longer than ``gap``, with the ``first`` and ``last`` alert time of each."""
    summaries = count_alerts_per_window(events, rules)
    if gap < rules.velocity_window:
        velocity_counts = summaries.select(
            "user_id", "window_start", VELOCITY_RULE
        ).filter(F.col(VELOCITY_RULE) > 0)
        row_alert_counts = count_alerts_per_window(
            events, replace(rules, velocity_window=gap)
        ).drop(VELOCITY_RULE)
        summaries = (
            row_alert_counts.filter(present("first_flagged"))
            .unionByName(velocity_counts, True)
            .fillna(0, list(SEVERITIES))
        )
    velocity_time = F.when(
        F.col(VELOCITY_RULE) > 0, add_duration("window_start", rules.velocity_window)
    )
    return summaries.withColumns(
        {
            "first": F.least("first_flagged", velocity_time),
            "last": F.greatest("last_flagged", velocity_time),
        }
    )


def top_alerted_users(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` users by alert count per UTC day, breaking ties by high-severity count, then user id."""
    rank_window = Window.partitionBy("alert_date").orderBy(
        F.desc("alert_count"), F.desc("high_count"), "user_id"
    )
    return (
        count_alerts_per_window(events, rules)
        .groupBy(utc_date("window_start").alias("alert_date"), "user_id")
        .agg(
            F.sum(total_alert_count()).alias("alert_count"),
            F.sum(total_alert_count(HIGH)).alias("high_count"),
        )
        .select(
            "alert_date",
            F.row_number().over(rank_window).alias("user_rank"),
            "user_id",
            "alert_count",
            "high_count",
        )
        .filter(F.col("user_rank") <= top_n)
    )


def throttle_alerts(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES, cooldown: timedelta = HOUR
) -> DataFrame:
    """Return the row alerts to send, applying a ``cooldown`` per user and rule after each sent alert.

    ``suppressed_count`` is the number of alerts suppressed during that cooldown; they do not extend it.
    """
    if cooldown <= timedelta(0):
        raise ValueError("the pause must be positive")
    alerts = explode_rule_matches(
        events.filter(present("user_id", "event_time")), rules
    )
    alerts = alerts.select(
        *_THROTTLE_KEYS, F.unix_micros("event_time").alias("at"), "transaction_id"
    )
    small_groups, large_groups = split_large_groups(alerts, _THROTTLE_KEYS)
    sent = _throttle_sequentially(small_groups, to_micros(cooldown))
    if large_groups is not None:
        sent = sent.unionByName(
            _throttle_by_pointer_doubling(large_groups, to_micros(cooldown))
        )
    # Sent alerts are at least one cooldown apart, so the time range bounds the size of each window partition.
    next_remaining_count = F.lead("from_here_on", default=0).over(
        Window.partitionBy(*_THROTTLE_KEYS).orderBy("at")
    )
    return sent.select(
        *_THROTTLE_KEYS,
        F.timestamp_micros("at").alias("event_time"),
        "transaction_id",
        (F.col("from_here_on") - next_remaining_count - 1).alias("suppressed_count"),
    )


def _throttle_sequentially(alerts: DataFrame, cooldown_micros: int) -> DataFrame:
    """Select alerts to send in one pass per user and rule; ``from_here_on`` counts each alert and all later ones."""

    def with_remaining_count(alert: Column, index: Column) -> Column:
        return alert.withField("from_here_on", (F.size("alerts") - index).cast("long"))

    def append_unless_suppressed(sent: Column, alert: Column) -> Column:
        in_cooldown = (
            alert["at"] < F.try_element_at(sent, F.lit(-1))["at"] + cooldown_micros
        )
        return F.when(in_cooldown, sent).otherwise(F.array_append(sent, alert))

    return (
        alerts.groupBy(*_THROTTLE_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "transaction_id"))).alias(
                "alerts"
            )
        )
        .withColumn("alerts", F.transform("alerts", with_remaining_count))
        .select(
            *_THROTTLE_KEYS,
            F.inline(
                F.aggregate(
                    "alerts", F.array(F.get("alerts", 0)), append_unless_suppressed
                )
            ),
        )
    )


def _throttle_by_pointer_doubling(alerts: DataFrame, cooldown_micros: int) -> DataFrame:
    """Throttle like :func:`_throttle_sequentially`, using pointer doubling for groups too large for one task.

    Each timestamp points to the first one at least a cooldown later; the sent alerts form the pointer
    chain from the earliest. Each iteration doubles the resolved part of the chain and the pointer distance.
    """
    timestamp_keys = [*_THROTTLE_KEYS, "at"]
    alert_counts = materialize(
        alerts.groupBy(*timestamp_keys).agg(
            F.min("transaction_id").alias("transaction_id"),
            F.count("*").alias("alerts"),
        )
    )
    cooldown_ends = alert_counts.select(
        *_THROTTLE_KEYS,
        (F.col("at") + cooldown_micros).alias("at"),
        F.col("at").alias("pause_start"),
    )
    aggregates = {
        "next": min_agg(F.when(present("alerts"), F.col("at"))),
        "from_here_on": sum_agg(F.col("alerts")),
    }
    timeline = alert_counts.unionByName(cooldown_ends, allowMissingColumns=True)
    aggregated = materialize(
        with_running_aggregates(
            timeline, _THROTTLE_KEYS, -F.col("at"), aggregates, TiePolicy.INCLUDE
        )
    )
    pointers = aggregated.filter(present("pause_start", "next")).select(
        *_THROTTLE_KEYS, F.col("pause_start").alias("at"), "next"
    )

    sent = materialize(
        alert_counts.groupBy(*_THROTTLE_KEYS).agg(F.min("at").alias("at"))
    )
    sent_count = sent.count()
    while True:
        successors = pointers.join(sent, timestamp_keys).select(
            *_THROTTLE_KEYS, F.col("next").alias("at")
        )
        sent = materialize(sent.unionByName(successors).repartition(*timestamp_keys))
        sent_count, previous_count = sent.count(), sent_count
        if sent_count == previous_count:
            return (
                aggregated.filter(present("alerts"))
                .join(sent, timestamp_keys)
                .select(*timestamp_keys, "transaction_id", "from_here_on")
            )
        doubled = salted_lookup_join(
            pointers,
            pointers.toDF(*_THROTTLE_KEYS, "next", "further"),
            [*_THROTTLE_KEYS, "next"],
            "inner",
        )
        pointers = materialize(
            doubled.select(*timestamp_keys, F.col("further").alias("next"))
        )
