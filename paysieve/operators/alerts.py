"""Batch and streaming alerts for all four rules, in a common schema.

An alert has the eight ``ALERT_COLUMNS`` plus ``alert_date``, the UTC date of its event or window,
which is the partition column of alert tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.times import utc_date
from paysieve.functions.values import present, lookup_value
from paysieve.operators.rules import ROW_RULES, is_flagged
from paysieve.operators.velocity import (
    VELOCITY_RULE,
    VELOCITY_SEVERITY,
    detect_velocity_windows,
    window_start,
)

SEVERITIES = {
    **{rule.name: rule.severity for rule in ROW_RULES},
    VELOCITY_RULE: VELOCITY_SEVERITY,
}

ALERT_COLUMNS = (
    "alert_id",
    "transaction_id",
    "user_id",
    "rule_name",
    "severity",
    "triggered_at",
    "window_start",
    "window_end",
)


def deterministic_id(*parts: Column | str) -> Column:
    """Return an id that is stable across runs for the same parts and changes if any part changes.

    The parts are hashed as a JSON array, so no value can be mistaken for a null or a separator.
    """
    string_parts = [
        (F.col(part) if isinstance(part, str) else part).cast("string")
        for part in parts
    ]
    return F.sha2(F.to_json(F.array(*string_parts)), 256)


def severity() -> Column:
    """Look up the ``severity`` for the row's ``rule_name``."""
    return lookup_value(F.col("rule_name"), SEVERITIES).alias("severity")


def violated_rules(rules: RuleConfig = DEFAULT_RULES) -> Column:
    """Return an array with one element per row rule: its name if the row violates it, otherwise null."""
    return F.array(*(F.when(rule.matches(rules), rule.name) for rule in ROW_RULES))


def explode_rule_matches(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Explode each event into one row per violated row rule, with its ``rule_name``, in a single pass."""
    flagged = events.filter(is_flagged(rules))
    return flagged.withColumn("rule_name", F.explode(violated_rules(rules))).filter(
        present("rule_name")
    )


def build_row_alerts(
    events: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    triggered_at: Column | None = None,
) -> DataFrame:
    """Build alerts for the row rules. ``triggered_at`` defaults to processing time."""
    null_timestamp = F.lit(None).cast("timestamp")
    matches = explode_rule_matches(events, rules).withColumns(
        {"window_start": null_timestamp, "window_end": null_timestamp}
    )
    return _format_alerts(matches, "event_time", triggered_at)


def build_window_alerts(
    windows: DataFrame, triggered_at: Column | None = None
) -> DataFrame:
    """Convert velocity windows to alerts with a null transaction id."""
    matches = windows.withColumns(
        {
            "rule_name": F.lit(VELOCITY_RULE),
            "transaction_id": F.lit(None).cast("string"),
        }
    )
    return _format_alerts(matches, "window_start", triggered_at)


def unified_alerts(events: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Return the alerts for all four rules. A duplicate row alerts again with the same ``alert_id``."""
    return build_row_alerts(events, rules).unionByName(
        build_window_alerts(detect_velocity_windows(events, rules))
    )


def count_alerts_per_window(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Count the alerts for all four rules per non-null user and velocity window, in one aggregation.

    There is one count column per rule name; ``first_flagged`` and ``last_flagged`` are the earliest and
    latest event times of the row alerts. Windows without alerts are excluded.
    """
    flagged_time = F.when(is_flagged(rules), F.col("event_time"))
    return (
        events.filter(present("user_id", "event_time"))
        .groupBy("user_id", window_start(rules))
        .agg(
            *(F.count_if(rule.matches(rules)).alias(rule.name) for rule in ROW_RULES),
            (F.count("*") > rules.velocity_threshold).cast("long").alias(VELOCITY_RULE),
            F.min(flagged_time).alias("first_flagged"),
            F.max(flagged_time).alias("last_flagged"),
        )
        .filter(F.col("first_flagged").isNotNull() | (F.col(VELOCITY_RULE) > 0))
    )


def total_alert_count(severity_filter: str | None = None) -> Column:
    """Sum the count columns of :func:`count_alerts_per_window`, optionally for one severity only."""
    return sum(
        (
            F.col(name)
            for name, level in SEVERITIES.items()
            if severity_filter in (None, level)
        ),
        F.lit(0),
    )


def _format_alerts(
    matches: DataFrame, time_col: str, triggered_at: Column | None
) -> DataFrame:
    window_bounds = (F.unix_micros("window_start"), F.unix_micros("window_end"))
    return matches.withColumns(
        {
            "alert_id": deterministic_id(
                "rule_name", "transaction_id", "user_id", *window_bounds
            ),
            "severity": severity(),
            "triggered_at": (
                F.current_timestamp() if triggered_at is None else triggered_at
            ),
        }
    ).select(*ALERT_COLUMNS, utc_date(time_col).alias("alert_date"))
