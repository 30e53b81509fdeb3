"""Stream-stream joins with time bounds that let Spark evict state for rows that can no longer match.

Rows more than ``lateness`` behind the latest event time are dropped; awaiting the stream reports
the dropped count. ``salts`` is the number of tasks that a hot key is spread across. The other side
of the join is replicated once per salt, so more salts reduce skew but increase state size. The value
must not change for the lifetime of a checkpoint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.times import (
    HOUR,
    WEEK,
    to_micros,
    add_micros,
    add_duration,
    get_watermark_offset,
    with_watermark,
)
from paysieve.functions.values import present
from paysieve.operators.alerts import violated_rules
from paysieve.operators.rules import GEO_ANOMALY, HIGH_AMOUNT, is_flagged
from paysieve.operators.skew import explode_salts, assign_salt

SALTS = 4
LATENESS = WEEK

# Deduplication does not replicate rows per salt, so it can use far more salts than a join.
_DISTINCT_SALTS = 4096


def detect_escalations(
    events: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    join_window: timedelta = HOUR,
    lateness: timedelta = LATENESS,
    salts: int = SALTS,
) -> DataFrame:
    """Join each high-risk-country payment to the same user's later high-amount payments within ``join_window``.

    Both sides are deduplicated before the join, so resent events add no pairs. Besides the user, the
    join key includes a time bucket, so that only nearby rows are compared, and a salt hashed from the
    high-amount transaction ID, which spreads even one time bucket of a hot user across tasks.
    """
    watermark_offset = get_watermark_offset()

    def build_join_side(prefix: str, condition: Column) -> DataFrame:
        time_col = f"{prefix}_time"
        filtered_df = events.filter(
            present("user_id", "event_time") & condition
        ).select(
            F.col("user_id").alias(f"{prefix}_user"),
            F.col("transaction_id").alias(f"{prefix}_transaction_id"),
            F.col("event_time").alias(time_col),
        )
        return _deduplicate_in_two_stages(
            with_watermark(filtered_df, time_col, lateness, watermark_offset)
        )

    def get_time_bucket(time_col: str) -> Column:
        epoch_micros = F.unix_micros(time_col)
        return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(join_window)))

    candidate_buckets = F.array(
        get_time_bucket("geo_time"),
        get_time_bucket("geo_time") + to_micros(join_window),
    )
    geo_df = build_join_side("geo", GEO_ANOMALY.matches(rules)).withColumn(
        "geo_period", F.explode(candidate_buckets)
    )
    high_amount_df = build_join_side("high", HIGH_AMOUNT.matches(rules)).withColumn(
        "high_period", get_time_bucket("high_time")
    )
    pairs_df = geo_df.withColumn("any_salt", explode_salts(salts)).join(
        high_amount_df.withColumn(
            "salt", F.pmod(F.hash("high_transaction_id"), F.lit(salts))
        ),
        [
            F.col("geo_user") == F.col("high_user"),
            F.col("geo_period") == F.col("high_period"),
            F.col("any_salt") == F.col("salt"),
            F.col("geo_transaction_id") != F.col("high_transaction_id"),
            F.col("high_time") > F.col("geo_time"),
            F.col("high_time") <= add_duration("geo_time", join_window),
        ],
    )
    return _shift_timestamps_back(
        pairs_df, watermark_offset, "geo_time", "high_time"
    ).select(
        F.col("geo_user").alias("user_id"),
        "geo_transaction_id",
        "geo_time",
        "high_transaction_id",
        "high_time",
    )


def join_confirmed_alerts(
    events: DataFrame,
    reports: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    join_window: timedelta = WEEK,
    lateness: timedelta = LATENESS,
    salts: int = SALTS,
) -> DataFrame:
    """Join each row-level alert to the reports that confirm its transaction as fraud within ``join_window``.

    Flagged rows are salted and the smaller reports side is replicated per salt, so that a heavily
    resent transaction does not skew one task's state. A row that violates several rules is stored
    once and exploded into separate alerts only after the join.
    """
    watermark_offset = get_watermark_offset()
    flagged_df = events.filter(
        present("transaction_id", "event_time") & is_flagged(rules)
    ).select(
        violated_rules(rules).alias("rule_names"),
        "transaction_id",
        "user_id",
        "event_time",
        assign_salt(events, salts).alias("salt"),
    )
    fraud_reports_df = reports.filter(
        present("transaction_id", "reported_at") & F.col("is_fraud")
    ).select(
        F.col("transaction_id").alias("reported_id"),
        "report_id",
        "reported_at",
        explode_salts(salts).alias("any_salt"),
    )
    flagged_df = with_watermark(flagged_df, "event_time", lateness, watermark_offset)
    fraud_reports_df = with_watermark(
        fraud_reports_df, "reported_at", lateness, watermark_offset
    )
    join_conditions = [
        F.col("transaction_id") == F.col("reported_id"),
        F.col("salt") == F.col("any_salt"),
        F.col("reported_at") >= F.col("event_time"),
        F.col("reported_at") <= add_duration("event_time", join_window),
    ]
    rule_name = F.explode(F.array_compact("rule_names")).alias("rule_name")
    confirmed_df = _shift_timestamps_back(
        flagged_df.join(fraud_reports_df, join_conditions),
        watermark_offset,
        "event_time",
        "reported_at",
    )
    return confirmed_df.select(
        rule_name, "transaction_id", "user_id", "event_time", "report_id", "reported_at"
    )


def _shift_timestamps_back(
    df: DataFrame, offset_micros: int, *time_cols: str
) -> DataFrame:
    return df.withColumns(
        {time_col: add_micros(time_col, -offset_micros) for time_col in time_cols}
    )


def _deduplicate_in_two_stages(df: DataFrame) -> DataFrame:
    """Deduplicate per salt and then globally, since streaming deduplication has no map-side combine."""
    salted_df = df.withColumn("salt", F.spark_partition_id() % _DISTINCT_SALTS)
    return salted_df.dropDuplicates().drop("salt").dropDuplicates()
