"""Maintain the alert tables, handling replays and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.times import utc_date
from paysieve.maintenance.merge import upsert
from paysieve.operators.alerts import explode_rule_matches, severity, deterministic_id
from paysieve.operators.velocity import VELOCITY_COLUMNS, recount_windows
from paysieve.sources.tables import Table, repartition_for_write

WINDOW_DATE = "window_date"


def with_window_date(windows: DataFrame) -> DataFrame:
    """Add the partition column of the velocity table."""
    return windows.withColumn(WINDOW_DATE, utc_date("window_start"))


def merge_alerts(
    table: Table, events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> None:
    """Upsert one alert per row-level rule and transaction id, deduplicating across loads.

    The table should be partitioned by ``rule_name`` and bucketed by ``transaction_id``.
    """

    def aggregate_alerts(alerts: DataFrame) -> DataFrame:
        return (
            alerts.groupBy("rule_name", "transaction_id")
            .agg(
                severity(),
                F.min("first_received_at").alias("first_received_at"),
                F.max("last_received_at").alias("last_received_at"),
            )
            .select(
                deterministic_id("rule_name", "transaction_id").alias("alert_id"), "*"
            )
        )

    received_at = F.col("received_at")
    rule_matches = explode_rule_matches(events, rules).select(
        "rule_name",
        "transaction_id",
        received_at.alias("first_received_at"),
        received_at.alias("last_received_at"),
    )
    upsert(
        table,
        aggregate_alerts(rule_matches),
        ["rule_name", "transaction_id"],
        aggregate_alerts,
    )


def store_on_time_windows(
    table: Table, events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> None:
    """Overwrite the velocity table, counting only rows that arrived within each window's allowed lateness."""
    on_time_windows = (
        recount_windows(events, rules)
        .withColumn("transaction_count", F.col("on_time_count"))
        .filter(F.col("transaction_count") > rules.velocity_threshold)
    )
    table.overwrite(
        repartition_for_write(
            table, with_window_date(on_time_windows.select(*VELOCITY_COLUMNS))
        )
    )


def repair_windows(
    table: Table, events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> None:
    """Recount ``events`` and upsert into the velocity table, adding missed alerts and fixing undercounts.

    Recounted windows get an ``on_time_count`` and a ``repair`` status that is cumulative across runs:
    ``inserted``, ``updated`` or ``unchanged``. Counts never decrease.
    """
    keys = ["user_id", "window_start", "window_end"]

    def merge_window_counts(windows: DataFrame) -> DataFrame:
        max_count = F.max("transaction_count")
        previous_status = F.max("repair")
        existing_count = F.max(
            F.when(F.col("_new").isNull(), F.col("transaction_count"))
        )
        repair_status = (
            F.when(
                existing_count.isNull() | (previous_status == "inserted"), "inserted"
            )
            .when(
                (max_count > existing_count) | (previous_status == "updated"), "updated"
            )
            .when(F.max("on_time_count").isNotNull(), "unchanged")
        )
        merged_df = windows.groupBy(*keys).agg(
            max_count.alias("transaction_count"),
            F.max("on_time_count").alias("on_time_count"),
            repair_status.alias("repair"),
        )
        return with_window_date(merged_df)

    recounted_df = with_window_date(recount_windows(events, rules))
    upsert(
        table,
        recounted_df.withColumns(
            {"_new": F.lit(True), "repair": F.lit(None).cast("string")}
        ),
        keys,
        merge_window_counts,
    )
