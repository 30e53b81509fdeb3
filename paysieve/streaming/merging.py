"""Streaming queries that use their target table as state, so late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.times import utc_date
from paysieve.maintenance.merge import insert_distinct, upsert
from paysieve.maintenance.transactions import with_event_date
from paysieve.operators.dashboard import count_hourly_alerts
from paysieve.schemas import EVENT_FIELDS
from paysieve.sources.tables import IdempotencyKey, Table
from paysieve.streaming.runner import StreamRun

MONTH_START = "month_start"


def start_deduplication(
    events: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append each distinct event once, regardless of how late its duplicates arrive.

    Duplicates share an event date, so if the table is partitioned by that date, each micro-batch is
    compared only with the row hashes in the partitions it touches.
    """

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        insert_distinct(table, with_event_date(batch_df))

    return run.each_batch(events.select(*EVENT_FIELDS), write_batch)


def start_hourly_alert_counts(
    events: DataFrame, table: Table, run: StreamRun, rules: RuleConfig = DEFAULT_RULES
) -> StreamingQuery:
    """Upsert running alert counts per hour and rule from each micro-batch. Partition the table by ``month_start``."""

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(
            "hour_start", "rule_name", "severity", MONTH_START
        ).agg(
            F.sum("alert_count").alias("alert_count"),
            F.max("max_amount").alias("max_amount"),
        )

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        counts_df = count_hourly_alerts(batch_df, rules).withColumn(
            MONTH_START, F.trunc(utc_date("hour_start"), "month")
        )
        upsert(
            table, counts_df, ["hour_start", "rule_name"], merge_counts, idempotency_key
        )

    return run.each_batch(
        events.select("event_time", "amount", "country", "user_avg_amount"), write_batch
    )
