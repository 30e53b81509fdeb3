"""Load, rescore, relabel and compact the transactions table."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.times import dates_between, utc_date
from paysieve.operators.labels import get_latest_verdicts, relabel
from paysieve.operators.publishing import split_valid
from paysieve.operators.rules import flag_transactions
from paysieve.operators.skew import find_hot_keys
from paysieve.session import materialize
from paysieve.sources.tables import (
    ParquetTable,
    PartitionValues,
    Table,
    repartition_for_write,
)

EVENT_DATE = "event_date"
TARGET_FILE_BYTES = 128 << 20


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the partition column: the UTC date of the event time, regardless of arrival time."""
    return events.withColumn(EVENT_DATE, utc_date("event_time"))


def store_events(table: Table, events: DataFrame) -> None:
    """Overwrite the table with the given events."""
    table.overwrite(repartition_for_write(table, with_event_date(events)))


def store_validated(
    valid_table: Table, quarantine_table: Table, events: DataFrame
) -> None:
    """Overwrite ``valid_table`` with events that conform to the event model and ``quarantine_table`` with the rest."""
    valid_df, invalid_df = split_valid(events)
    valid_table.overwrite(valid_df)
    quarantine_table.overwrite(repartition_for_write(quarantine_table, invalid_df))


def store_flagged(
    table: Table,
    events: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    rule_version: int = 1,
) -> None:
    """Overwrite the table with the given events, their rule flags and the rule version."""
    store_events(table, _score_events(events, rules, rule_version))


def rescore_dates(
    table: Table, start_date: date, end_date: date, rules: RuleConfig, rule_version: int
) -> None:
    """Recompute rule flags from ``start_date`` to ``end_date`` inclusive. Other partitions are not read."""
    if table.partition_by != EVENT_DATE:
        raise ValueError(f"rescoring needs a table partitioned by {EVENT_DATE}")
    table.rewrite(
        lambda df: _score_events(df, rules, rule_version),
        dates_between(start_date, end_date),
    )


def merge_verdicts(table: Table, reports: DataFrame) -> None:
    """Update labels from the latest verdicts, rewriting only partitions where a label changes."""
    table.recover()
    verdicts = materialize(get_latest_verdicts(reports))
    hot_keys = find_hot_keys(table.read(), ["transaction_id"])
    partitions = table.parts_of(
        relabel(table.read(), verdicts, hot_keys).filter("relabelled")
    )
    if partitions:
        table.rewrite(
            lambda df: repartition_for_write(
                table, relabel(df, verdicts, hot_keys).drop("relabelled")
            ),
            partitions,
        )


def get_file_stats(table: ParquetTable) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``) per partition."""
    return (
        table.files()
        .groupBy(*table.layout)
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact(table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact partitions that have more files than needed at the target file size."""
    table.recover()
    target_file_count = F.ceil(F.col("bytes") / target_bytes)
    partition_columns = (F.col(name).cast("string") for name in table.layout)
    # There is one row per partition, so the collected result is bounded by the table's date range.
    fragmented = (
        get_file_stats(table)
        .filter(F.col("files") > target_file_count)
        .select(target_file_count, *partition_columns)
        .collect()
    )
    if file_counts := {tuple(partition): count for count, *partition in fragmented}:
        table.rewrite(
            lambda df: _repartition_into_files(
                table.placed(df), table.layout, file_counts
            ),
            list(file_counts),
        )


def _repartition_into_files(
    df: DataFrame, partition_columns: list[str], file_counts: dict[PartitionValues, int]
) -> DataFrame:
    """Assign each table partition its own contiguous range of tasks, one per output file.

    Hashing a row's source Spark partition id along with its content also distributes duplicate rows,
    and is deterministic across task retries.
    """
    partition_key = F.concat_ws(
        "/",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in partition_columns
        ),
    )
    index = (
        F.array_position(
            F.lit(
                [
                    "/".join(value or "" for value in partition)
                    for partition in file_counts
                ]
            ),
            partition_key,
        )
        - 1
    )
    task_offsets = F.lit([0, *accumulate(file_counts.values())])
    task_counts = F.lit(list(file_counts.values()))
    task_id = task_offsets[index] + F.pmod(
        F.hash(*df.columns, "_origin"), task_counts[index]
    )
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionById(sum(file_counts.values()), task_id)
        .drop("_origin")
    )


def _score_events(events: DataFrame, rules: RuleConfig, rule_version: int) -> DataFrame:
    return flag_transactions(events, rules).withColumn(
        "rule_version", F.lit(rule_version)
    )
