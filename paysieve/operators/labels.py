"""Derive fraud labels from the verdicts that analysts report after a transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import DAY, seconds_between
from paysieve.functions.values import present
from paysieve.operators.skew import HotKeys, salted_lookup_join

# Order matters: the sort keys that rank reports come first, followed by the label columns.
VERDICT_COLUMNS = ("reported_at", "report_id", "is_fraud", "fraud_type")


def get_latest_verdicts(reports: DataFrame) -> DataFrame:
    """Return the latest report with a verdict for each transaction, breaking ties by highest ``report_id``."""
    return (
        reports.filter(present("transaction_id", "is_fraud"))
        .groupBy("transaction_id")
        .agg(F.max(F.struct(*VERDICT_COLUMNS)).alias("verdict"))
    )


def with_verdict(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``verdict``: the latest non-null ``is_fraud`` reported for the transaction, or null if there is none."""
    verdicts = get_latest_verdicts(reports).withColumn(
        "verdict", F.col("verdict.is_fraud")
    )
    return salted_lookup_join(events, verdicts, ["transaction_id"])


def compute_verdict_delays(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Count transactions, frauds and reversed verdicts by the number of full days until the first verdict.

    Shows how old history must be before its labels can be trusted. A report that is dated before
    its payment counts as zero delay.
    """
    verdict = F.struct("reported_at", "report_id", "is_fraud")
    verdicts = (
        reports.filter(present("transaction_id", "is_fraud"))
        .groupBy("transaction_id")
        .agg(F.min(verdict).alias("first"), F.max(verdict).alias("last"))
    )
    arrival_times = events.groupBy("transaction_id").agg(
        F.min("received_at").alias("received_at")
    )
    delay_days = F.floor(
        seconds_between("received_at", "first.reported_at") / DAY.total_seconds()
    )
    return (
        arrival_times.join(verdicts, "transaction_id")
        .groupBy(F.greatest(delay_days, F.lit(0)).alias("days_waited"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if("last.is_fraud").alias("fraud_count"),
            F.count_if(F.col("first.is_fraud") != F.col("last.is_fraud")).alias(
                "reversed_count"
            ),
        )
    )


def with_report_columns(events: DataFrame) -> DataFrame:
    """Add ``report_id`` and ``reported_at`` as null columns if they are missing from the schema."""
    column_types = {"report_id": "long", "reported_at": "timestamp"}
    missing_columns = [
        F.lit(None).cast(dtype).alias(name)
        for name, dtype in column_types.items()
        if name not in events.columns
    ]
    return events.select("*", *missing_columns)


def relabel(
    events: DataFrame, verdicts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Update each row's labels from its verdict, if that verdict is newer than the one already applied.

    ``report_id`` and ``reported_at`` identify the applied verdict, and ``relabelled`` indicates
    whether this call updated the row.
    """
    verdict = F.col("verdict")
    current_version = F.struct("reported_at", "report_id")
    is_newer = verdict.isNotNull() & (
        verdict.dropFields("is_fraud", "fraud_type") > current_version
    )
    label_updates = {
        name: F.when(is_newer, verdict[name]).otherwise(F.col(name))
        for name in VERDICT_COLUMNS
    }
    joined = salted_lookup_join(
        with_report_columns(events), verdicts, ["transaction_id"], hot=hot_keys
    )
    return joined.withColumns({**label_updates, "relabelled": is_newer}).drop("verdict")
