"""Batch jobs that write and correct the history tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.maintenance.alerts import (
    WINDOW_DATE,
    repair_windows,
    store_on_time_windows,
    with_window_date,
)
from paysieve.maintenance.erasure import get_deleted_users, erase_users
from paysieve.maintenance.outputs import (
    TRANSACTIONS,
    UNIFIED_ALERTS,
    VELOCITY_ALERTS,
    Outputs,
)
from paysieve.maintenance.transactions import (
    EVENT_DATE,
    merge_verdicts,
    rescore_dates,
    store_events,
    store_flagged,
)
from paysieve.operators.labels import with_report_columns
from paysieve.operators.rules import FLAG_COLUMNS
from paysieve.operators.velocity import detect_velocity_windows
from paysieve.plans import sql_parts as sql
from paysieve.sources.datasets import EVENTS, FRAUD_REPORTS, PROFILE_CHANGES
from paysieve.sources.tables import repartition_for_write
from paysieve.sources.workspace import Workspace

STRICTER_RULES = RuleConfig(high_amount_threshold=750.0, amount_spike_multiplier=2.5)


def partition_flagged_transactions(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Write transactions with their flags, partitioned by event date, and count rows and flags per date."""
    table = Workspace(spark, work_dir).table("transactions", EVENT_DATE)
    store_flagged(table, EVENTS.read(spark, data_dir), rules)
    return (
        table.read()
        .groupBy(EVENT_DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("fraud_flag").alias("high_amount_count"),
            F.count_if("geo_flag").alias("geo_count"),
            F.count_if("amount_spike_flag").alias("spike_count"),
        )
    )


FLAGS_PER_DATE_SQL = f"""
SELECT {sql.utc_date("event_time")} AS event_date, count(*) AS row_count,
    count(*) FILTER ({sql.HIGH_AMOUNT}) AS high_amount_count, count(*) FILTER ({sql.GEO_ANOMALY}) AS geo_count,
    count(*) FILTER ({sql.AMOUNT_SPIKE}) AS spike_count
FROM txn_events GROUP BY ALL"""


def rescore_date_range(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = STRICTER_RULES,
    first: date = date(2025, 3, 10),
    last: date = date(2025, 3, 16),
    work_dir: str | None = None,
) -> DataFrame:
    """Write transactions scored with the default rules, then rescore a date range with ``rules``."""
    table = Workspace(spark, work_dir).table("transactions", EVENT_DATE)
    store_flagged(table, EVENTS.read(spark, data_dir), DEFAULT_RULES, rule_version=1)
    rescore_dates(table, first, last, rules, rule_version=2)
    return table.read().select(
        "transaction_id", EVENT_DATE, *FLAG_COLUMNS, "rule_version"
    )


RESCORED_FLAGS_SQL = f"""
SELECT transaction_id, event_date, coalesce(amount > if(rescored, 750, 1000), false) AS fraud_flag,
    {sql.GEO_ANOMALY} AS geo_flag,
    coalesce(amount > user_avg_amount * if(rescored, 2.5, 3), false) AS amount_spike_flag,
    if(rescored, 2, 1) AS rule_version
FROM (
    SELECT *, {sql.utc_date("event_time")} AS event_date, event_date BETWEEN '2025-03-10' AND '2025-03-16' AS rescored
    FROM txn_events)"""


def merge_fraud_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write transactions, then merge the latest analyst verdicts into their fraud labels."""
    table = Workspace(spark, work_dir).table("transactions", EVENT_DATE)
    store_events(table, EVENTS.read(spark, data_dir))
    merge_verdicts(table, FRAUD_REPORTS.read(spark, data_dir))
    transactions = with_report_columns(table.read())
    return transactions.select(
        "transaction_id", "received_at", "is_fraud", "fraud_type", "report_id"
    )


RELABELLED_EVENTS_SQL = """
WITH verdicts AS (
    FROM fraud_reports WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reported_at DESC, report_id DESC) = 1)
SELECT transaction_id, received_at, coalesce(v.is_fraud, e.is_fraud) AS is_fraud,
    if(report_id IS NULL, e.fraud_type, v.fraud_type) AS fraud_type, report_id
FROM txn_events e LEFT JOIN verdicts v USING (transaction_id)"""


def repair_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Write velocity alerts for on-time events, then correct them with late-arriving events."""
    table = Workspace(spark, work_dir).table("velocity_alerts", WINDOW_DATE)
    events = EVENTS.read(spark, data_dir)
    store_on_time_windows(table, events, rules)
    repair_windows(table, events, rules)
    return table.read().drop(WINDOW_DATE)


REPAIRED_WINDOWS_SQL = f"""
SELECT user_id, count(*) AS transaction_count, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) FILTER (received_at < window_start + INTERVAL 15 MINUTE) AS on_time_count,
    CASE WHEN on_time_count <= 5 THEN 'inserted' WHEN on_time_count = transaction_count THEN 'unchanged'
        ELSE 'updated' END AS repair
FROM (SELECT *, {sql.WINDOW_START} AS window_start FROM txn_events WHERE event_time IS NOT NULL)
GROUP BY user_id, window_start HAVING transaction_count > 5"""


def erase_deleted_users(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Write transactions and alerts, erase users with deleted profiles, and count erased and retained rows."""
    table_names = TRANSACTIONS, VELOCITY_ALERTS, UNIFIED_ALERTS
    outputs = Outputs.under(Workspace(spark, work_dir).root, table_names, rules=rules)
    transactions, windows, alerts = tables = [
        outputs.table(spark, name) for name in outputs.paths
    ]
    store_events(transactions, EVENTS.read(spark, data_dir))
    windows.overwrite(
        repartition_for_write(
            windows,
            with_window_date(detect_velocity_windows(transactions.read(), rules)),
        )
    )
    alerts.overwrite(
        repartition_for_write(
            alerts, outputs.unified_alerts(transactions.read(), windows.read())
        )
    )

    users = get_deleted_users(PROFILE_CHANGES.read(spark, data_dir))
    count_dfs = []
    for name, table in zip(outputs.paths, tables):
        count_dfs.append(
            erase_users(table, users).select(
                F.lit(name), table.partition_by, "erased_count", F.lit(0)
            )
        )
        count_dfs.append(
            table.read().select(F.lit(name), table.partition_by, F.lit(0), F.lit(1))
        )
    return (
        reduce(DataFrame.union, count_dfs)
        .toDF("table_name", EVENT_DATE, "erased", "kept")
        .groupBy("table_name", EVENT_DATE)
        .agg(F.sum("erased").alias("erased_count"), F.sum("kept").alias("kept_count"))
    )


ERASED_ROWS_SQL = f"""
WITH deleted AS (
    FROM profile_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1 AND is_deleted),
windows AS {sql.velocity_windows("txn_events")}
SELECT table_name, {sql.utc_date("moment")} AS event_date, count(is_deleted) AS erased_count,
    count(*) - count(is_deleted) AS kept_count
FROM (
    SELECT 'transactions' AS table_name, user_id, event_time AS moment FROM txn_events
    UNION ALL SELECT 'velocity_alerts', user_id, window_start FROM windows
    UNION ALL SELECT 'unified_alerts', user_id, window_start FROM windows
    UNION ALL SELECT 'unified_alerts', user_id, event_time FROM {sql.rule_matches("txn_events")}
) LEFT JOIN deleted USING (user_id)
GROUP BY ALL"""
