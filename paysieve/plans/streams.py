"""Streaming detectors that run alongside the consumer, each processing all available input."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.maintenance.merge import ROW_HASH
from paysieve.maintenance.transactions import EVENT_DATE
from paysieve.plans import sql_parts as sql
from paysieve.sources.datasets import EVENTS, FRAUD_REPORTS, PROFILES, archived_topic
from paysieve.sources.tables import Table
from paysieve.sources.workspace import Workspace
from paysieve.streaming import bursts, correlation, merging, user_checks
from paysieve.streaming.runner import StreamRun, await_streams


def _run_to_completion(
    workspace: Workspace,
    name: str,
    start_query: Callable[[Table, StreamRun], StreamingQuery],
    partition_by: str | None = None,
) -> DataFrame:
    """Stream all new input into the named table and return its rows without the partition column."""
    table = workspace.table(name, partition_by)
    await_streams(start_query(table, StreamRun(workspace.checkpoint)))
    return table.read().drop(partition_by) if partition_by else table.read()


def dedupe_transactions_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store each event once, dropping duplicates caused by producer retries."""
    start_query = partial(merging.start_deduplication, EVENTS.stream(spark, data_dir))
    return _run_to_completion(
        Workspace(spark, work_dir), "distinct_events", start_query, EVENT_DATE
    ).drop(ROW_HASH)


DISTINCT_EVENTS_SQL = f"SELECT DISTINCT {sql.EVENT_FIELDS} FROM txn_events"


def hourly_alert_counts_stream(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Incrementally update alert counts per hour and rule, even for very late events."""
    start_query = partial(
        merging.start_hourly_alert_counts, EVENTS.stream(spark, data_dir), rules=rules
    )
    return _run_to_completion(
        Workspace(spark, work_dir), "hourly_alerts", start_query, merging.MONTH_START
    )


HOURLY_ALERT_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, rule_name, {sql.SEVERITY} AS severity,
    count(*) AS alert_count, max(amount) FILTER (isfinite(amount)) AS max_amount
FROM {sql.rule_matches("txn_events")} WHERE event_time IS NOT NULL GROUP BY ALL"""


def velocity_sliding_stream(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply the velocity rule with a one-minute slide to catch bursts that cross tumbling window boundaries."""
    events = EVENTS.stream(spark, data_dir)
    start_query = partial(
        bursts.start_velocity_alerts, events, rules=rules, slide=timedelta(minutes=1)
    )
    return _run_to_completion(
        Workspace(spark, work_dir), "sliding_velocity_alerts", start_query
    )


SLIDING_WINDOWS_SQL = f"""
SELECT user_id, count(*) AS transaction_count, window_start, window_start + INTERVAL 5 MINUTE AS window_end
FROM (
    SELECT user_id, time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM txn_events)
WHERE window_start + INTERVAL 5 MINUTE <= {sql.watermark("txn_events")}
GROUP BY ALL HAVING transaction_count > 5"""


def burst_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Report each burst of payments as a single session, regardless of how many windows it spans."""
    start_query = partial(
        bursts.start_burst_sessions, EVENTS.stream(spark, data_dir), rules=rules
    )
    return _run_to_completion(Workspace(spark, work_dir), "burst_sessions", start_query)


BURST_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 5 MINUTE AS opens
    FROM txn_events WHERE event_time IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS run FROM marked)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end,
    count(*) AS transaction_count, max(amount) FILTER (isfinite(amount)) AS max_amount
FROM numbered GROUP BY user_id, run HAVING transaction_count > 5 AND session_end <= {sql.watermark("txn_events")}"""


def geo_then_high_amount_stream(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
    lateness: timedelta = correlation.LATENESS,
    salts: int = correlation.SALTS,
) -> DataFrame:
    """Escalate when a payment from a high-risk country is followed by a high amount within an hour."""
    pairs = correlation.detect_escalations(
        EVENTS.stream(spark, data_dir), rules, lateness=lateness, salts=salts
    )
    return _run_to_completion(
        Workspace(spark, work_dir),
        "escalations",
        lambda table, run: run.write_to(table, pairs),
    )


ESCALATIONS_SQL = f"""
SELECT DISTINCT user_id, geo.transaction_id AS geo_transaction_id, geo.event_time AS geo_time,
    high.transaction_id AS high_transaction_id, high.event_time AS high_time
FROM (FROM txn_events WHERE {sql.GEO_ANOMALY}) geo JOIN (FROM txn_events WHERE {sql.HIGH_AMOUNT}) high USING (user_id)
WHERE geo.transaction_id <> high.transaction_id
    AND high.event_time > geo.event_time AND high.event_time <= geo.event_time + INTERVAL 1 HOUR"""


def confirmed_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
    lateness: timedelta = correlation.LATENESS,
    salts: int = correlation.SALTS,
) -> DataFrame:
    """Return the row-level alerts confirmed by a fraud report within a week."""
    events = EVENTS.stream(spark, data_dir)
    reports = FRAUD_REPORTS.stream(spark, data_dir)
    pairs = correlation.join_confirmed_alerts(
        events, reports, rules, lateness=lateness, salts=salts
    )
    return _run_to_completion(
        Workspace(spark, work_dir),
        "confirmed_alerts",
        lambda table, run: run.write_to(table, pairs),
    )


CONFIRMED_ALERTS_SQL = f"""
SELECT rule_name, transaction_id, user_id, event_time, report_id, reported_at
FROM {sql.rule_matches("txn_events")} JOIN fraud_reports USING (transaction_id)
WHERE fraud_reports.is_fraud AND reported_at BETWEEN event_time AND event_time + INTERVAL 168 HOUR"""


def profile_checks_stream(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Check messages against the profile store for amount spikes and payments outside the home country."""
    messages = archived_topic(data_dir).stream(spark)
    read_profiles = partial(PROFILES.read, spark, data_dir)
    start_query = partial(
        user_checks.start_profile_checks, messages, read_profiles, rules=rules
    )
    return _run_to_completion(Workspace(spark, work_dir), "profile_checks", start_query)


PROFILE_CHECKS_SQL = f"""{sql.WITH_MESSAGES}
SELECT topic_partition, msg_offset, transaction_id, user_id, user_profiles.user_id IS NOT NULL AS has_profile,
    avg_amount, coalesce(amount > 3 * avg_amount, false) AS spike_flag,
    coalesce({sql.known_country()} <> {sql.known_country("home_country")}, false) AS away_flag
FROM accepted LEFT JOIN user_profiles USING (user_id)"""


def home_country_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Infer each user's home country from their first message and alert on payments from other countries."""
    start_query = partial(
        user_checks.start_home_country_alerts,
        archived_topic(data_dir).stream(spark, at_once=True),
    )
    return _run_to_completion(Workspace(spark, work_dir), "away_alerts", start_query)


AWAY_MESSAGES_SQL = f"""{sql.WITH_MESSAGES}
SELECT topic_partition, msg_offset, transaction_id, user_id, country,
    first_value(country) OVER (PARTITION BY user_id ORDER BY broker_time, topic_partition, msg_offset) AS home_country
FROM (SELECT * REPLACE ({sql.known_country()} AS country) FROM accepted)
WHERE user_id IS NOT NULL AND country IS NOT NULL QUALIFY country <> home_country"""


def spike_vs_running_average_stream(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Alert on amount spikes relative to a per-user running average maintained by the stream."""
    start_query = partial(
        user_checks.start_running_average_alerts,
        EVENTS.stream(spark, data_dir),
        rules=rules,
    )
    return _run_to_completion(Workspace(spark, work_dir), "spike_alerts", start_query)


SPIKES_VS_RUNNING_AVERAGE_SQL = f"""
SELECT transaction_id, user_id, received_at, amount, count(*) OVER history AS prior_count,
    avg(cents) OVER history / 100 AS prior_avg
FROM (SELECT *, {sql.CENTS} AS cents FROM txn_events WHERE user_id IS NOT NULL AND isfinite(amount))
WINDOW history AS (PARTITION BY user_id ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY cents * prior_count > 3 * sum(cents) OVER history"""
