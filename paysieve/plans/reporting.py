"""Reporting queries for analysts and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.operators import casework, dashboard, sketches
from paysieve.plans import sql_parts as sql
from paysieve.sources.datasets import EVENTS, FRAUD_REPORTS


def alert_cases(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Sessionize each user's alerts into cases so that each incident is reviewed once."""
    return casework.group_alerts_into_cases(EVENTS.read(spark, data_dir), rules)


ALERT_CASES_SQL = f"""
WITH alerts AS (
    SELECT user_id, rule_name, event_time AS moment FROM {sql.rule_matches(sql.TIMED_EVENTS)}
    UNION ALL SELECT user_id, 'velocity_fraud', window_end FROM {sql.velocity_windows(sql.TIMED_EVENTS)}),
marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY user_id ORDER BY moment) + INTERVAL 1 HOUR AS opens FROM alerts),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY moment) AS number FROM marked)
SELECT user_id, min(moment) AS case_start, max(moment) AS case_end, count(*) AS alert_count,
    string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) AS rule_names,
    if(rule_names = 'geo_anomaly', 'MEDIUM', 'HIGH') AS severity
FROM numbered GROUP BY user_id, number"""


def alert_cooldown(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Throttle alerts to one notification per user and rule in any hour, and count the suppressed alerts."""
    return casework.throttle_alerts(EVENTS.read(spark, data_dir), rules)


NOTIFICATIONS_SQL = f"""
WITH RECURSIVE alerts AS MATERIALIZED (FROM {sql.rule_matches(sql.TIMED_EVENTS)}),
sent AS (
    SELECT user_id, rule_name, min(event_time) AS sent_at FROM alerts GROUP BY ALL
    UNION ALL
    SELECT user_id, rule_name, min(event_time) FROM sent JOIN alerts USING (user_id, rule_name)
    WHERE event_time >= sent_at + INTERVAL 1 HOUR GROUP BY ALL)
SELECT user_id, rule_name, sent_at AS event_time,
    min(transaction_id) FILTER (alerts.event_time = sent_at) AS transaction_id, count(*) - 1 AS suppressed_count
FROM sent JOIN alerts USING (user_id, rule_name)
WHERE alerts.event_time >= sent_at AND alerts.event_time < sent_at + INTERVAL 1 HOUR GROUP BY ALL"""


def top_alerted_users_daily(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the top ten users per day by alert count across all four rules."""
    return casework.top_alerted_users(EVENTS.read(spark, data_dir), rules)


TOP_ALERTED_USERS_SQL = f"""
WITH alerts AS (
    SELECT user_id, rule_name, event_time AS moment FROM {sql.rule_matches(sql.TIMED_EVENTS)}
    UNION ALL SELECT user_id, 'velocity_fraud', window_start FROM {sql.velocity_windows(sql.TIMED_EVENTS)}),
counts AS (
    SELECT {sql.utc_date("moment")} AS alert_date, user_id, count(*) AS alert_count,
        count(*) FILTER (rule_name <> 'geo_anomaly') AS high_count
    FROM alerts GROUP BY ALL)
SELECT alert_date,
    (row_number() OVER (PARTITION BY alert_date ORDER BY alert_count DESC, high_count DESC, user_id))::INT AS user_rank,
    user_id, alert_count, high_count
FROM counts QUALIFY user_rank <= 10"""


def flag_rates_by_segment(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute flag counts and rates by country and merchant category, with all subtotals."""
    return dashboard.compute_flag_rates(EVENTS.read(spark, data_dir), rules)


FLAG_RATES_SQL = f"""
SELECT ['country_category', 'country', 'category', 'total'][grouping(country, merchant_category) + 1] AS grouping_level,
    country, merchant_category, count(*) AS txn_count, count(*) FILTER (flagged) AS flagged_count,
    flagged_count / txn_count AS flag_rate,
    coalesce(sum(amount) FILTER (flagged AND isfinite(amount)), 0) AS flagged_amount
FROM (SELECT *, {sql.FLAGGED} AS flagged FROM txn_events)
GROUP BY CUBE (country, merchant_category) HAVING txn_count > 0"""


def merchant_risk(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute each merchant's flagged transaction and user counts, and its lift over the overall flag rate."""
    return dashboard.compute_merchant_risk(EVENTS.read(spark, data_dir), rules)


MERCHANT_RISK_SQL = f"""
WITH payments AS (SELECT *, {sql.FLAGGED} AS flagged FROM txn_events WHERE merchant_id IS NOT NULL)
SELECT merchant_id, count(*) AS txn_count, count(*) FILTER (flagged) AS flagged_count,
    count(DISTINCT user_id) AS user_count, count(DISTINCT user_id) FILTER (flagged) AS flagged_users,
    avg(flagged::INT) / (SELECT nullif(avg(flagged::INT), 0) FROM payments) AS lift
FROM payments GROUP BY merchant_id"""


def fraud_losses_daily(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Sum the daily amounts of detected fraud, missed fraud and false positives for the row-level rules."""
    return dashboard.compute_fraud_losses(
        EVENTS.read(spark, data_dir), FRAUD_REPORTS.read(spark, data_dir), rules
    )


FRAUD_LOSSES_SQL = f"""
WITH payments AS (
    SELECT DISTINCT transaction_id, event_time, currency, amount, is_fraud, {sql.FLAGGED} AS flagged
    FROM txn_events WHERE isfinite(amount) AND amount > 0),
verdicts AS (
    SELECT transaction_id, last(is_fraud ORDER BY reported_at, report_id) AS verdict
    FROM fraud_reports WHERE is_fraud IS NOT NULL GROUP BY ALL)
SELECT {sql.utc_date("event_time")} AS event_date, currency,
    sum(if(fraud AND flagged, cents, 0)) / 100 AS caught_amount,
    sum(if(fraud AND NOT flagged, cents, 0)) / 100 AS missed_amount, sum(if(fraud, 0, cents)) / 100 AS held_up_amount
FROM (
    SELECT *, {sql.CENTS} AS cents, coalesce(verdict, is_fraud, false) AS fraud
    FROM payments LEFT JOIN verdicts USING (transaction_id))
WHERE fraud OR flagged GROUP BY ALL"""


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in each merchant category's amount distribution to detect stale thresholds."""
    return dashboard.compute_amount_drift(EVENTS.read(spark, data_dir))


AMOUNT_DRIFT_SQL = f"""
WITH binned AS (
    SELECT merchant_category, date_trunc('week', {sql.utc_date("event_time")})::DATE AS week_start,
        len([bound FOR bound IN [10, 50, 100, 250, 500, 1000] IF amount > bound]) AS own_bin, unnest(range(7)) AS bin
    FROM txn_events WHERE event_time IS NOT NULL AND isfinite(amount)),
shares AS (
    SELECT merchant_category, week_start, bin, count(*) AS txn_count,
        (count(*) FILTER (own_bin = bin) + 1) / (count(*) + 7) AS p
    FROM binned GROUP BY ALL)
SELECT merchant_category, week_start, txn_count, sum((p - q) * ln(p / q)) AS drift
FROM (SELECT *, first_value(p) OVER (PARTITION BY merchant_category, bin ORDER BY week_start) AS q FROM shares)
GROUP BY ALL"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the amounts in each merchant category."""
    return sketches.estimate_amount_quantiles(EVENTS.read(spark, data_dir))


def approx_flagged_users(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Estimate the number of distinct users flagged by each row-level rule per day and over seven days."""
    return sketches.estimate_flagged_users(EVENTS.read(spark, data_dir), rules)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and merchants that account for at least 1% of all transactions."""
    return sketches.find_heavy_hitters(EVENTS.read(spark, data_dir))
