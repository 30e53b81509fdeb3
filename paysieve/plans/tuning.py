"""Analyses for tuning rule parameters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.operators import evaluation, labels, mining
from paysieve.plans import sql_parts as sql
from paysieve.plans.learning import HOLDOUT_START
from paysieve.sources.datasets import EVENTS, FRAUD_REPORTS, RULE_SETTINGS


def rule_overlap(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Count transactions by fraud label and combination of matched rules, including those that match none."""
    return evaluation.compute_rule_overlap(EVENTS.read(spark, data_dir), rules)


_RULE_HITS_SQL = f"""(
    SELECT is_fraud, fraud_type, {sql.HIGH_AMOUNT} AS high_amount, {sql.GEO_ANOMALY} AS geo_anomaly,
        {sql.AMOUNT_SPIKE} AS amount_spike, {sql.IN_VELOCITY_ALERT} AS velocity_fraud
    FROM txn_events)"""

RULE_OVERLAP_SQL = f"""
SELECT CASE WHEN is_fraud THEN coalesce(fraud_type, 'untyped') WHEN NOT is_fraud THEN 'honest'
        ELSE 'unlabelled' END AS label,
    high_amount, geo_anomaly, amount_spike, velocity_fraud, count(*) AS txn_count
FROM {_RULE_HITS_SQL} GROUP BY ALL"""


def rule_precision_recall(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute precision and recall against the fraud labels, per rule and for all rules combined."""
    return evaluation.compute_precision_recall(EVENTS.read(spark, data_dir), rules)


PRECISION_RECALL_SQL = f"""
WITH hits AS (SELECT *, high_amount OR geo_anomaly OR amount_spike OR velocity_fraud AS any_rule FROM {_RULE_HITS_SQL})
SELECT rule_name, count(*) FILTER (hit AND is_fraud) AS true_positives,
    count(*) FILTER (hit AND NOT is_fraud) AS false_positives,
    count(*) FILTER (NOT hit AND is_fraud) AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS rule_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS rule_recall
FROM hits UNPIVOT (hit FOR rule_name IN (high_amount, geo_anomaly, amount_spike, velocity_fraud, any_rule))
GROUP BY rule_name"""


def backtest_rule_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and true positives over the full history for each candidate rule configuration."""
    return evaluation.backtest(
        EVENTS.read(spark, data_dir), RULE_SETTINGS.read(spark, data_dir)
    )


BACKTEST_SQL = """
WITH settings AS (
    SELECT setting_id, coalesce(high_amount_threshold, 1000) AS threshold,
        coalesce(amount_spike_multiplier, 3) AS multiplier,
        coalesce(geo_risk_countries, ['NG', 'RU', 'KP', 'IR']) AS countries, coalesce(velocity_threshold, 5) AS most,
        if(velocity_window_minutes >= 1, velocity_window_minutes, 5)::BIGINT * 60000000 AS width
    FROM rule_settings),
labels AS (
    SELECT setting_id,
        (SELECT list(is_fraud) FROM txn_events WHERE amount > threshold) AS high_amount,
        (SELECT list(is_fraud) FROM txn_events WHERE list_contains(countries, country)) AS geo_anomaly,
        (SELECT list(is_fraud) FROM txn_events WHERE amount > user_avg_amount * multiplier) AS amount_spike,
        (SELECT list(any_fraud) FROM (
            SELECT bool_or(is_fraud) AS any_fraud FROM txn_events WHERE event_time IS NOT NULL
            GROUP BY user_id, epoch_us(event_time) // width HAVING count(*) > most)) AS velocity_fraud
    FROM settings)
SELECT setting_id, rule_name, coalesce(len(alerts), 0) AS alert_count,
    coalesce(len([fraud FOR fraud IN alerts IF fraud]), 0) AS fraud_count
FROM labels UNPIVOT INCLUDE NULLS (alerts FOR rule_name IN (high_amount, geo_anomaly, amount_spike, velocity_fraud))"""


def amount_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the high-amount rule at every possible threshold."""
    return evaluation.compute_threshold_curve(EVENTS.read(spark, data_dir))


THRESHOLD_CURVE_SQL = """
SELECT DISTINCT amount + 0.0 AS threshold, count(*) OVER above AS alert_count,
    count(*) FILTER (is_fraud) OVER above AS fraud_count, fraud_count / nullif(alert_count, 0) AS rule_precision,
    fraud_count / nullif(count(*) FILTER (is_fraud) OVER (), 0) AS rule_recall
FROM txn_events WHERE isfinite(amount) AND is_fraud IS NOT NULL
WINDOW above AS (ORDER BY amount DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)"""


def lateness_tradeoff(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Count dropped late rows and missed velocity alerts for several watermark delays."""
    return evaluation.evaluate_watermark_delays(EVENTS.read(spark, data_dir), rules)


LATENESS_TRADEOFF_SQL = f"""
WITH clocked AS (
    SELECT user_id, {sql.WINDOW_START} + INTERVAL 5 MINUTE AS window_end,
        max(event_time) OVER (ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS clock
    FROM txn_events WHERE event_time IS NOT NULL),
windows AS (
    SELECT allowance_minutes, user_id, window_end, count(*) AS total,
        count(*) FILTER (window_end <= clock - to_minutes(allowance_minutes)) AS late
    FROM (SELECT *, unnest([0, 1, 10, 60, 360, 1440]) AS allowance_minutes FROM clocked) GROUP BY ALL)
SELECT allowance_minutes, sum(late)::BIGINT AS late_rows, count(*) FILTER (total - late > 5) AS alerts_kept,
    count(*) FILTER (total > 5 AND total - late <= 5) AS alerts_lost
FROM windows GROUP BY ALL"""


def verdict_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure verdict delays and reversals to determine when labels are stable enough for tuning."""
    return labels.compute_verdict_delays(
        EVENTS.read(spark, data_dir), FRAUD_REPORTS.read(spark, data_dir)
    )


VERDICT_DELAYS_SQL = """
SELECT days_waited, count(*) AS transaction_count, count(*) FILTER (verdicts[-1]) AS fraud_count,
    count(*) FILTER (verdicts[1] <> verdicts[-1]) AS reversed_count
FROM (
    SELECT greatest(epoch_us(min(reported_at)) - epoch_us(min(received_at)), 0) // 86400000000 AS days_waited,
        list(r.is_fraud ORDER BY reported_at, report_id) AS verdicts
    FROM txn_events JOIN fraud_reports r USING (transaction_id) WHERE r.is_fraud IS NOT NULL GROUP BY transaction_id)
GROUP BY ALL"""


def mine_rule_candidates(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Mine minimal feature combinations for fraud that row-level rules miss and evaluate them on the holdout set."""
    return mining.rule_candidates(EVENTS.read(spark, data_dir), holdout_start, rules)


RULE_CANDIDATES_SQL = f"""
WITH taken AS (
    SELECT *, list_min([band FOR band IN [10, 50, 100, 250, 500, 1000] IF band >= amount]) AS band,
        received_at < TIMESTAMPTZ '2025-03-24 00:00:00+00' AS earlier
    FROM txn_events WHERE is_fraud IS NOT NULL AND NOT {sql.FLAGGED}),
masked AS (
    SELECT if(used & 1 > 0, merchant_category, NULL) AS merchant_category,
        if(used & 2 > 0, merchant_id, NULL) AS merchant_id, if(used & 4 > 0, country, NULL) AS country,
        if(used & 8 > 0, band, NULL) AS amount_band, used, earlier, is_fraud
    FROM (SELECT *, unnest(range(1, 16)) AS used FROM taken)),
qualified AS (
    SELECT merchant_category, merchant_id, country, amount_band, used,
        count(*) FILTER (earlier) AS match_count, count(*) FILTER (earlier AND is_fraud) AS fraud_count,
        count(*) FILTER (NOT earlier) AS later_match_count,
        count(*) FILTER (NOT earlier AND is_fraud) AS later_fraud_count
    FROM masked WHERE bit_count(used) = list_count([merchant_category, merchant_id, country, amount_band::VARCHAR])
    GROUP BY ALL HAVING fraud_count >= 3 AND fraud_count * 4 >= match_count
        AND fraud_count * 200 >= (SELECT count(*) FROM taken WHERE earlier AND is_fraud))
SELECT * EXCLUDE (used) FROM qualified q WHERE NOT EXISTS (
    FROM qualified p WHERE p.used <> q.used AND p.used & q.used = p.used
        AND coalesce(p.merchant_category = q.merchant_category, true) AND coalesce(p.merchant_id = q.merchant_id, true)
        AND coalesce(p.country = q.country, true) AND coalesce(p.amount_band = q.amount_band, true))"""
