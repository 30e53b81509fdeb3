"""Fraud detection on the user-merchant graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.operators import networks
from paysieve.plans import sql_parts as sql
from paysieve.sources.datasets import EVENTS


def fraud_rings(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Find connected components of users with flagged transactions at the same merchant in the same window."""
    return networks.detect_fraud_rings(EVENTS.read(spark, data_dir), rules)


FRAUD_RINGS_SQL = f"""
WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY merchant_id, {sql.WINDOW_START}) AS host
    FROM {sql.TIMED_EVENTS} WHERE merchant_id IS NOT NULL AND {sql.FLAGGED} QUALIFY user_id <> host),
links AS (FROM (FROM visits UNION SELECT host, user_id FROM visits)),
reached AS (
    SELECT user_id, user_id AS label FROM links
    UNION
    SELECT host, label FROM reached JOIN links USING (user_id) WHERE label < host)
SELECT user_id, min(label) AS ring_id, count(*) OVER (PARTITION BY min(label)) AS ring_size
FROM reached GROUP BY user_id"""


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's risk by propagating known fraud through shared merchants for ten iterations."""
    return networks.propagate_risk(EVENTS.read(spark, data_dir))


PROPAGATED_RISK_SQL = """
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT DISTINCT user_id, merchant_id, bool_or(is_fraud IS TRUE) OVER (PARTITION BY user_id) AS known_fraud
    FROM txn_events WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL),
spread AS (
    SELECT DISTINCT user_id, known_fraud, known_fraud::DOUBLE AS risk, 0 AS step FROM edges
    UNION ALL
    SELECT user_id, known_fraud, (known_fraud::DOUBLE + avg(risk)) / 2, step + 1
    FROM edges JOIN (
        SELECT merchant_id, step, avg(risk) AS risk FROM spread JOIN edges USING (user_id)
        WHERE step < 10 GROUP BY ALL) USING (merchant_id)
    GROUP BY user_id, known_fraud, step)
SELECT user_id, known_fraud, risk FROM spread WHERE step = 10"""
