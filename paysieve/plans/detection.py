"""Batch queries that apply the fraud detection rules to stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.operators import alerts, geography, velocity
from paysieve.operators import rules as row_rules
from paysieve.plans import sql_parts as sql
from paysieve.sources.datasets import EVENTS, WATCHLIST


def flag_high_amount(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Flag transactions whose amount exceeds the threshold."""
    return row_rules.flag_high_amount(
        EVENTS.read(spark, data_dir).select("transaction_id", "amount"), rules
    )


HIGH_AMOUNT_FLAGS_SQL = f"""
SELECT transaction_id, amount, {sql.HIGH_AMOUNT} AS fraud_flag, if(fraud_flag, 'high_amount', NULL) AS fraud_reason
FROM txn_events"""


def flag_risky_country(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Flag transactions from countries on the high-risk list."""
    return row_rules.flag_risky_country(
        EVENTS.read(spark, data_dir).select("transaction_id", "country"), rules
    )


RISKY_COUNTRY_FLAGS_SQL = f"""
SELECT transaction_id, country, {sql.GEO_ANOMALY} AS geo_flag, if(geo_flag, 'high_risk_country', NULL) AS geo_reason
FROM txn_events"""


def flag_amount_spike(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Flag amount spikes relative to the client-reported user average."""
    events = EVENTS.read(spark, data_dir).select(
        "transaction_id", "amount", "user_avg_amount"
    )
    return row_rules.flag_amount_spike(events, rules)


AMOUNT_SPIKE_FLAGS_SQL = f"""
SELECT transaction_id, amount, user_avg_amount, {sql.AMOUNT_SPIKE} AS amount_spike_flag,
    if(amount_spike_flag, 'amount_spike_3x_average', NULL) AS amount_spike_reason
FROM txn_events"""


def flag_transactions(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Add the flag and reason columns of all three row-level rules to every stored transaction."""
    return row_rules.flag_transactions(EVENTS.read(spark, data_dir), rules)


ALL_FLAGS_SQL = (
    f"SELECT {sql.EVENT_FIELDS}, received_at, {sql.FLAGS_AND_REASONS} FROM txn_events"
)


def flag_watchlist_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions from countries that were on the watchlist at event time."""
    events = EVENTS.read(spark, data_dir).select(
        "transaction_id", "country", "event_time"
    )
    flagged = geography.flag_watchlisted(events, WATCHLIST.read(spark, data_dir))
    return flagged.select(*events.columns, "geo_flag", "geo_reason", "entry_id")


WATCHLIST_FLAGS_SQL = """
SELECT transaction_id, country, event_time, entry_id IS NOT NULL AS geo_flag,
    if(geo_flag, 'high_risk_country', NULL) AS geo_reason, entry_id
FROM (
    SELECT *, (
        SELECT min(entry_id) FROM country_watchlist w
        WHERE w.country = e.country AND event_time >= coalesce(listed_from, '-infinity')
            AND event_time < coalesce(listed_until, 'infinity')) AS entry_id
    FROM txn_events e)"""


def velocity_windows(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the tumbling windows in which a user's transaction count exceeds the velocity threshold."""
    return velocity.detect_velocity_windows(EVENTS.read(spark, data_dir), rules)


VELOCITY_WINDOWS_SQL = f"SELECT * FROM {sql.velocity_windows('txn_events')}"


def unified_alerts(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the alerts from all four rules in a common schema."""
    return alerts.unified_alerts(EVENTS.read(spark, data_dir), rules).select(
        *alerts.ALERT_COLUMNS
    )


ALERT_CONTENTS_SQL = (
    f"SELECT * FROM {sql.alerts('txn_events', sql.velocity_windows('txn_events'))}"
)


def velocity_alert_transactions(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the transactions that contributed to each velocity alert."""
    alert_transactions = velocity.get_velocity_alert_transactions(
        EVENTS.read(spark, data_dir), rules
    )
    return alert_transactions.select(
        "user_id",
        "window_start",
        "transaction_count",
        "transaction_id",
        "event_time",
        "amount",
    )


VELOCITY_ALERT_TRANSACTIONS_SQL = f"""
SELECT user_id, {sql.WINDOW_START} AS window_start,
    count(*) OVER (PARTITION BY user_id, window_start) AS transaction_count, transaction_id, event_time, amount
FROM txn_events WHERE event_time IS NOT NULL QUALIFY transaction_count > 5"""


def velocity_trailing(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return transactions over the velocity threshold in a trailing window, marking those tumbling windows miss."""
    events = EVENTS.read(spark, data_dir).select(
        "transaction_id", "user_id", "event_time"
    )
    return velocity.detect_trailing_velocity(events, rules)


TRAILING_VELOCITY_SQL = f"""
SELECT transaction_id, user_id, event_time,
    count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 299999999 PRECEDING) AS trailing_count,
    NOT {sql.IN_VELOCITY_ALERT} AS missed_by_fixed_window
FROM txn_events WHERE event_time IS NOT NULL QUALIFY trailing_count > 5"""


def split_payments(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Detect purchases split into several payments that each stay within the amount threshold."""
    return velocity.detect_split_payments(EVENTS.read(spark, data_dir), rules)


SPLIT_PAYMENTS_SQL = f"""
SELECT user_id, merchant_id, window_start, count(*) AS payment_count, sum({sql.CENTS}) / 100 AS total_amount
FROM (
    SELECT user_id, merchant_id, {sql.WINDOW_START} AS window_start, transaction_id, max(amount) AS amount
    FROM {sql.TIMED_EVENTS} WHERE merchant_id IS NOT NULL AND amount > 0 AND amount <= 1000 GROUP BY ALL)
GROUP BY ALL HAVING total_amount > 1000"""


def card_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a user mostly makes low-value payments at different merchants, which amount rules miss."""
    return velocity.detect_card_testing(EVENTS.read(spark, data_dir))


CARD_TESTS_SQL = f"""
SELECT user_id, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, count(DISTINCT merchant_id) AS merchant_count,
    merchant_count - count(DISTINCT merchant_id) FILTER (amount > 10) AS probed_count
FROM {sql.TIMED_EVENTS} WHERE amount > 0
GROUP BY user_id, window_start HAVING probed_count >= 3 AND probed_count > merchant_count / 2"""


def home_country_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions made outside the country of the user's first transaction."""
    events = EVENTS.read(spark, data_dir).select(
        "transaction_id", "user_id", "event_time", "country"
    )
    return geography.detect_foreign_transactions(events)


_EVENTS_WITH_COUNTRY_SQL = f"""(
    FROM (SELECT * REPLACE ({sql.known_country()} AS country) FROM {sql.TIMED_EVENTS}) WHERE country IS NOT NULL)"""

AWAY_FROM_HOME_SQL = f"""
SELECT transaction_id, user_id, event_time, country,
    first_value(country) OVER (PARTITION BY user_id ORDER BY event_time, country) AS home_country
FROM {_EVENTS_WITH_COUNTRY_SQL} QUALIFY country <> home_country"""


def country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect a user's consecutive transactions from different countries within an hour."""
    return geography.detect_country_changes(EVENTS.read(spark, data_dir))


COUNTRY_HOPS_SQL = f"""
SELECT user_id, transaction_id, event_time, country, lag(transaction_id) OVER visits AS previous_transaction_id,
    lag(event_time) OVER visits AS previous_time, lag(country) OVER visits AS previous_country
FROM {_EVENTS_WITH_COUNTRY_SQL}
WINDOW visits AS (PARTITION BY user_id ORDER BY event_time, transaction_id, country)
QUALIFY previous_country <> country AND event_time <= previous_time + INTERVAL 1 HOUR"""
