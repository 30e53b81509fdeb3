"""User profiles, and spike detection against server-side averages that the client cannot tamper with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.maintenance.profiles import apply_changes, current_profiles, load_profiles
from paysieve.operators import profiles, spikes
from paysieve.operators.rules import is_spike
from paysieve.plans import sql_parts as sql
from paysieve.sources.datasets import EVENTS, PROFILE_CHANGES, PROFILES
from paysieve.sources.tables import DEFAULT_BUCKETS
from paysieve.sources.workspace import Workspace


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return EVENTS.read(spark, data_dir).select(
        "transaction_id", "user_id", "event_time", "amount"
    )


def build_user_profiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store each user's average amount and home country, derived from their transactions."""
    table = Workspace(spark, work_dir).table("user_profiles")
    table.overwrite(profiles.user_profiles(EVENTS.read(spark, data_dir)))
    return table.read()


USER_PROFILES_SQL = f"""
SELECT user_id, count(*) AS txn_count, avg(amount) FILTER (isfinite(amount)) AS avg_amount,
    first(place ORDER BY event_time, place) FILTER (event_time IS NOT NULL AND place IS NOT NULL) AS home_country,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (SELECT *, {sql.known_country()} AS place FROM txn_events WHERE user_id IS NOT NULL) GROUP BY ALL"""


def merge_profile_updates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge the CDC feed of inserts, updates and deletes into the profile store."""
    profile_store = Workspace(spark, work_dir).table(
        "profile_store", bucket_by=["user_id"], buckets=buckets
    )
    load_profiles(profile_store, PROFILES.read(spark, data_dir))
    apply_changes(profile_store, PROFILE_CHANGES.read(spark, data_dir))
    return current_profiles(profile_store)


CURRENT_PROFILES_SQL = """
SELECT user_id, home_country, avg_amount, change_id, changed_at FROM profile_updates
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
UNION ALL
SELECT user_id, home_country, avg_amount, NULL, NULL FROM user_profiles ANTI JOIN profile_updates USING (user_id)"""


def profile_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store every version of each profile with its validity interval (SCD Type 2)."""
    table = Workspace(spark, work_dir).table("profile_versions")
    table.overwrite(
        profiles.build_profile_history(
            PROFILES.read(spark, data_dir), PROFILE_CHANGES.read(spark, data_dir)
        )
    )
    return table.read()


PROFILE_VERSIONS_SQL = """
WITH kept AS (
    FROM profile_updates QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1)
SELECT user_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) AS valid_until,
    change_id, home_country, avg_amount
FROM (FROM kept UNION ALL BY NAME SELECT *, false AS is_deleted FROM user_profiles) QUALIFY NOT is_deleted"""


def spike_vs_profile_as_of(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Flag amount spikes relative to the stored profile average as of each transaction's event time."""
    snapshot = PROFILES.read(spark, data_dir)
    changes = PROFILE_CHANGES.read(spark, data_dir)
    enriched = profiles.with_profile_as_of(
        _read_payments(spark, data_dir), snapshot, changes
    )
    return enriched.withColumn("spike_flag", is_spike("avg_amount", rules)).drop(
        "amount"
    )


SPIKES_VS_PROFILE_SQL = """
WITH kept AS (
    FROM profile_updates QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1),
judged AS (
    SELECT e.transaction_id, e.user_id, e.event_time, e.amount, c.change_id,
        CASE WHEN c.change_id IS NULL THEN p.avg_amount WHEN NOT c.is_deleted THEN c.avg_amount END AS avg_amount
    FROM txn_events e
    ASOF LEFT JOIN kept c ON e.user_id = c.user_id AND e.event_time >= c.changed_at
    LEFT JOIN user_profiles p ON p.user_id = if(e.event_time IS NULL, NULL, e.user_id))
SELECT * EXCLUDE (amount), coalesce(amount > 3 * avg_amount, false) AS spike_flag FROM judged"""


def client_average_audit(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Find users whose clients misreport their average, and count the resulting missed and false spike alerts."""
    return profiles.audit_client_averages(
        EVENTS.read(spark, data_dir), PROFILES.read(spark, data_dir), rules
    )


CLIENT_AVERAGE_AUDIT_SQL = f"""
SELECT user_id, count(*) AS txn_count, count(*) FILTER (user_avg_amount IS DISTINCT FROM avg_amount) AS mismatch_count,
    count(*) FILTER (by_store AND NOT by_client) AS hidden_spikes,
    count(*) FILTER (by_client AND NOT by_store) AS false_spikes
FROM (
    SELECT *, {sql.AMOUNT_SPIKE} AS by_client, coalesce(amount > 3 * avg_amount, false) AS by_store
    FROM txn_events JOIN user_profiles USING (user_id) WHERE isfinite(avg_amount))
GROUP BY ALL HAVING mismatch_count > 0"""


def spike_vs_prior_average(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Flag amount spikes relative to the average of all the user's prior transactions."""
    return spikes.with_prior_average(_read_payments(spark, data_dir), rules).drop(
        "amount"
    )


SPIKES_VS_PRIOR_AVERAGE_SQL = f"""
SELECT transaction_id, user_id, event_time, count(*) OVER history AS prior_count,
    avg(cents) OVER history / 100 AS prior_avg,
    coalesce(cents * count(*) OVER history > 3 * sum(cents) OVER history, false) AS spike_flag
FROM (SELECT *, {sql.CENTS} AS cents FROM {sql.TIMED_EVENTS} WHERE isfinite(amount))
WINDOW history AS (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
UNION ALL
SELECT transaction_id, user_id, event_time, 0, NULL, false FROM txn_events
WHERE user_id IS NULL OR event_time IS NULL OR isfinite(amount) IS NOT TRUE"""


def spike_vs_trailing_week(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return amount spikes relative to the user's trailing seven-day average."""
    trailing_spikes = spikes.detect_trailing_spikes(
        _read_payments(spark, data_dir), rules
    )
    return trailing_spikes.withColumnsRenamed(
        {"trailing_count": "week_count", "trailing_avg": "week_avg"}
    )


SPIKES_VS_TRAILING_WEEK_SQL = f"""
SELECT transaction_id, user_id, event_time, amount, count(*) OVER past AS week_count,
    avg(cents) OVER past / 100 AS week_avg
FROM (SELECT *, {sql.CENTS} AS cents FROM {sql.TIMED_EVENTS} WHERE isfinite(amount))
WINDOW past AS (PARTITION BY user_id ORDER BY event_time RANGE INTERVAL 168 HOUR PRECEDING EXCLUDE GROUP)
QUALIFY cents * week_count > 3 * sum(cents) OVER past"""


def spike_free_average(
    spark: SparkSession, data_dir: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute each user's average amount, iteratively removing spikes so they cannot inflate it."""
    return spikes.compute_spike_free_averages(EVENTS.read(spark, data_dir), rules)


SPIKE_FREE_AVERAGES_SQL = f"""
WITH RECURSIVE amounts AS (
    SELECT user_id, list({sql.CENTS}) AS kept FROM txn_events
    WHERE user_id IS NOT NULL AND isfinite(amount) AND amount >= 0.01 GROUP BY ALL),
passes AS (
    SELECT user_id, kept, len(kept) AS all_count, list_sum(kept) AS total, 0 AS rounds FROM amounts
    UNION ALL
    SELECT user_id, rest, all_count, list_sum(rest), rounds + 1
    FROM (SELECT *, [cents FOR cents IN kept IF cents * len(kept) <= 3 * total] AS rest FROM passes)
    WHERE len(rest) < len(kept))
SELECT user_id, len(kept) AS kept_count, all_count - len(kept) AS removed_count,
    total / 100 / len(kept) AS clean_avg, rounds
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY user_id)"""
