"""Build user profiles from payments, track their change history, and check payments against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.times import MIN_TIME_MICROS
from paysieve.functions.values import (
    finite_or_null,
    is_true,
    normalize_country,
    present,
)
from paysieve.operators.rules import is_spike
from paysieve.operators.running import (
    TiePolicy,
    max_agg,
    min_agg,
    with_running_aggregates,
)
from paysieve.operators.skew import HotKeys, salted_lookup_join
from paysieve.schemas import PROFILE_CHANGE

# Order matters: the sort keys that rank a user's changes come first, followed by the payload columns.
_CHANGE_SORT_COLUMNS = (
    "changed_at",
    "change_id",
    "is_deleted",
    "home_country",
    "avg_amount",
)


def user_profiles(events: DataFrame) -> DataFrame:
    """Compute each known user's activity, mean finite amount and home country from their payments.

    The home country comes from the earliest timestamped row with a known country; ties go to the smallest
    code. Selecting it requires a sort, so payments are first pre-aggregated by country, which does not.
    """
    first_seen_country = F.when(
        present("first_seen", "country"), F.struct("first_seen", "country")
    )
    return (
        events.filter(present("user_id"))
        .groupBy("user_id", normalize_country("country").alias("country"))
        .agg(
            F.count("*").alias("rows"),
            F.count(finite_or_null("amount")).alias("amount_count"),
            F.sum(finite_or_null("amount")).alias("amount_sum"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("txn_count"),
            F.try_divide(F.sum("amount_sum"), F.sum("amount_count")).alias(
                "avg_amount"
            ),
            F.min(first_seen_country)["country"].alias("home_country"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def snapshot_to_changes(profiles: DataFrame) -> DataFrame:
    """Convert a profile snapshot to change records with a null id and timestamp, which sort before all others."""
    return profiles.withColumns(
        {
            "change_id": F.lit(None).cast("long"),
            "changed_at": F.lit(None).cast("timestamp"),
            "is_deleted": F.lit(False),
        }
    ).select(*PROFILE_CHANGE.names)


def latest_changes(changes: DataFrame, *per: str) -> DataFrame:
    """Return the latest change for each user and ``per`` columns, breaking ties by highest ``change_id``."""
    group_keys = ["user_id", *per]
    sort_columns = [name for name in _CHANGE_SORT_COLUMNS if name not in group_keys]
    return (
        changes.groupBy(*group_keys)
        .agg(F.max(F.struct(*sort_columns)).alias("latest"))
        .select(*group_keys, "latest.*")
    )


def build_profile_history(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every profile version with its validity period (SCD Type 2). A null bound is open-ended."""
    versions = latest_changes(changes, "changed_at").unionByName(
        snapshot_to_changes(profiles)
    )
    next_change_agg = {"valid_until": min_agg(F.col("changed_at"))}
    with_valid_until = with_running_aggregates(
        versions, ["user_id"], -_effective_from(), next_change_agg, TiePolicy.EXCLUDE
    )
    return with_valid_until.filter(~F.col("is_deleted")).select(
        "user_id",
        F.col("changed_at").alias("valid_from"),
        "valid_until",
        "change_id",
        "home_country",
        "avg_amount",
    )


def with_profile_as_of(
    events: DataFrame, profiles: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add ``change_id`` and ``avg_amount`` from the user's profile as of ``event_time``.

    Payments and changes are unioned into one timeline per user and the latest change is
    forward-filled, so a payment never matches more than one change.
    """
    avg_amount = F.when(~F.col("is_deleted"), F.col("avg_amount")).alias("avg_amount")
    versions = changes.unionByName(snapshot_to_changes(profiles)).select(
        "user_id",
        _effective_from().alias("_at"),
        F.struct("changed_at", "change_id", avg_amount).alias("_version"),
    )
    # A payment with a null event time sorts before the snapshot, so it matches no profile.
    payments = events.withColumn(
        "_at", F.coalesce(F.unix_micros("event_time"), F.lit(MIN_TIME_MICROS - 1))
    )
    timeline = payments.unionByName(versions, allowMissingColumns=True)
    forward_filled = with_running_aggregates(
        timeline,
        ["user_id"],
        F.col("_at"),
        {"_in_force": max_agg(F.col("_version"))},
        TiePolicy.INCLUDE,
    )
    enriched_payments = forward_filled.filter(F.col("_version").isNull())
    return enriched_payments.select(
        *events.columns, "_in_force.change_id", "_in_force.avg_amount"
    )


def check_against_profiles(
    events: DataFrame,
    profiles: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``has_profile``, ``avg_amount``, ``spike_flag`` and ``away_flag`` based on the user's stored profile."""
    profile_lookup = profiles.select(
        "user_id", "avg_amount", "home_country", F.lit(True).alias("has_profile")
    )
    return salted_lookup_join(events, profile_lookup, ["user_id"], hot=hot_keys).select(
        *events.columns,
        is_true(F.col("has_profile")).alias("has_profile"),
        "avg_amount",
        is_spike("avg_amount", rules).alias("spike_flag"),
        is_true(
            normalize_country("country") != normalize_country("home_country")
        ).alias("away_flag"),
    )


def audit_client_averages(
    events: DataFrame, profiles: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Find users whose client-reported average differs from the stored one, and count missed and false spikes."""
    profile_lookup = profiles.select("user_id", "avg_amount").filter(
        finite_or_null("avg_amount").isNotNull()
    )
    is_client_spike = is_spike("user_avg_amount", rules)
    is_profile_spike = is_spike("avg_amount", rules)
    return (
        salted_lookup_join(
            events.select("user_id", "amount", "user_avg_amount"),
            profile_lookup,
            ["user_id"],
            "inner",
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(~F.col("user_avg_amount").eqNullSafe(F.col("avg_amount"))).alias(
                "mismatch_count"
            ),
            F.count_if(is_profile_spike & ~is_client_spike).alias("hidden_spikes"),
            F.count_if(is_client_spike & ~is_profile_spike).alias("false_spikes"),
        )
        .filter(F.col("mismatch_count") > 0)
    )


def _effective_from() -> Column:
    return F.coalesce(F.unix_micros("changed_at"), F.lit(MIN_TIME_MICROS))
