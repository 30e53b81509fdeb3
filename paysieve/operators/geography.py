"""Location-based fraud rules beyond the static list of high-risk countries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import (
    MIN_TIME_MICROS,
    MAX_TIME_MICROS,
    HOUR,
    add_duration,
)
from paysieve.functions.values import normalize_country, present
from paysieve.operators.rules import GEO_ANOMALY
from paysieve.operators.running import (
    TiePolicy,
    max_agg,
    min_agg,
    with_running_aggregates,
    with_group_aggregates,
)
from paysieve.operators.skew import salted_lookup_join

# Watchlists with up to this many entries are broadcast and scanned linearly.
MAX_BROADCAST_ENTRIES = 1_000


def filter_known_user_and_country(events: DataFrame) -> DataFrame:
    """Normalize ``country`` and keep the rows with a user id and a known country."""
    return events.withColumn("country", normalize_country("country")).filter(
        present("user_id", "country")
    )


def detect_foreign_transactions(events: DataFrame) -> DataFrame:
    """Return timestamped rows from outside ``home_country``, the country of the user's first payment."""
    valid_events = filter_known_user_and_country(events).filter(present("event_time"))
    with_first_txn = with_group_aggregates(
        valid_events,
        ["user_id"],
        {"_first": min_agg(F.struct("event_time", "country"))},
    )
    home_country = F.col("_first.country")
    return with_first_txn.filter(F.col("country") != home_country).select(
        *events.columns, home_country.alias("home_country")
    )


def detect_country_changes(events: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Return payments made within ``max_gap`` of the user's previous payment but from a different country."""
    txn_struct = F.struct("event_time", "transaction_id", "country")
    transactions = (
        filter_known_user_and_country(events)
        .filter(present("event_time"))
        .select("user_id", txn_struct.alias("visit"))
    )
    with_previous_txn = with_running_aggregates(
        transactions,
        ["user_id"],
        F.col("visit"),
        {"previous": max_agg(F.col("visit"))},
        TiePolicy.IRRELEVANT,
    )
    return (
        with_previous_txn.filter(F.col("visit.country") != F.col("previous.country"))
        .filter(
            F.col("visit.event_time") <= add_duration("previous.event_time", max_gap)
        )
        .select(
            "user_id",
            "visit.transaction_id",
            "visit.event_time",
            "visit.country",
            F.col("previous.transaction_id").alias("previous_transaction_id"),
            F.col("previous.event_time").alias("previous_time"),
            F.col("previous.country").alias("previous_country"),
        )
        .distinct()
    )


def flag_watchlisted(
    events: DataFrame, watchlist: DataFrame, max_broadcast: int = MAX_BROADCAST_ENTRIES
) -> DataFrame:
    """Flag rows whose country was watchlisted at ``event_time`` and add the smallest matching ``entry_id``.

    Countries must match exactly. Overlapping entries never duplicate rows.
    """
    periods = watchlist.filter(present("country")).select(
        "country",
        "entry_id",
        F.coalesce(F.unix_micros("listed_from"), F.lit(MIN_TIME_MICROS)).alias("start"),
        F.coalesce(F.unix_micros("listed_until"), F.lit(MAX_TIME_MICROS)).alias("end"),
    )
    match_fn = (
        _match_by_broadcast if watchlist.count() <= max_broadcast else _match_as_of
    )
    return match_fn(events, periods).withColumns(
        GEO_ANOMALY.columns(F.col("entry_id").isNotNull())
    )


def _match_by_broadcast(events: DataFrame, periods: DataFrame) -> DataFrame:
    periods_by_country = periods.groupBy("country").agg(
        F.collect_list(F.struct("entry_id", "start", "end")).alias("_periods")
    )
    event_micros = F.unix_micros("event_time")
    active_periods = F.filter(
        "_periods",
        lambda period: (period["start"] <= event_micros)
        & (event_micros < period["end"]),
    )
    return events.join(F.broadcast(periods_by_country), "country", "left").select(
        *events.columns, F.array_min(active_periods["entry_id"]).alias("entry_id")
    )


def _match_as_of(events: DataFrame, periods: DataFrame) -> DataFrame:
    """As-of join by forward-filling each country's active entry, so a payment matches at most one entry."""
    listings = _build_watchlist_timeline(periods).select(
        "country", "_at", F.struct("_at", "entry_id").alias("_listing")
    )
    payments = events.withColumn(
        "_at", F.coalesce(F.unix_micros("event_time"), F.lit(MIN_TIME_MICROS - 1))
    )
    timeline = payments.unionByName(listings, allowMissingColumns=True)
    forward_filled = with_running_aggregates(
        timeline,
        ["country"],
        F.col("_at"),
        {"_in_force": max_agg(F.col("_listing"))},
        TiePolicy.INCLUDE,
    )
    return forward_filled.filter(F.col("_listing").isNull()).select(
        *events.columns, "_in_force.entry_id"
    )


def _build_watchlist_timeline(periods: DataFrame) -> DataFrame:
    """Return the smallest active ``entry_id``, if any, for each country and period boundary.

    Time is bucketed at every power-of-two size (dyadic intervals). A period is covered by its first and
    last full bucket of each size, and a timestamp falls in one bucket per size, so overlapping periods
    are never joined to each other.
    """
    bucket_sizes = F.explode(
        F.lit([1 << bit for bit in range(MAX_TIME_MICROS.bit_length())])
    ).alias("size")
    size = F.col("size")
    start = F.col("start")
    end = F.col("end")
    boundary = F.col("_at")
    first_bucket = start + F.pmod(-start, size)
    last_bucket = end - F.pmod(end, size) - size
    join_keys = ["country", "size", "cell"]
    covered_buckets = (
        periods.select("*", bucket_sizes)
        .filter(first_bucket <= last_bucket)
        .withColumn("cell", F.explode(F.array(first_bucket, last_bucket)))
        .groupBy(*join_keys)
        .agg(F.min("entry_id").alias("entry_id"))
    )
    boundaries = periods.select(
        "country", F.explode(F.array(start, end)).alias("_at")
    ).distinct()
    boundary_buckets = boundaries.select("*", bucket_sizes).withColumn(
        "cell", boundary - F.pmod(boundary, size)
    )
    return (
        salted_lookup_join(boundary_buckets, covered_buckets, join_keys)
        .groupBy("country", "_at")
        .agg(F.min("entry_id").alias("entry_id"))
    )
