"""Maintain the profile and user averages tables. Both should be bucketed by ``user_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import finite_or_null, present
from paysieve.maintenance.merge import upsert
from paysieve.operators.profiles import snapshot_to_changes, latest_changes
from paysieve.sources.tables import IdempotencyKey, Table, repartition_for_write


def load_profiles(table: Table, profiles: DataFrame) -> None:
    """Overwrite the profile table with a snapshot."""
    table.overwrite(repartition_for_write(table, snapshot_to_changes(profiles)))


def apply_changes(table: Table, changes: DataFrame) -> None:
    """Upsert a change feed batch into the profile table, tolerating duplicates and out-of-order loads.

    Deletes are kept as tombstones so that an older change cannot restore a deleted profile.
    """
    upsert(table, latest_changes(changes), ["user_id"], latest_changes)


def current_profiles(table: Table) -> DataFrame:
    """Return each non-deleted profile with the id and timestamp of its latest change."""
    active_profiles = table.read().filter(~F.col("is_deleted"))
    return active_profiles.select(
        "user_id", "home_country", "avg_amount", "change_id", "changed_at"
    )


def add_load(averages_table: Table, events: DataFrame, load_id: int) -> None:
    """Add the finite amounts from one load to each user's running totals. Idempotent per ``load_id``."""

    def aggregate_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy("user_id").agg(
            F.sum("amount_count").alias("amount_count"),
            F.sum("amount_sum").alias("amount_sum"),
            (F.sum("amount_sum") / F.sum("amount_count")).alias("avg_amount"),
            F.max("last_load").alias("last_load"),
        )

    amounts = events.filter(
        present("user_id") & finite_or_null("amount").isNotNull()
    ).select(
        "user_id",
        F.lit(1).cast("long").alias("amount_count"),
        F.col("amount").alias("amount_sum"),
        F.lit(load_id).alias("last_load"),
    )
    upsert(
        averages_table,
        aggregate_totals(amounts),
        ["user_id"],
        aggregate_totals,
        IdempotencyKey(f"load-{load_id}"),
    )
