"""Erase all stored data for deleted users."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.profiles import latest_changes
from paysieve.operators.skew import salted_lookup_join
from paysieve.session import materialize
from paysieve.sources.tables import ParquetTable, Table, repartition_for_write

logger = logging.getLogger(__name__)

# Broadcast user ids up to this total size to avoid shuffling the retained rows.
MAX_BROADCAST_BYTES = 32 << 20


def get_deleted_users(changes: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each user whose latest profile change is a delete."""
    return latest_changes(changes).filter("is_deleted").select("user_id")


def erase_users(
    table: Table, users: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Delete the given users' rows and return the ``erased_count`` of every partition that had rows.

    Only partitions with matching rows are rewritten, so a rerun is a no-op. Parquet tables keep no
    history, but Delta tables retain older versions until vacuumed.
    """
    table.recover()
    users_to_erase = materialize(
        users.select("user_id", F.lit(True).alias("_erased")).distinct()
    )
    can_broadcast = (
        users_to_erase.agg(F.sum(F.octet_length("user_id") + 16)).first()[0] or 0
    ) <= max_broadcast_bytes

    def flag_for_erasure(df: DataFrame) -> DataFrame:
        return (
            df.join(F.broadcast(users_to_erase), "user_id", "left")
            if can_broadcast
            else salted_lookup_join(df, users_to_erase, ["user_id"])
        )

    def drop_erased_rows(df: DataFrame) -> DataFrame:
        retained_df = (
            flag_for_erasure(df).filter(F.col("_erased").isNull()).select(*df.columns)
        )
        return (
            retained_df if can_broadcast else repartition_for_write(table, retained_df)
        )

    by_partition = table.placed(flag_for_erasure(table.read())).groupBy(*table.layout)
    report = materialize(by_partition.agg(F.count("_erased").alias("erased_count")))
    affected_df = report.filter(F.col("erased_count") > 0).select(
        *(F.col(name).cast("string") for name in table.layout)
    )
    if partitions := list(map(tuple, affected_df.collect())):
        table.rewrite(drop_erased_rows, partitions)
    for orphaned_dir in table.leftovers() if isinstance(table, ParquetTable) else ():
        logger.warning(
            "%s was left by an interrupted job and may hold erased rows; remove it",
            orphaned_dir,
        )
    return report
