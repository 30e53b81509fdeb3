"""Incremental merge strategies whose cost scales with the changed data rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import is_true
from paysieve.session import materialize
from paysieve.sources.tables import IdempotencyKey, Table, repartition_for_write

# Broadcast up to this many source keys, as 8-byte hashes, to avoid shuffling the existing rows.
MAX_BROADCAST_KEYS = 2_000_000

ROW_HASH = "row_hash"


def upsert(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    idempotency_key: IdempotencyKey | None = None,
) -> None:
    """Upsert ``source_df`` (one row per key) by applying ``merge_fn`` to its union with the matching existing rows.

    Only partitions where an existing row changes are rewritten; new keys are appended to the others.
    All rows for a key must be in the same partition. An additive ``merge_fn`` needs an ``idempotency_key``
    to be safe to retry. With one, partitions with new keys are also rewritten, so the upsert is a single write.
    """
    if not table.exists():
        table.append(merge_fn(source_df).filter(F.lit(False)))
    table.recover()
    source_df = materialize(source_df)
    partitions = table.parts_of(source_df)
    matched_df = materialize(
        _null_safe_join(
            _prefilter_by_keys(table.read(partitions), source_df, keys),
            source_df,
            keys,
            "left_semi",
        )
    )
    merged_df = materialize(
        merge_fn(matched_df.unionByName(source_df, allowMissingColumns=True))
    )
    if not idempotency_key and set(merged_df.columns) == set(matched_df.columns):
        partitions = table.parts_of(
            _null_safe_join(matched_df, merged_df, matched_df.columns, "left_anti")
        )
    is_rewritten = is_true(F.expr(table.predicate(partitions)))

    def apply_updates(existing_df: DataFrame) -> DataFrame:
        updates_df = table.placed(merged_df).filter(is_rewritten)
        return repartition_for_write(
            table,
            _null_safe_join(existing_df, updates_df, keys, "left_anti").unionByName(
                updates_df, True
            ),
        )

    if partitions:
        table.rewrite(apply_updates, partitions, idempotency_key)
    if not idempotency_key:
        table.append(
            repartition_for_write(
                table,
                _null_safe_join(
                    table.placed(merged_df).filter(~is_rewritten),
                    matched_df,
                    keys,
                    "left_anti",
                ),
            )
        )


def insert_new(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> None:
    """Append the rows of ``source_df`` (one row per key) whose key is not already in the table.

    Key comparison is null-safe. The insert is idempotent and never rewrites existing files.
    """
    if table.exists():
        table.recover()
        source_df = materialize(source_df)
        existing_df = _prefilter_by_keys(
            table.read(table.parts_of(source_df)), source_df, keys, max_broadcast_keys
        )
        source_df = _null_safe_join(source_df, existing_df, keys, "left_anti")
    table.append(repartition_for_write(table, source_df))


def insert_distinct(table: Table, df: DataFrame) -> None:
    """Append the distinct rows that are not already in the table, adding a ``row_hash`` column.

    The initial lookup scans only that column. Full rows are compared only in partitions with a hash match.
    """
    source_df = df.distinct().withColumn(ROW_HASH, F.xxhash64(*df.columns))
    if table.exists():
        table.recover()
        source_df = materialize(source_df)
        existing_df = _prefilter_by_keys(
            table.read(table.parts_of(source_df)), source_df, [ROW_HASH]
        )
        if matched_partitions := table.parts_of(
            _null_safe_join(existing_df, source_df, [ROW_HASH], "left_semi")
        ):
            source_df = _null_safe_join(
                source_df,
                _prefilter_by_keys(
                    table.read(matched_partitions), source_df, [ROW_HASH]
                ),
                df.columns,
                "left_anti",
            )
    table.append(repartition_for_write(table, source_df))


def _prefilter_by_keys(
    existing_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter existing rows by source key hash if the hashes can be broadcast. May keep false positives."""
    if source_df.count() > max_broadcast_keys:
        return existing_df
    key_hashes = source_df.select(F.xxhash64(*keys).alias("_hash"))
    return existing_df.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_hash"), "left_semi"
    )


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join with null-safe key equality."""
    return left_df.join(
        right_df.select(F.struct(*keys).alias("_key")),
        F.struct(*keys) == F.col("_key"),
        how,
    )
