"""Skew-resistant exact deduplication using only Spark SQL functions.

A Misra-Gries summary identifies candidate hot digests. These are counted exactly, and the id to keep
for each confirmed hot digest is broadcast so its duplicates are resolved map-side. Only the
remaining rows are shuffled by digest, and no shuffled group holds more than
``1 / (counters + 1)`` of all rows.

Texts are compared after lowercasing ASCII letters only; null equals empty. Each group keeps the row
with the largest ``doc_id``. Null ids rank lowest, and exactly one of any fully duplicated rows
is kept. Empty input produces an empty result.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paysieve.llm.documents import row_struct
from paysieve.session import materialize

DEFAULT_NUM_COUNTERS = 4096

# Each task summarises a block of ``_FAN_IN * counters`` rows, or merges ``_FAN_IN`` summaries.
_FAN_IN = 16


def mark_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, the group's ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` for each row.

    The texts are read once and never shuffled.
    """
    digests = materialize(docs.select("doc_id", _text_digest()))
    annotated = _resolve_hot_keys(digests, digests, counters)
    hot_duplicates = annotated.filter(_is_resolved_duplicate()).withColumn(
        "kept", F.lit(False)
    )
    marked = hot_duplicates.unionByName(
        _resolve_by_shuffle(annotated.filter(~_is_resolved_duplicate()))
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "digest")


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Deduplicate documents by text, preserving all columns regardless of their names."""
    digests = materialize(docs.select("doc_id", _text_digest()))
    # Wrap the digest in a generator so predicate pushdown does not recompute it.
    packed = docs.select(
        row_struct(), "doc_id", F.explode(F.array(_text_digest())).alias("digest")
    )
    candidates = _resolve_hot_keys(packed, digests, counters).filter(
        ~_is_resolved_duplicate()
    )
    return (
        candidates.select("row", _is_first_in_group().alias("kept"))
        .filter("kept")
        .select("row.*")
    )


def misra_gries(keys: DataFrame, num_rows: int, counters: int) -> DataFrame:
    """Find heavy hitters in the ``key`` column, returning at most ``counters`` rows of ``key`` and ``weight``.

    For ``num_rows`` input rows, a weight undercounts its key by at most ``num_rows / (counters + 1)``,
    so every key with a higher count is included. Blocks of bounded size are summarised first, then
    merged in a tree as in Agarwal et al., "Mergeable Summaries" (2012): sum the counters, subtract
    the weight at rank ``counters + 1`` from each, and keep those that remain positive.
    """
    num_blocks = max(1, math.ceil(num_rows / (_FAN_IN * counters)))
    # Assign rows to blocks independently of their key to avoid skew.
    block_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_blocks))
    summaries = keys.select(block_id.alias("block"), "key", F.lit(1).alias("weight"))
    weight_window = Window.partitionBy("block").orderBy(F.desc("weight"))
    decrement = F.nth_value("weight", counters + 1).over(
        _with_unbounded_frame(weight_window)
    )
    while True:
        merged = (
            summaries.repartition("block")
            .groupBy("block", "key")
            .agg(F.sum("weight").alias("weight"))
        )
        summaries = merged.withColumn(
            "weight", F.col("weight") - F.coalesce(decrement, F.lit(0))
        ).filter("weight > 0")
        if num_blocks == 1:
            return summaries.drop("block")
        num_blocks = math.ceil(num_blocks / _FAN_IN)
        summaries = summaries.withColumn("block", F.col("block") % num_blocks)


def _text_digest() -> Column:
    text = F.coalesce("text", F.lit(""))
    # ``lower`` is several times faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = F.length(text) == F.octet_length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.unhex(F.sha2(lowercased, 256)).alias("digest")


def _resolve_hot_keys(df: DataFrame, digests: DataFrame, counters: int) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to rows with a hot digest. At most ``counters`` digests are hot."""
    num_rows = digests.count()
    keyed = digests.withColumn("key", F.xxhash64("digest"))
    hot_digests = (
        keyed.join(
            F.broadcast(misra_gries(keyed.select("key"), num_rows, counters)),
            "key",
            "left_semi",
        )
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, num_rows // (counters + 1)))
    )
    return df.join(F.broadcast(materialize(hot_digests)), "digest", "left")


def _is_resolved_duplicate() -> Column:
    """Flag hot-digest rows whose id is not ``keep_id``. Rows with that id may repeat and still need deduplication."""
    return F.col("group_size").isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )


def _resolve_by_shuffle(df: DataFrame) -> DataFrame:
    group_window = _with_unbounded_frame(_dedup_window())
    return df.withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": F.coalesce("group_size", F.count("*").over(group_window)),
            "kept": _is_first_in_group(),
        }
    )


def _is_first_in_group() -> Column:
    return F.row_number().over(_dedup_window()) == 1


def _dedup_window() -> WindowSpec:
    return Window.partitionBy("digest").orderBy(F.desc("doc_id"))


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
