"""Two-pass external shuffle of a corpus into shards of equal row counts, using only Spark SQL functions.

A seeded hash distributes the records uniformly across buckets that fit in memory, and each bucket is
shuffled with Fisher-Yates. Concatenating the buckets gives a uniformly random permutation of all records,
which is split into shards. The texts cross the network once, and no global sort is needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.documents import unpack_row_columns, row_struct
from paysieve.operators.skew import hot_key_rows
from paysieve.session import materialize

BUCKET_BYTES = 8 << 20

# With more buckets than this, each task processes several buckets sequentially.
_MAX_TASKS = 1 << 19
# Estimated memory overhead per record, excluding its text.
_RECORD_BYTES = 256


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign every row a ``shard`` and a ``slot``, its contiguous zero-based index within the shard.

    Shard row counts differ by at most one. The order depends on the seed and each row's ``doc_id``
    and ``text``, not on the input partitioning; duplicate texts are distributed like any other rows.
    Null ids, null texts and duplicate rows are all preserved, and empty input returns no rows.
    Existing ``shard`` or ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    record_size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _RECORD_BYTES
    )
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    records, sizes = _salt_hot_keys(
        docs.select(shuffle_key.alias("draw"), record_size.alias("size"), row_struct())
    )
    total_rows, total_bytes = sizes.agg(F.count("*"), F.sum("size")).first()
    num_buckets = max(1, math.ceil((total_bytes or 0) / bucket_bytes))
    num_partitions = min(num_buckets, _MAX_TASKS)
    bucket = F.pmod("draw", F.lit(num_buckets)).alias("bucket")

    # collect_list order is nondeterministic, so sort each bucket by shuffle key before permuting it.
    sorted_records = F.array_sort(
        F.collect_list(F.struct("draw", "row")), _compare_by_draw
    )
    bucketed = (
        records.select("*", bucket)
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .agg(sorted_records.alias("records"))
    )
    permutation = fisher_yates(F.size("records"), F.xxhash64(F.lit(seed), "bucket"))
    shuffled = (
        bucketed.withColumn("place", permutation)
        .select("bucket", F.inline(F.arrays_zip("records", "place")))
        .join(
            _compute_bucket_offsets(sizes.select(bucket), num_buckets)
            .repartition(num_partitions, "bucket")
            .hint("shuffle_hash"),
            "bucket",
        )
    )
    position = F.col("start") + F.col("place")
    row_count = F.lit(max(1, total_rows)).cast("long")
    shard = _int_div(position * num_shards, row_count)
    slot = position - _int_div(shard * row_count + (num_shards - 1), F.lit(num_shards))
    return shuffled.select("*", "records.row").select(
        *unpack_row_columns(docs, shard=shard.cast("int"), slot=slot)
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to the new directory ``path`` and read it back.

    Each shard is a partition directory of Parquet files, and each file is sorted by slot.
    """
    shuffled = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return an array of each item's final position in a Fisher-Yates shuffle of ``size`` items (at least one).

    Step ``i`` swaps item ``i`` with the item at a random position from 0 to ``i``. Spark arrays are
    immutable, so instead of copying the array for every swap, each item is traced through the same
    swaps. It stays at its step's target until a later step targets that position, then moves to that
    step's own position until another step targets it, and so on. This takes O(n log n).
    """
    steps = F.sequence(F.lit(0), size - 1)

    def get_swap_target(step: Column) -> Column:
        return F.pmod(F.xxhash64(seed, step), step + 1).cast("int")

    def make_access(position: Column, step: Column) -> Column:
        return F.struct(position.alias("place"), step.alias("step"))

    # Each step accesses its own position and its swap target, which may be the same.
    target_accesses = F.filter(
        F.transform(steps, lambda step: make_access(get_swap_target(step), step)),
        lambda x: x["place"] != x["step"],
    )
    all_accesses = F.sort_array(
        F.concat(
            F.transform(steps, lambda step: make_access(step, step)), target_accesses
        )
    )

    def build_intervals(accesses: Column) -> Column:
        def make_interval(access: Column, index: Column) -> Column:
            next_access = F.get(accesses, index + 1)
            next_step = F.when(
                next_access["place"] == access["place"], next_access["step"]
            )
            return F.struct(
                access["step"].alias("step"),
                access["place"].alias("place"),
                next_step.alias("until"),
            )

        return F.transform(accesses, make_interval)

    def compute_final_positions(intervals: Column) -> Column:
        self_intervals = F.filter(
            intervals, lambda interval: interval["place"] == interval["step"]
        )
        successors = F.transform(
            self_intervals,
            lambda interval: F.coalesce(interval["until"], interval["step"]),
        )
        doubling_rounds = F.sequence(F.lit(0), F.log2(size).cast("int"))
        chain_ends = F.aggregate(
            doubling_rounds,
            successors,
            lambda ends, _: F.transform(ends, lambda end: ends[end]),
        )
        initial_intervals = F.sort_array(
            F.filter(
                intervals,
                lambda interval: interval["place"] == get_swap_target(interval["step"]),
            )
        )

        def resolve_positions(ends: Column) -> Column:
            return F.transform(
                initial_intervals,
                lambda interval: F.coalesce(ends[interval["until"]], interval["place"]),
            )

        return _let(chain_ends, resolve_positions)

    return _let(_let(all_accesses, build_intervals), compute_final_positions)


def _salt_hot_keys(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records with hot keys salted, and a materialized table of just their shuffle keys and sizes.

    Exact duplicate rows share a shuffle key (``draw``). If there are enough of them to form a hot key,
    each gets its own salted key so that they cannot overflow a bucket.
    """
    sizes = materialize(records.drop("row"))
    hot_key_counts = (
        sizes.groupBy("draw")
        .count()
        .filter(F.col("count") > hot_key_rows(records.sparkSession))
    )
    hot_keys = materialize(hot_key_counts.select("draw"))
    if hot_keys.isEmpty():
        return records, sizes
    salted_key = F.xxhash64("draw", F.monotonically_increasing_id())
    salted_records = materialize(
        records.join(hot_keys, "draw", "left_semi").withColumn("draw", salted_key)
    )
    return (
        records.join(hot_keys, "draw", "left_anti").unionByName(salted_records),
        sizes.join(hot_keys, "draw", "left_anti").unionByName(
            salted_records.drop("row")
        ),
    )


def _compute_bucket_offsets(members: DataFrame, num_buckets: int) -> DataFrame:
    """Compute each bucket's starting row offset. A task handles at most about ``sqrt(num_buckets)`` counts at once."""

    def exclusive_prefix_sum(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    block = _int_div(F.col("bucket"), F.lit(math.isqrt(num_buckets) + 1))
    bucket_counts = members.groupBy("bucket").count().withColumn("block", block)
    block_offsets = (
        bucket_counts.groupBy("block")
        .agg(F.sum("count").alias("count"))
        .select("block", exclusive_prefix_sum("block").alias("base"))
    )
    start = F.col("base") + exclusive_prefix_sum("bucket", "block")
    return bucket_counts.join(F.broadcast(block_offsets), "block").select(
        "bucket", start.alias("start")
    )


def _compare_by_draw(one: Column, other: Column) -> Column:
    return (one["draw"] > other["draw"]).cast("int") - (
        one["draw"] < other["draw"]
    ).cast("int")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often lambdas in the body reference it."""
    return F.transform(F.array(value), body)[0]


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
