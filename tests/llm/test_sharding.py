"""Tests that the external shuffle emits each row once, balances shards and is deterministic for a given seed."""

from collections import Counter

from pyspark.sql import functions as F

from paysieve.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import EDGE_CASE_DOCUMENTS, table, with_conflicting_columns
from tests.support import collect_sorted_rows

DOCUMENTS = [
    *((doc_id, "a copy" if doc_id % 3 else str(doc_id)) for doc_id in range(10, 500)),
    *EDGE_CASE_DOCUMENTS,
]


def assert_balanced_and_contiguous(sharded_df, num_shards, num_rows):
    positions = collect_sorted_rows(sharded_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert len(positions) == num_rows and {
        sizes[shard] for shard in range(num_shards)
    } <= {num_rows // num_shards, num_rows // num_shards + 1}


def test_fisher_yates_matches_sequential_swaps(spark):
    size = (F.col("id") * F.col("id") + 1).cast("int")
    targets = F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda step: F.pmod(F.xxhash64("id", step), step + 1),
    )
    for positions, swaps in (
        spark.range(50).select(fisher_yates(size, F.col("id")), targets).collect()
    ):
        items = list(range(len(swaps)))
        for step, target in enumerate(swaps):
            items[step], items[target] = items[target], items[step]
        assert [items[position] for position in positions] == list(range(len(items)))


def test_permutations_are_uniformly_distributed(spark):
    counts = (
        spark.range(12_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")))
        .count()
        .collect()
    )
    assert len(counts) == 24 and all(400 < count < 600 for _, count in counts)


def test_written_shards_contain_each_row_once(spark, tmp_path):
    docs = with_conflicting_columns(table(spark, DOCUMENTS))
    written_df = write_shards(
        docs.withColumn("slot", F.lit("old")),
        str(tmp_path / "shards"),
        7,
        bucket_bytes=200_000,
    )
    assert_balanced_and_contiguous(written_df, 7, len(DOCUMENTS))
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        docs
    )


def test_shuffle_order_depends_only_on_seed(spark):
    def get_shuffle_order(docs, seed):
        return collect_sorted_rows(
            shuffle_into_shards(docs, 3, seed, bucket_bytes=20_000),
            "shard",
            "slot",
            "doc_id",
        )

    docs = table(spark, DOCUMENTS[:300])
    assert (
        get_shuffle_order(docs, 1)
        == get_shuffle_order(docs.repartition(5), 1)
        != get_shuffle_order(docs, 2)
    )


def test_heavily_duplicated_row_is_salted_across_buckets(spark, eager_salting):
    sharded_df = shuffle_into_shards(
        table(spark, DOCUMENTS[:100] + [(1, "flood")] * 400), 4, bucket_bytes=15_000
    )
    assert_balanced_and_contiguous(sharded_df, 4, 500)
    assert (
        max(
            count
            for _, count in sharded_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 250
    )


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    assert_balanced_and_contiguous(
        shuffle_into_shards(table(spark, DOCUMENTS[:3]), 24), 24, 3
    )
    assert write_shards(table(spark, []), str(tmp_path / "shards"), 24).count() == 0
