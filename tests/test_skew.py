"""Tests that joins and windows on skewed keys match brute-force results without overloading any task."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.operators import skew
from paysieve.operators.running import (
    TiePolicy,
    max_agg,
    split_large_groups,
    sum_agg,
    with_running_aggregates,
    with_group_aggregates,
)
from paysieve.session import scoped_conf
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    frame,
    collect_sorted_rows,
)


def make_aggregations():
    return {"sum": sum_agg(F.col("value")), "max": max_agg(F.col("value"))}


def compute_expected_aggregates(values):
    values = [value for value in values if value is not None]
    return (sum(values), max(values)) if values else (None, None)


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    keys = ["hot"] * 6 + [None] * 4 + [f"cold{i}" for i in range(15)]
    return [
        (
            rng.choice(keys),
            rng.choice([0, rng.randrange(-150, 150)]),
            rng.choice([None, *range(-5, 20)]),
        )
        for _ in range(600)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    schema = StructType.fromDDL("key string, position long, value long")
    return frame(spark, [dict(zip(schema.names, row)) for row in rows], schema)


@pytest.mark.parametrize("ties", [TiePolicy.INCLUDE, TiePolicy.EXCLUDE])
@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
@pytest.mark.usefixtures("eager_salting")
def test_running_aggregates_match_brute_force(rows, table, keys, ties):
    def get_window_values(key, position):
        upper_bound = position + (ties is TiePolicy.INCLUDE)
        return [
            value
            for row_key, row_position, value in rows
            if row_position < upper_bound and (row_key == key or not keys)
        ]

    result = with_running_aggregates(
        table, keys, F.col("position"), make_aggregations(), ties
    )
    assert_same_rows(
        collect_sorted_rows(result),
        [
            (*row, *compute_expected_aggregates(get_window_values(*row[:2])))
            for row in rows
        ],
    )


@pytest.mark.usefixtures("eager_salting")
def test_group_aggregates_match_brute_force(rows, table):
    expected = [
        (
            *row,
            *compute_expected_aggregates(
                value for key, _, value in rows if key == row[0]
            ),
        )
        for row in rows
    ]
    assert_same_rows(
        collect_sorted_rows(with_group_aggregates(table, ["key"], make_aggregations())),
        expected,
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.usefixtures("eager_salting")
def test_salted_lookup_join_matches_brute_force(spark, rows, table, how):
    lookup_df = spark.sql(
        "VALUES ('hot', 'H'), ('cold1', 'C'), (NULL, 'N'), ('unused', 'U') AS names(key, name)"
    )
    joined = [(*row, {"hot": "H", "cold1": "C"}.get(row[0])) for row in rows]
    expected = [row for row in joined if how == "left" or row[-1]]
    assert_same_rows(
        collect_sorted_rows(skew.salted_lookup_join(table, lookup_df, ["key"], how)),
        expected,
    )


@pytest.mark.usefixtures("eager_salting")
def test_detects_all_hot_keys_at_high_cardinality(spark):
    rows = spark.range(6000 * 51 + 1).select(
        (F.col("id") / 51).cast("long").alias("key")
    )
    small_groups_df, large_groups_df = split_large_groups(rows, ["key"])
    assert (collect_sorted_column(small_groups_df, "key"), large_groups_df.count()) == (
        [6000],
        6000 * 51,
    )
    assert (
        large_groups_df.agg(F.min(skew.find_hot_keys(rows, ["key"]).salts)).first()[0]
        > 1
    )


@pytest.mark.parametrize("tasks", [32, 2], ids=["scattered", "read by one task"])
@pytest.mark.parametrize(
    "operation",
    [
        lambda rows: with_running_aggregates(
            rows, ["key"], F.col("value"), make_aggregations(), TiePolicy.EXCLUDE
        ),
        lambda rows: with_running_aggregates(
            rows, ["key"], F.col("key"), make_aggregations(), TiePolicy.INCLUDE
        ),
        lambda rows: with_running_aggregates(
            rows, [], F.col("key"), make_aggregations(), TiePolicy.EXCLUDE
        ),
        lambda rows: with_group_aggregates(rows, ["key"], make_aggregations()),
        lambda rows: skew.salted_lookup_join(
            rows, rows.groupBy("key").agg(F.sum("value").alias("sum")), ["key"]
        ),
    ],
    ids=["running", "running with ties", "running without keys", "totals", "lookup"],
)
def test_hot_key_is_distributed_across_partitions(spark, operation, tasks):
    num_rows = 40_000
    key = F.when(
        F.col("id") % 2 == 0 if tasks > 2 else F.spark_partition_id() == 0, 0
    ).otherwise(F.col("id"))
    skewed_df = spark.range(0, num_rows, 1, tasks).select(
        key.alias("key"), F.col("id").alias("value")
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_conf(spark, {skew.HOT_KEY_ROWS: "1000", **shuffle_conf}):
        partition_stats = (
            operation(skewed_df)
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("sum"))
            .collect()
        )
    assert sum(row[1] for row in partition_stats) == num_rows
    assert max(row[1] for row in partition_stats) < num_rows / 4
