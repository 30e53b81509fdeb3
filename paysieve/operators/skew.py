"""Hot key detection and salted joins for skewed data.

A single account, merchant or burst of duplicates can make up a large fraction of the input. Map-side
aggregation handles this skew for aggregates, but joins and windows need their hot keys salted. Which
keys are classified as hot affects only how work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from paysieve.session import cached

# Session config: keys with more rows than this are split across tasks.
HOT_KEY_ROWS = "spark.paysieve.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000

# Keys are hashed into this many slots, which bounds the data collected to the driver.
# A non-hot key that collides with a hot key is also split, which is harmless.
KEY_SLOTS = 1 << 20

# Key sizes are estimated from a sample. This is the expected sample count for a key at the threshold.
_SAMPLE_ROWS_AT_THRESHOLD = 100

# Use several splits per shuffle partition so that hash partitioning distributes hot rows evenly.
_SPLITS_PER_PARTITION = 16
_MAX_SPLITS = 50_000

SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The hot keys detected for a set of key columns. Falsy if there are none."""

    columns: Sequence[str]
    # Sampled row count of the hot keys in each hash slot.
    hits: Mapping[int, int] = field(default_factory=dict)
    # Target number of splits across all hot keys.
    pieces: int = 1

    def __bool__(self) -> bool:
        return bool(self.hits)

    @cached_property
    def condition(self) -> Column:
        """A predicate matching rows with a hot key; never null."""
        return self._among(self.hits)

    @cached_property
    def salts(self) -> Column:
        """The salt count for the row's key: its share of the splits rounded up to a power of two, or 1 if not hot."""
        splits_per_row = self.pieces / sum(self.hits.values())
        slots_by_num_salts = defaultdict(list)
        for slot, sample_count in self.hits.items():
            slots_by_num_salts[
                1 << max(1, math.ceil(math.log2(sample_count * splits_per_row)))
            ].append(slot)
        return F.coalesce(
            *(
                F.when(self._among(slots), num_salts)
                for num_salts, slots in slots_by_num_salts.items()
            ),
            F.lit(1),
        )

    def _among(self, slots: Iterable[int]) -> Column:
        # Use a SQL string so that a long list reaches the JVM in a single call.
        return F.expr(
            f"{_slot_sql(self.columns)} IN ({', '.join(map(str, [-1, *slots]))})"
        )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, or a constant if ``keys`` is empty."""
    return F.xxhash64(F.lit(0), *keys)


def assign_salt(rows: DataFrame, num_salts: Column | int) -> Column:
    """Compute a salt in ``[0, num_salts)`` by hashing the partition ID and the row's values.

    Uses the timestamp, long and double columns, falling back to string columns. The values spread
    a key concentrated in one input partition, and the partition ID spreads exact duplicates. Unlike
    a random salt, the result is stable across task retries.
    """

    def get_columns_by_type(*types: type) -> list[str]:
        return [
            column.name for column in rows.schema if isinstance(column.dataType, types)
        ]

    hash_columns = get_columns_by_type(
        TimestampType, LongType, DoubleType
    ) or get_columns_by_type(StringType)
    return F.pmod(F.hash(F.spark_partition_id(), *hash_columns), F.lit(num_salts))


def explode_salts(num_salts: Column | int) -> Column:
    """Replicate each row once per salt in ``[0, num_salts)``."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_salts) - 1))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))


def sample_for_hot_keys(rows: DataFrame) -> DataFrame:
    """Return a sample just large enough to detect hot keys."""
    return rows.sample(
        fraction=min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / hot_key_rows(rows.sparkSession)),
        seed=0,
    )


def find_hot_keys_in_sample(sample_df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys in a :func:`sample_for_hot_keys` sample. With no keys, the whole table is one hot key."""
    spark = sample_df.sparkSession
    sample_threshold = (
        min(_SAMPLE_ROWS_AT_THRESHOLD, hot_key_rows(spark)) if keys else 0
    )
    slot_counts_df = (
        sample_df.groupBy(key_hash(keys), F.expr(_slot_sql(keys)).alias("slot"))
        .agg(F.count("*").alias("hits"))
        .filter(F.col("hits") > sample_threshold)
        .groupBy("slot")
        .sum("hits")
    )
    num_splits = min(
        _MAX_SPLITS,
        _SPLITS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return HotKeys(tuple(keys), dict(slot_counts_df.collect()), num_splits)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate which keys are hot, in one job that reads only the key columns."""
    return find_hot_keys_in_sample(sample_for_hot_keys(rows.select(*keys)), keys)


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size that has at most one row per join key.

    Rows with a hot key are salted, and the matching lookup row is replicated for each salt. ``how``
    must be ``"left"`` or ``"inner"``. Join keys must have the same types on both sides, and null keys
    never match. Pass ``hot`` to reuse previously detected hot keys.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return _join(rows, lookup_df, keys, how)
    salted_df = rows.withColumn(SALT, assign_salt(rows, hot.salts))
    replicated_df = lookup_df.withColumn(SALT, explode_salts(hot.salts))
    return _join(salted_df, replicated_df, [*keys, SALT], how)


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner join, like :func:`salted_lookup_join`, that shuffles ``rows`` only once."""
    hot = find_hot_keys(rows, keys)
    if hot:
        num_salts = hot.salts
        rows, keys = rows.withColumn(SALT, assign_salt(rows, num_salts)), [*keys, SALT]
    with cached(rows.repartition(*keys).sortWithinPartitions(*keys)) as partitioned_df:
        partitioned_df.count()

        def join_lookup(lookup_df: DataFrame) -> DataFrame:
            return _join(
                partitioned_df,
                (
                    lookup_df.withColumn(SALT, explode_salts(num_salts))
                    if hot
                    else lookup_df
                ),
                keys,
                "inner",
            )

        yield join_lookup


def _slot_sql(keys: Sequence[str]) -> str:
    return f"pmod(xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])}), {KEY_SLOTS})"


def _join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    lookup_columns = [name for name in lookup_df.columns if name not in keys]
    return (
        rows.join(lookup_df, list(keys), how)
        .select(*rows.columns, *lookup_columns)
        .drop(SALT)
    )
