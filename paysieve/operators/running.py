"""Skew-safe window aggregates that never send a hot key, or a whole table, to a single task.

Non-hot keys use a plain window. Each hot key is split into slices, and each slice gets one extra
carry row holding the partial aggregate of the rows it needs from other slices. Carry rows are
computed with map-side aggregation, so the input is still shuffled only once. Computing them rereads
the input, which must therefore be deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paysieve.operators import skew
from paysieve.operators.skew import SALT, HotKeys
from paysieve.session import cached

_MICROSECOND_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class TiePolicy(Enum):
    """Whether a running aggregate includes the current row and other rows with the same sort value."""

    INCLUDE = auto()
    # Requires an integer ordering column.
    EXCLUDE = auto()
    # Excludes the current row; other tied rows may or may not be included.
    IRRELEVANT = auto()

    def frame(self, window: WindowSpec) -> WindowSpec:
        """Apply this policy's frame bounds to an ordered window."""
        if self is TiePolicy.IRRELEVANT:
            return window.rowsBetween(Window.unboundedPreceding, -1)
        return window.rangeBetween(
            Window.unboundedPreceding, 0 if self is TiePolicy.INCLUDE else -1
        )


@dataclass(frozen=True)
class Aggregation:
    """An aggregate of ``value`` that ignores nulls and can be reapplied to merge partial results."""

    value: Column
    aggregate: Callable[[str], Column]


def sum_agg(value: Column) -> Aggregation:
    """Build a sum aggregation, which yields null if there are no non-null values."""
    return Aggregation(value, F.sum)


def max_agg(value: Column) -> Aggregation:
    """Build a max aggregation. For structs whose first field is the ordering column, it picks the latest."""
    return Aggregation(value, F.max)


def min_agg(value: Column) -> Aggregation:
    """Build a min aggregation."""
    return Aggregation(value, F.min)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Aggregation],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one column per aggregation, computed over all rows with the same key.

    Null is treated as a regular key. Pass ``hot`` to reuse previously detected hot keys.
    """
    hot = skew.find_hot_keys(df, keys) if hot is None else hot
    inputs_df = _with_aggregate_inputs(df, aggs)
    if not hot:
        return _aggregate_over_window(inputs_df, aggs, Window.partitionBy(*keys))
    tagged_df = inputs_df.withColumn("_salts", F.when(hot.condition, hot.salts))
    carry_df = _compute_partial_aggregates(
        tagged_df.filter(hot.condition), [*keys, "_salts"], aggs
    )
    return _aggregate_slices(
        tagged_df, carry_df, aggs, Window.partitionBy(*keys, SALT)
    ).select(*inputs_df.columns)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    aggs: Mapping[str, Aggregation],
    tie_policy: TiePolicy,
) -> DataFrame:
    """Add one column per aggregation, computed over the preceding rows with the same key.

    ``order_by`` must be non-null and may be a struct. Null is treated as a regular key. If ``keys``
    is empty, the aggregates run over the whole table.
    """
    output_columns = [*df.columns, *aggs]
    inputs_df = _with_aggregate_inputs(df.withColumn("_position", order_by), aggs)
    with cached(
        skew.sample_for_hot_keys(inputs_df.select(*keys, "_position"))
    ) as sample_df:
        hot = skew.find_hot_keys_in_sample(sample_df, keys)
        if keys and not hot:
            window = tie_policy.frame(Window.partitionBy(*keys).orderBy("_position"))
            return _aggregate_over_window(inputs_df, aggs, window).select(
                *output_columns
            )
        sliced_df = _assign_slices(inputs_df, _sample_range_bounds(sample_df, hot), hot)
    carry_df = _compute_slice_prefixes(
        sliced_df.filter(hot.condition), keys, aggs, tie_policy
    )
    window = tie_policy.frame(
        Window.partitionBy(*keys, "_slice", SALT).orderBy(
            F.asc_nulls_first("_position")
        )
    )
    return _aggregate_slices(sliced_df, carry_df, aggs, window).select(*output_columns)


def split_large_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into groups small enough to collect into an array and groups that are too large.

    The first result contains no large groups, regardless of how many exist. The second is ``None``
    if there are no large groups.
    """
    hot = skew.find_hot_keys(df, keys)
    return (df.filter(~hot.condition), df.filter(hot.condition)) if hot else (df, None)


def _with_aggregate_inputs(df: DataFrame, aggs: Mapping[str, Aggregation]) -> DataFrame:
    return df.withColumns({name: agg.value for name, agg in aggs.items()})


def _aggregate_over_window(
    df: DataFrame, aggs: Mapping[str, Aggregation], window: WindowSpec
) -> DataFrame:
    return df.withColumns(
        {name: agg.aggregate(name).over(window) for name, agg in aggs.items()}
    )


def _compute_partial_aggregates(
    df: DataFrame, group_keys: Sequence[str], aggs: Mapping[str, Aggregation]
) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggs.items())
    )


def _aggregate_slices(
    df: DataFrame,
    carry_df: DataFrame,
    aggs: Mapping[str, Aggregation],
    window: WindowSpec,
) -> DataFrame:
    """Aggregate each slice together with its carry row.

    Rows with a non-null ``_salts`` are distributed across that many salt buckets. Their carry row
    already holds the final result, so their own inputs are set to null.
    """
    num_salts = F.coalesce("_salts", F.lit(1))
    masked_inputs = {
        name: F.when(F.col("_salts").isNull(), F.col(name)) for name in aggs
    }
    salt = skew.assign_salt(df.drop(*aggs), num_salts)
    salted_df = df.withColumns({**masked_inputs, SALT: salt, "_is_carry": F.lit(False)})
    replicated_df = carry_df.withColumns(
        {SALT: skew.explode_salts(num_salts), "_is_carry": F.lit(True)}
    )
    return _aggregate_over_window(
        salted_df.unionByName(replicated_df, allowMissingColumns=True), aggs, window
    ).filter(~F.col("_is_carry"))


def _hot_row_sort_key(hot: HotKeys) -> Column:
    """Return a (key hash, position) sort key for rows with a hot key, and null for other rows."""
    return F.when(
        hot.condition, F.struct(skew.key_hash(hot.columns).alias("key"), "_position")
    )


def _sample_range_bounds(sample_df: DataFrame, hot: HotKeys) -> Column:
    """Return a sorted array of up to ``hot.pieces`` sampled range boundaries, each with its sample count."""
    fraction = hot.pieces / max(hot.pieces, sum(hot.hits.values()))
    subsample_df = (
        sample_df.filter(hot.condition)
        .sample(fraction=fraction, seed=1)
        .limit(hot.pieces)
    )
    bounds_df = subsample_df.groupBy(_hot_row_sort_key(hot).alias("place")).agg(
        F.count("*").cast("int").alias("draws")
    )
    # A literal array gives data rows and carry rows the same boundaries, even when tasks are retried.
    bounds_json = bounds_df.agg(
        F.to_json(F.collect_list(F.struct("place", "draws")), _MICROSECOND_JSON_OPTIONS)
    ).first()[0]
    return F.sort_array(
        F.from_json(
            F.lit(bounds_json), ArrayType(bounds_df.schema), _MICROSECOND_JSON_OPTIONS
        )
    )


def _assign_slices(df: DataFrame, bounds: Column, hot: HotKeys) -> DataFrame:
    """Add a ``_slice`` index that follows the sort order within a hot key and is 0 for other keys.

    Rows equal to a boundary get their own slice, with one salt for each time that boundary was
    sampled. This spreads even a large group of tied rows in proportion to its size.
    """
    sort_key = F.col("_place")
    bound_index = F.col("_cuts_below")
    next_bound = F.col("_next_cut")

    def advance_search(lower: Column, stride: Column) -> Column:
        return F.when(
            sort_key > F.get(bounds, lower + stride - 1)["place"], lower + stride
        ).otherwise(lower)

    # Binary search for the number of boundaries below the sort key, one bit per step.
    strides = F.lit([1 << bit for bit in reversed(range(hot.pieces.bit_length()))])
    # The explode makes Spark constant-fold the boundaries before searching them, even for a local relation.
    return (
        df.withColumn("_place", F.explode(F.array(_hot_row_sort_key(hot))))
        .withColumn(
            "_cuts_below",
            F.when(sort_key.isNull(), 0).otherwise(
                F.aggregate(strides, F.lit(0), advance_search)
            ),
        )
        .withColumn("_next_cut", F.get(bounds, bound_index))
        .withColumn(
            "_salts", F.when(sort_key == next_bound["place"], next_bound["draws"])
        )
        .withColumn("_slice", bound_index * 2 + F.col("_salts").isNotNull().cast("int"))
        .drop("_place", "_cuts_below", "_next_cut")
    )


def _compute_slice_prefixes(
    sliced_df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Aggregation],
    tie_policy: TiePolicy,
) -> DataFrame:
    """For each key and slice, aggregate the preceding slices, plus tied rows if the policy includes them."""
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    inclusive_window = TiePolicy.INCLUDE.frame(slice_window)
    exclusive_window = TiePolicy.EXCLUDE.frame(slice_window)
    include_current = F.col("_salts").isNotNull() & F.lit(
        tie_policy is TiePolicy.INCLUDE
    )

    def compute_prefix(agg_expr: Column) -> Column:
        return F.when(include_current, agg_expr.over(inclusive_window)).otherwise(
            agg_expr.over(exclusive_window)
        )

    partials_df = _compute_partial_aggregates(
        sliced_df, [*keys, "_slice", "_salts"], aggs
    )
    return partials_df.withColumns(
        {name: compute_prefix(agg.aggregate(name)) for name, agg in aggs.items()}
    )
