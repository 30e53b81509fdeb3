"""Amount spike detection using historical averages instead of client-supplied ones.

Amounts are rounded to cents and summed as decimals. Comparisons against the mean avoid division, so
rounding errors cannot flag an amount at exactly the allowed multiple. All finite amounts are
included, regardless of magnitude.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.sums import AmountSums
from paysieve.functions.times import WEEK, explode_window_deltas
from paysieve.functions.values import finite_or_null, present
from paysieve.operators.running import (
    TiePolicy,
    split_large_groups,
    sum_agg,
    with_running_aggregates,
)
from paysieve.operators.skew import find_hot_keys, salted_lookup_join
from paysieve.session import materialize


def with_prior_average(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Add ``prior_count``, ``prior_avg`` and ``spike_flag`` from the user's strictly earlier rows.

    Rows missing a user ID, event time or finite amount get no history and do not contribute to any average.
    """
    is_valid = _is_usable()
    sums = AmountSums.for_amounts_in(events)
    amount = F.col("amount")
    count = F.col("prior_count")
    aggs = {
        name: sum_agg(value)
        for name, value in {"prior_count": F.lit(1), **sums.parts(amount)}.items()
    }
    history_df = with_running_aggregates(
        events.filter(is_valid),
        ["user_id"],
        F.unix_micros("event_time"),
        aggs,
        TiePolicy.EXCLUDE,
    )
    return history_df.unionByName(
        events.filter(~is_valid), allowMissingColumns=True
    ).select(
        *events.columns,
        F.coalesce(count, F.lit(0)).alias("prior_count"),
        sums.mean(count).alias("prior_avg"),
        sums.is_exceeded(amount, rules.amount_spike_multiplier, count).alias(
            "spike_flag"
        ),
    )


def detect_trailing_spikes(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES, lookback: timedelta = WEEK
) -> DataFrame:
    """Return rows that are spikes relative to the user's average over the preceding ``lookback`` period.

    Adds ``trailing_count`` and ``trailing_avg``. Each payment is subtracted from a running sum when it
    expires, which avoids recomputing a sliding window frame for every row.
    """
    deltas_df = events.filter(_is_usable()).select(
        "*", explode_window_deltas("event_time", lookback)
    )
    sums = AmountSums.for_amounts_in(events)
    amount = F.col("amount")
    count = F.col("trailing_count")
    delta = F.col("_step")
    aggs = {
        name: sum_agg(value)
        for name, value in {
            "trailing_count": delta,
            **sums.parts(amount * delta),
        }.items()
    }
    return (
        with_running_aggregates(
            deltas_df, ["user_id"], F.col("_at"), aggs, TiePolicy.EXCLUDE
        )
        .filter(
            (delta == 1)
            & sums.is_exceeded(amount, rules.amount_spike_multiplier, count)
        )
        .select(*events.columns, count, sums.mean(count).alias("trailing_avg"))
    )


def compute_spike_free_averages(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute each user's mean amount, removing spikes and recomputing it until no spikes remain.

    Amounts below one cent are excluded. ``rounds`` counts the iterations that removed at least one amount.
    """
    if rules.amount_spike_multiplier < 1:
        raise ValueError("a multiplier below 1 would remove every amount")
    amounts_df = events.filter(
        present("user_id") & (finite_or_null("amount") >= 0.01)
    ).select("user_id", "amount")
    sums = AmountSums.for_amounts_in(amounts_df)
    small_groups_df, large_groups_df = split_large_groups(amounts_df, ["user_id"])
    totals_df = _remove_spikes_single_pass(
        small_groups_df, sums, rules.amount_spike_multiplier
    )
    if large_groups_df is not None:
        totals_df = totals_df.unionByName(
            _remove_spikes_iteratively(
                large_groups_df, sums, rules.amount_spike_multiplier
            )
        )
    return totals_df.select(
        "user_id",
        "kept_count",
        (F.col("all_count") - F.col("kept_count")).alias("removed_count"),
        sums.mean(F.col("kept_count")).alias("clean_avg"),
        "rounds",
    )


def _is_usable() -> Column:
    return present("user_id", "event_time") & finite_or_null("amount").isNotNull()


def _remove_spikes_single_pass(
    amounts_df: DataFrame, sums: AmountSums, multiplier: float
) -> DataFrame:
    """Remove spikes in one descending scan, which suffices because each removal can only lower the threshold.

    A new round starts when a removed amount was not a spike against the totals at the start of the current round.
    """
    totals_type = f"struct<kept_count: long, {', '.join(f'{name}: decimal(38,2)' for name in sums.names)}>"

    def build_totals(*fields: Column) -> Column:
        return F.struct(*fields).cast(totals_type)

    def build_state(totals: Column, round_start: Column, rounds: Column) -> Column:
        return F.struct(
            totals.alias("kept"),
            round_start.cast(totals_type).alias("pass_start"),
            rounds.alias("rounds"),
        )

    def is_spike(amount: Column, baseline: Column) -> Column:
        return sums.is_exceeded(amount, multiplier, baseline["kept_count"], baseline)

    def update_state(state: Column, amount: Column) -> Column:
        totals = state["kept"]
        round_start = state["pass_start"]
        rounds = state["rounds"]
        remaining_sums = (
            totals[name] - F.coalesce(part, F.lit(0))
            for name, part in sums.parts(amount).items()
        )
        updated_totals = build_totals(totals["kept_count"] - 1, *remaining_sums)
        return (
            F.when(~is_spike(amount, totals), state)
            .when(
                is_spike(amount, round_start),
                build_state(updated_totals, round_start, rounds),
            )
            .otherwise(build_state(updated_totals, totals, rounds + 1))
        )

    users_df = amounts_df.groupBy("user_id").agg(
        build_totals(
            F.count("*"), *map(F.sum, sums.parts(F.col("amount")).values())
        ).alias("all"),
        F.sort_array(F.collect_list("amount"), asc=False).alias("amounts"),
    )
    final_state_df = users_df.withColumn(
        "end",
        F.aggregate(
            "amounts", build_state(F.col("all"), F.lit(None), F.lit(0)), update_state
        ),
    )
    return final_state_df.select(
        "user_id",
        F.col("all.kept_count").alias("all_count"),
        "end.kept.*",
        "end.rounds",
    )


def _remove_spikes_iteratively(
    amounts_df: DataFrame, sums: AmountSums, multiplier: float
) -> DataFrame:
    """Remove spikes for users with too many amounts for one task, using one histogram aggregation per round."""

    def aggregate_totals(condition: Column) -> list[Column]:
        frequency = F.when(condition, F.col("copies"))
        parts = sums.parts(F.col("amount")).items()
        return [
            F.sum(frequency).alias("kept_count"),
            *(F.sum(part * frequency).alias(name) for name, part in parts),
        ]

    histogram_df = materialize(
        amounts_df.groupBy("user_id", "amount").agg(F.count("*").alias("copies"))
    )
    hot = find_hot_keys(histogram_df, ["user_id"])
    totals_df = histogram_df.groupBy("user_id").agg(
        F.sum("copies").alias("all_count"),
        *aggregate_totals(F.lit(True)),
        F.lit(0).alias("rounds"),
    )
    within_threshold = ~sums.is_exceeded(
        F.col("amount"), multiplier, F.col("kept_count")
    )
    has_spikes = F.sum(F.when(within_threshold, F.col("copies"))) < F.max("kept_count")
    iteration = 0
    while True:
        totals_df = materialize(
            salted_lookup_join(histogram_df, totals_df, ["user_id"], "inner", hot)
            .groupBy("user_id", "all_count")
            .agg(
                *aggregate_totals(within_threshold),
                (F.max("rounds") + has_spikes.cast("int")).alias("rounds"),
            )
        )
        iteration += 1
        if totals_df.filter(F.col("rounds") == iteration).isEmpty():
            return totals_df
