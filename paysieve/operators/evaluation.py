"""Evaluate the rules against fraud labels and backtest alternative parameters."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.times import floor_time, to_micros
from paysieve.functions.values import finite_or_null, is_true, present
from paysieve.operators.rules import (
    AMOUNT_SPIKE,
    GEO_ANOMALY,
    HIGH_AMOUNT,
    ROW_RULES,
    is_flagged,
)
from paysieve.operators.running import (
    TiePolicy,
    max_agg,
    sum_agg,
    with_running_aggregates,
)
from paysieve.operators.velocity import VELOCITY_RULE, window_start
from paysieve.session import materialize

ANY_RULE = "any_rule"

# Maximum number of distinct parameter values that a backtest evaluates in one scan of the history.
VALUES_PER_SCAN = 4096
# Approximate cap on velocity windows per task, since each task aggregates its windows in memory.
_WINDOWS_PER_TASK = 500_000


def compute_rule_overlap(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Count rows per fraud label and combination of matching rules, including rows that match none.

    Rows are pre-aggregated by combination, so even the largest window partition has only a few rows.
    """
    label = (
        F.when(F.col("is_fraud").isNull(), "unlabelled")
        .when(~F.col("is_fraud"), "honest")
        .otherwise(F.coalesce("fraud_type", F.lit("untyped")))
    )
    rule_flags = [rule.matches(rules).alias(rule.name) for rule in ROW_RULES]
    window_row_count = F.sum("rows").over(Window.partitionBy("user_id", "window_start"))
    return (
        events.groupBy(
            "user_id", window_start(rules), label.alias("label"), *rule_flags
        )
        .agg(F.count("*").alias("rows"))
        .withColumn(
            VELOCITY_RULE,
            present("window_start") & (window_row_count > rules.velocity_threshold),
        )
        .groupBy("label", *(rule.name for rule in ROW_RULES), VELOCITY_RULE)
        .agg(F.sum("rows").alias("txn_count"))
    )


def compute_precision_recall(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute precision and recall on labelled rows, for each rule and for all rules combined.

    The velocity rule matches every row of an alerting window, so counting per window is enough.
    """
    conditions = {rule.name: rule.matches(rules) for rule in ROW_RULES} | {
        "flagged": is_flagged(rules),
        "all": F.lit(True),
    }
    label_conditions = {"fraud": F.col("is_fraud"), "honest": ~F.col("is_fraud")}
    count_exprs = [
        F.count_if(condition & has_label).alias(f"{name}_{label}")
        for name, condition in conditions.items()
        for label, has_label in label_conditions.items()
    ]
    is_alerting = F.count("event_time") > max(rules.velocity_threshold, 0)
    window_counts = events.groupBy("user_id", window_start(rules)).agg(
        is_alerting.alias("alerting"), *count_exprs
    )

    def count_matches(rule_name: str, label: str) -> Column:
        velocity_count = F.when(F.col("alerting"), F.col(f"all_{label}"))
        overrides = {
            VELOCITY_RULE: velocity_count,
            ANY_RULE: velocity_count.otherwise(F.col(f"flagged_{label}")),
        }
        return _sum_or_zero(overrides.get(rule_name, F.col(f"{rule_name}_{label}")))

    metrics = [
        F.struct(
            F.lit(name).alias("rule_name"),
            count_matches(name, "fraud").alias("true_positives"),
            count_matches(name, "honest").alias("false_positives"),
        )
        for name in (*(rule.name for rule in ROW_RULES), VELOCITY_RULE, ANY_RULE)
    ]
    true_positives = F.col("true_positives")
    total_frauds = F.col("frauds")
    return (
        window_counts.agg(
            F.array(*metrics).alias("outcomes"),
            _sum_or_zero(F.col("all_fraud")).alias("frauds"),
        )
        .select(F.inline("outcomes"), total_frauds)
        .withColumns(
            {
                "false_negatives": total_frauds - true_positives,
                "rule_precision": F.try_divide(
                    true_positives, true_positives + F.col("false_positives")
                ),
                "rule_recall": F.try_divide(true_positives, total_frauds),
            }
        )
        .drop("frauds")
    )


def compute_threshold_curve(events: DataFrame) -> DataFrame:
    """Compute the high-amount rule's precision-recall curve, using each labelled amount as a threshold."""
    # Adding zero normalizes -0.0 to 0.0.
    labelled = events.select(
        (finite_or_null("amount") + 0.0).alias("threshold"), "is_fraud"
    ).dropna()
    amount_counts = materialize(
        labelled.groupBy("threshold").agg(
            F.count("*").alias("rows"), F.count_if("is_fraud").alias("frauds")
        )
    )
    aggregates = {
        "alert_count": sum_agg(F.col("rows")),
        "fraud_count": sum_agg(F.col("frauds")),
    }
    total_frauds = amount_counts.agg(F.sum("frauds")).scalar()
    return (
        with_running_aggregates(
            amount_counts, [], -F.col("threshold"), aggregates, TiePolicy.IRRELEVANT
        )
        .fillna(0, list(aggregates))
        .select(
            "threshold",
            *aggregates,
            F.try_divide("fraud_count", "alert_count").alias("rule_precision"),
            F.try_divide("fraud_count", total_frauds).alias("rule_recall"),
        )
    )


def evaluate_watermark_delays(
    events: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    allowance_minutes: Sequence[int] = (0, 1, 10, 60, 360, 1440),
) -> DataFrame:
    """Count the rows and velocity alerts that a stream would drop under each watermark delay.

    A row is late if its window ended at or before the watermark: the maximum event time among the
    rows received before it, minus the delay.
    """
    timestamped = events.filter(present("event_time")).select(
        "user_id", "event_time", "received_at"
    )
    aggregates = {"clock": max_agg(F.col("event_time"))}
    with_max_time = with_running_aggregates(
        timestamped, [], F.unix_micros("received_at"), aggregates, TiePolicy.EXCLUDE
    )
    lateness = (
        F.unix_micros("clock")
        - F.unix_micros(window_start(rules))
        - to_micros(rules.velocity_window)
    )
    late_counts = [
        F.count_if(lateness >= to_micros(timedelta(minutes=minutes)))
        for minutes in allowance_minutes
    ]
    window_counts = with_max_time.groupBy("user_id", window_start(rules)).agg(
        F.count("*").alias("rows"), F.array(*late_counts).alias("late")
    )

    def build_metrics(index: int, minutes: int) -> Column:
        late_count = F.col("late")[index]
        is_alert_kept = F.col("rows") - late_count > rules.velocity_threshold
        return F.struct(
            F.lit(minutes).alias("allowance_minutes"),
            _sum_or_zero(late_count).alias("late_rows"),
            F.count_if(is_alert_kept).alias("alerts_kept"),
            F.count_if(
                ~is_alert_kept & (F.col("rows") > rules.velocity_threshold)
            ).alias("alerts_lost"),
        )

    metrics = F.array(
        *(
            build_metrics(index, minutes)
            for index, minutes in enumerate(allowance_minutes)
        )
    )
    return window_counts.agg(metrics.alias("outcomes")).select(F.inline("outcomes"))


def backtest(
    events: DataFrame, settings: DataFrame, values_per_scan: int = VALUES_PER_SCAN
) -> DataFrame:
    """Count alerts and true positives for each rule and candidate configuration in ``settings``.

    Null settings and windows under a minute fall back to the defaults. History is scanned once per rule
    and aggregated by the distinct values of that rule's parameter. The settings are joined to these counts.
    """
    defaults = DEFAULT_RULES
    minutes = F.col("velocity_window_minutes")
    countries = F.coalesce(
        "geo_risk_countries", F.lit(list(defaults.geo_risk_countries))
    )
    amount = F.col("amount")
    is_fraud = is_true(F.col("is_fraud"))

    def select_candidates(value: Column, threshold: Column = F.lit(0)) -> DataFrame:
        return settings.select(
            "setting_id", value.alias("value"), threshold.alias("threshold")
        )

    def get_setting(name: str) -> Column:
        return F.coalesce(name, F.lit(getattr(defaults, name)))

    def scan_in_batches(
        candidates: DataFrame, scan: Callable[[list], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        values = (
            value
            for (value,) in candidates.select("value").distinct().toLocalIterator()
        )
        batches = []
        while batch := list(islice(values, values_per_scan)):
            batches.append(batch)
        return candidates, reduce(DataFrame.union, map(scan, batches or [[1]]))

    def make_amount_scan(
        to_threshold: Callable[[Column], Column],
    ) -> Callable[[list], DataFrame]:
        return lambda values: events.select(
            F.explode(
                F.filter(F.lit(values), lambda value: amount > to_threshold(value))
            ),
            F.lit(1),
            is_fraud,
        )

    window_minutes = F.when(minutes >= 1, minutes).otherwise(
        defaults.velocity_window // timedelta(minutes=1)
    )
    rule_inputs = {
        HIGH_AMOUNT.name: scan_in_batches(
            select_candidates(get_setting("high_amount_threshold")),
            make_amount_scan(lambda value: value),
        ),
        AMOUNT_SPIKE.name: scan_in_batches(
            select_candidates(get_setting("amount_spike_multiplier")),
            make_amount_scan(lambda value: F.col("user_avg_amount") * value),
        ),
        GEO_ANOMALY.name: (
            select_candidates(F.explode_outer(F.array_distinct(countries))),
            events.select("country", F.lit(1), is_fraud),
        ),
        VELOCITY_RULE: scan_in_batches(
            select_candidates(window_minutes, get_setting("velocity_threshold")),
            partial(_aggregate_windows, events),
        ),
    }
    return reduce(
        DataFrame.union,
        (
            _evaluate_candidates(rule_name, *inputs)
            for rule_name, inputs in rule_inputs.items()
        ),
    )


def _aggregate_windows(events: DataFrame, minutes: Sequence[int]) -> DataFrame:
    """Return the window length, row count and whether any row is fraud, per user and window of each length.

    Rows are pre-aggregated into time buckets (``tick``) whose size is the GCD of the window lengths. The
    time range bounds the number of buckets per user, so they can be repartitioned by user before being
    exploded per length, and the exploded rows are never shuffled. Spark would size the partitions by
    shuffle bytes, which exclude that fan-out, so the partition count is derived from the number of rows
    and lengths instead.
    """
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(events.count() * len(minutes) / _WINDOWS_PER_TASK)
    )
    any_fraud = F.bool_or("is_fraud").alias("is_fraud")
    bucket_start = F.unix_micros(
        floor_time("event_time", timedelta(minutes=math.gcd(*minutes)))
    )
    window_micros = F.col("minutes").cast("long") * to_micros(timedelta(minutes=1))
    return (
        events.filter(present("event_time"))
        .groupBy("user_id", bucket_start.alias("tick"))
        .agg(F.count("*").alias("rows"), any_fraud)
        .repartition(num_partitions, "user_id")
        .withColumn("minutes", F.explode(F.lit(list(minutes))))
        .groupBy("user_id", "minutes", F.col("tick") - F.pmod("tick", window_micros))
        .agg(F.sum("rows").alias("rows"), any_fraud)
        .select("minutes", "rows", "is_fraud")
    )


def _evaluate_candidates(
    rule_name: str, candidates: DataFrame, observations: DataFrame
) -> DataFrame:
    """For each candidate, count the observations that match its ``value`` and have more than ``threshold`` rows."""
    counts = (
        observations.toDF("counted_value", "rows", "is_fraud")
        .groupBy("counted_value", "rows")
        .agg(F.count("*").alias("alerts"), F.count_if("is_fraud").alias("frauds"))
    )
    join_condition = (F.col("value") == F.col("counted_value")) & (
        F.col("rows") > F.col("threshold")
    )
    return (
        candidates.join(counts, join_condition, "left")
        .groupBy("setting_id", F.lit(rule_name).alias("rule_name"))
        .agg(
            _sum_or_zero(F.col("alerts")).alias("alert_count"),
            _sum_or_zero(F.col("frauds")).alias("fraud_count"),
        )
    )


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
