"""Exact aggregates of flagged transactions. Duplicate rows are counted, except in fraud losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.times import DAY, HOUR, floor_time, to_micros, utc_date
from paysieve.functions.values import finite_or_null, sum_money, present
from paysieve.operators.alerts import explode_rule_matches, severity
from paysieve.operators.labels import with_verdict
from paysieve.operators.rules import FLAG_COLUMNS, is_flagged

# Upper bounds of all amount bins but the last.
AMOUNT_BIN_BOUNDS = (10, 50, 100, 250, 500, 1000)

# Indexed by the grouping id of a cube over country and category.
_GROUPING_LEVELS = ["country_category", "country", "category", "total"]


def compute_flag_rates(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute flag counts, rates and amounts by country and merchant category, with all subtotals."""
    dimensions = ["country", "merchant_category"]
    flagged = is_flagged(rules)
    # Pre-aggregate at the finest grain, because the cube expands each input row into four.
    preaggregated = events.groupBy(*dimensions).agg(
        F.count("*").alias("rows"),
        F.count_if(flagged).alias("flagged"),
        F.sum(F.when(flagged, finite_or_null("amount"))).alias("amount"),
    )
    measures = {
        "txn_count": F.sum("rows"),
        "flagged_count": F.sum("flagged"),
        "flag_rate": F.sum("flagged") / F.sum("rows"),
        "flagged_amount": F.coalesce(F.sum("amount"), F.lit(0.0)),
    }
    level = F.lit(_GROUPING_LEVELS)[F.grouping_id()].alias("grouping_level")
    cube = preaggregated.cube(*dimensions).agg(
        level, *(value.alias(name) for name, value in measures.items())
    )
    return cube.select("grouping_level", *dimensions, *measures)


def compute_merchant_risk(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Count flagged payments and users per merchant; ``lift`` is its flag rate divided by that of all merchants."""
    merchant_events = events.filter(present("merchant_id")).withColumn(
        "flagged", is_flagged(rules)
    )
    overall_rate = merchant_events.agg(F.avg(F.col("flagged").cast("int"))).scalar()
    return (
        merchant_events.groupBy("merchant_id", "user_id")
        .agg(F.count("*").alias("rows"), F.count_if("flagged").alias("flagged"))
        .groupBy("merchant_id")
        .agg(
            F.sum("rows").alias("txn_count"),
            F.sum("flagged").alias("flagged_count"),
            F.count("user_id").alias("user_count"),
            F.count(F.when(F.col("flagged") > 0, F.col("user_id"))).alias(
                "flagged_users"
            ),
        )
        .withColumn(
            "lift",
            F.try_divide(F.col("flagged_count") / F.col("txn_count"), overall_rate),
        )
    )


def compute_weekly_pattern(events_with_flags: DataFrame) -> DataFrame:
    """Count transactions and flags per UTC weekday (Monday = 1) and hour, for a batch or stream with flag columns."""
    day_of_week = F.weekday(utc_date("event_time")) + 1
    hour_of_day = F.floor(
        F.pmod(F.unix_micros("event_time"), F.lit(to_micros(DAY))) / to_micros(HOUR)
    ).cast("int")
    return (
        events_with_flags.groupBy(
            day_of_week.alias("day_of_week"), hour_of_day.alias("hour_of_day")
        )
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(F.greatest(*FLAG_COLUMNS)).alias("flagged_count"),
        )
        .withColumn("flag_rate", F.col("flagged_count") / F.col("txn_count"))
    )


def compute_fraud_losses(
    events: DataFrame, reports: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Sum the row rules' true positive, false negative and false positive amounts per date and currency.

    Only positive amounts count, and resent payments are deduplicated. The latest verdict takes precedence
    over the row's own label, and a row with neither is treated as legitimate.
    """
    payments = events.filter(finite_or_null("amount") > 0).select(
        "transaction_id",
        "event_time",
        "currency",
        "amount",
        "is_fraud",
        is_flagged(rules).alias("flagged"),
    )
    fraud = F.coalesce("verdict", "is_fraud", F.lit(False))
    flagged = F.col("flagged")

    def sum_amount_if(condition: Column) -> Column:
        return sum_money(F.when(condition, F.col("amount")))

    return (
        with_verdict(payments, reports)
        .filter(fraud | flagged)
        .distinct()
        .groupBy(utc_date("event_time").alias("event_date"), "currency")
        .agg(
            sum_amount_if(fraud & flagged).alias("caught_amount"),
            sum_amount_if(fraud & ~flagged).alias("missed_amount"),
            sum_amount_if(~fraud).alias("held_up_amount"),
        )
    )


def count_hourly_alerts(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute the row alert count and maximum finite amount per UTC hour of event time and rule."""
    return (
        explode_rule_matches(events.filter(present("event_time")), rules)
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"), "rule_name")
        .agg(
            severity(),
            F.count("*").alias("alert_count"),
            F.max(finite_or_null("amount")).alias("max_amount"),
        )
    )


def compute_amount_drift(
    events: DataFrame, bounds: Sequence[float] = AMOUNT_BIN_BOUNDS
) -> DataFrame:
    """Compute the population stability index (PSI) of each category's weekly amounts against its earliest week.

    Add-one (Laplace) smoothing gives empty bins a share above zero.
    """
    bins = range(len(bounds) + 1)
    amount_bin = sum((F.col("amount") > bound).cast("int") for bound in bounds)
    week_start = F.trunc(utc_date("event_time"), "week")
    shares = [
        (F.count_if(F.col("bin") == index) + 1) / (F.count("*") + len(bins))
        for index in bins
    ]
    baseline = F.first("shares").over(
        Window.partitionBy("merchant_category").orderBy("week_start")
    )
    psi_terms = F.zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    drift = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    return (
        events.filter(present("event_time") & finite_or_null("amount").isNotNull())
        .select(
            "merchant_category", week_start.alias("week_start"), amount_bin.alias("bin")
        )
        .groupBy("merchant_category", "week_start")
        .agg(F.count("*").alias("txn_count"), F.array(*shares).alias("shares"))
        .withColumn("baseline", baseline)
        .select("merchant_category", "week_start", "txn_count", drift.alias("drift"))
    )
