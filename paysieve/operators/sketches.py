"""Approximate aggregates using fixed-size sketches. Only the sketches are shuffled, not the input rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.times import utc_date
from paysieve.functions.values import finite_or_null, present
from paysieve.operators.alerts import explode_rule_matches

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_KEY_COLUMNS = {"user": "user_id", "merchant": "merchant_id"}

# 2^14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14

# A frequent-items sketch tracking m items has a maximum error of about 2.7 / m of the total row count.
_ITEMS_PER_REPORTED_KEY = 30


def estimate_amount_quantiles(
    events: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate p50, p95 and p99 of finite amounts per category. Each estimate is an observed amount."""
    estimates = F.percentile_approx(
        "amount", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        events.filter(finite_or_null("amount").isNotNull())
        .groupBy("merchant_category")
        .agg(
            F.count("*").alias("txn_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def estimate_flagged_users(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct flagged users per row-level rule, by UTC date and over a rolling seven-day window."""
    weekly_window = (
        Window.partitionBy("rule_name")
        .orderBy(F.unix_date("alert_date"))
        .rangeBetween(-6, 0)
    )
    # Hash the ID first: the sketch ignores empty strings, which are valid user IDs here.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_PRECISION)
    return (
        explode_rule_matches(events.filter(present("user_id", "event_time")), rules)
        .groupBy("rule_name", utc_date("event_time").alias("alert_date"))
        .agg(F.count("*").alias("alert_count"), user_sketch.alias("users"))
        .select(
            "rule_name",
            "alert_date",
            "alert_count",
            F.hll_sketch_estimate("users").alias("users_day"),
            F.hll_sketch_estimate(F.hll_union_agg("users").over(weekly_window)).alias(
                "users_week"
            ),
        )
    )


def find_heavy_hitters(events: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Find users and merchants that account for at least ``min_fraction`` of all rows.

    Keys below half that fraction are never returned. The count error is at most
    ``min_fraction / 10`` of the total row count.
    """
    top_k = math.ceil(2 / min_fraction)
    max_tracked = math.ceil(_ITEMS_PER_REPORTED_KEY / min_fraction)
    sketches = [
        F.struct(
            F.lit(kind).alias("key_kind"),
            F.expr(f"approx_top_k({column}, {top_k}, {max_tracked})").alias("top"),
        )
        for kind, column in _KEY_COLUMNS.items()
    ]
    return (
        events.agg(F.count("*").alias("rows"), F.array(*sketches).alias("kinds"))
        .select("rows", F.inline("kinds"))
        .select(
            "rows", "key_kind", F.inline("top").alias("key_value", "estimated_count")
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("estimated_count") >= F.col("rows") * (0.75 * min_fraction))
        )
        .drop("rows")
    )
