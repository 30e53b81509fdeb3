"""Mine candidate rules from the fraud that the row rules miss."""

from __future__ import annotations

import operator
from datetime import datetime
from fractions import Fraction
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.values import present
from paysieve.operators.rules import is_flagged
from paysieve.session import materialize

FEATURE_COLUMNS = ("merchant_category", "merchant_id", "country", "amount_band")
# Inclusive upper bounds: an amount's band is the smallest bound greater than or equal to it.
AMOUNT_BANDS = (10, 50, 100, 250, 500, 1000)


def rule_candidates(
    events: DataFrame,
    test_from: datetime,
    rules: RuleConfig = DEFAULT_RULES,
    min_frauds: int = 3,
    min_precision: Fraction = Fraction(1, 4),
    min_recall: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Find minimal combinations of ``FEATURE_COLUMNS`` values that predict fraud in labelled, unflagged rows.

    A combination must meet all three minimums on the training rows (received before ``test_from``), and
    no proper subset of it may. Counts on the remaining holdout rows show whether it generalizes. Unused
    features are null. ``min_recall`` also caps the output at ``1 / min_recall`` rows per feature subset.
    """
    is_train = F.col("received_at") < test_from
    is_fraud = F.col("is_fraud")
    count_conditions = {
        "match_count": is_train,
        "fraud_count": is_train & is_fraud,
        "later_match_count": ~is_train,
        "later_fraud_count": ~is_train & is_fraud,
    }
    amount_band = F.coalesce(
        *(
            F.when(F.col("amount") <= upper_bound, upper_bound)
            for upper_bound in AMOUNT_BANDS
        )
    )
    has_non_null_keys = reduce(
        operator.and_,
        ((F.grouping(name) == 1) | present(name) for name in FEATURE_COLUMNS),
    )
    # Pre-aggregate by all four features so that the cube expands the counts rather than the raw rows.
    cube = materialize(
        events.filter(present("is_fraud") & ~is_flagged(rules))
        .withColumn("amount_band", amount_band)
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .cube(*FEATURE_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            has_non_null_keys.alias("has_its_values"),
        )
        .filter(F.col("has_its_values") & (F.col("fraud_count") >= min_frauds))
        .drop("has_its_values")
    )
    total_frauds = cube.agg(F.max("fraud_count")).first()[0] or 0
    candidates = cube.filter(
        reduce(operator.or_, map(present, FEATURE_COLUMNS))
        & _meets_min_fraud_ratio(min_precision, F.col("match_count"))
        & _meets_min_fraud_ratio(min_recall, F.lit(total_frauds))
    ).withColumn("traits", _mask_unused_features(FEATURE_COLUMNS))
    feature_subsets = F.array(
        *(
            _mask_unused_features(subset)
            for size in range(1, len(FEATURE_COLUMNS))
            for subset in combinations(FEATURE_COLUMNS, size)
        )
    )
    redundant = (
        candidates.select(
            F.col("traits").alias("longer"), F.explode(feature_subsets).alias("traits")
        )
        .filter(F.col("longer") != F.col("traits"))
        .join(candidates, "traits", "left_semi")
    )
    return candidates.join(
        redundant.select(F.col("longer").alias("traits")), "traits", "left_anti"
    ).drop("traits")


def _meets_min_fraud_ratio(min_ratio: Fraction, total: Column) -> Column:
    return F.col("fraud_count") * min_ratio.denominator >= total * min_ratio.numerator


def _mask_unused_features(used_features: tuple[str, ...]) -> Column:
    return F.struct(
        *(
            F.when(F.lit(name in used_features), F.col(name)).alias(name)
            for name in FEATURE_COLUMNS
        )
    )
