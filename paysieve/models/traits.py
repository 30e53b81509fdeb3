"""Coarse payment features, defined as SQL expressions so that they are saved with a model.

Features are always hashed, so missing, invalid and unseen values need no special handling.
Transaction ids and label columns are deliberately excluded.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def _log_bucket_sql(expr: str, limit: int) -> str:
    """Return SQL for a positive value's log-scale bucket (base about 1.6), clamped to +/- ``limit``."""
    return f"CASE WHEN {expr} > 0 THEN greatest(-{limit}, least({limit}, floor(1.5 * log2({expr})))) END"


_FEATURE_EXPRESSIONS = {
    "amount": _log_bucket_sql("amount", 24),
    "ratio_to_average": _log_bucket_sql("try_divide(amount, user_avg_amount)", 6),
    "whole_amount": "amount = rint(amount)",
    "category": "lower(trim(merchant_category))",
    "country": "upper(trim(country))",
    "merchant": "merchant_id",
}

# Event fields referenced by the feature expressions.
FEATURE_INPUT_FIELDS = (
    "amount",
    "user_avg_amount",
    "merchant_category",
    "merchant_id",
    "country",
)


def feature_hash_sql(features: Sequence[str]) -> str:
    """Return SQL that hashes the feature names and their values into one non-null integer."""
    return "hash({})".format(
        ", ".join(
            f"'{feature}', {_FEATURE_EXPRESSIONS[feature]}" for feature in features
        )
    )


def feature_hashes_sql(combinations: Iterable[Sequence[str]]) -> str:
    """Return SQL for an array with one hash per feature combination."""
    return (
        f"array({', '.join(feature_hash_sql(features) for features in combinations)})"
    )
