"""Column expressions for cleaning amounts, normalizing country codes and handling nulls."""

from __future__ import annotations

import math
import operator
import sys
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leaves 12 of Spark's 38 digits of precision free, so an amount times a row count stays exact.
MONEY_TYPE = "decimal(26,2)"
_MONEY_LIMIT = 1e24


def finite_or_null(amount: Column | str) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.when(F.abs(amount) < math.inf, amount)


def to_money(amount: Column | str) -> Column:
    """Cast the amount to an exact decimal, rounded to cents (half away from zero).

    Decimal sums are independent of row order, so threshold comparisons are deterministic.
    Returns null for NaN, infinities and :func:`is_oversized` amounts.
    """
    return finite_or_null(amount).try_cast(MONEY_TYPE)


def is_oversized(amount: Column | str) -> Column:
    """Return whether the amount is finite but too large for :func:`to_money`. Supports predicate pushdown."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return amount.between(_MONEY_LIMIT, sys.float_info.max) | amount.between(
        -sys.float_info.max, -_MONEY_LIMIT
    )


def sum_money(amount: Column) -> Column:
    """Return the sum of finite amounts as a double (0 if none); exact to the cent unless any is oversized."""
    regular_sum = F.sum(to_money(amount)).cast("double")
    oversized_sum = F.sum(F.when(is_oversized(amount), amount))
    return F.coalesce(regular_sum, F.lit(0.0)) + F.coalesce(oversized_sum, F.lit(0.0))


def normalize_country(country: Column | str) -> Column:
    """Trim spaces from a country code and uppercase it; null if the result is empty."""
    return F.upper(F.nullif(F.trim(country), F.lit("")))


def lookup_value(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small static mapping; null if the key is missing."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key]


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def present(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, supports predicate pushdown and keeps NaN."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))
