"""Sums of finite amounts of any magnitude that support subtraction without rounding error."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import MONEY_TYPE, is_oversized, is_true, to_money

# Oversized amounts are divided by a power of 2**_TIER_BITS, leaving 16 to 24 integer digits.
_TIER_BITS = 24
_FRACTION_BITS = 53
# Scale factor that keeps even the largest amount times a row count from overflowing.
_OVERFLOW_SCALE = 2.0**-128


@dataclass(frozen=True)
class AmountSums:
    """Represents a sum as one exact decimal column per magnitude tier.

    Regular amounts are rounded to cents and need only one column. Oversized amounts such as 1e300 use
    extra tiers: no decimal type fits both, and a double would lose the regular amounts to rounding.
    """

    tiers: tuple[int, ...] = ()

    @classmethod
    def for_amounts_in(cls, df: DataFrame) -> AmountSums:
        """Build with the tiers (at most 41) that ``amount`` needs. File statistics let the scan skip most rows."""
        tier_rows = (
            df.filter(is_oversized("amount"))
            .select(_magnitude_tier(F.col("amount")))
            .distinct()
            .collect()
        )
        return cls(tuple(sorted(tier for (tier,) in tier_rows)))

    @property
    def names(self) -> list[str]:
        """Names of the per-tier sum columns."""
        return ["_sum", *(f"_sum_{tier}" for tier in self.tiers)]

    def parts(self, amount: Column) -> dict[str, Column]:
        """Return the amount's contribution to each sum column; null except for its own tier."""
        amount_tier = F.when(is_oversized(amount), _magnitude_tier(amount))
        oversized_parts = (
            F.when(amount_tier == tier, amount / _tier_unit(tier)).cast(MONEY_TYPE)
            for tier in self.tiers
        )
        return dict(zip(self.names, [to_money(amount), *oversized_parts]))

    def mean(self, count: Column, sums: Column | None = None) -> Column:
        """Compute the mean as a double from the sum columns or a struct of them; null if the count is zero."""
        return self._combined(
            F.try_divide(tier_sum.cast("double"), count)
            for tier_sum in self._sums(sums)
        )

    def is_exceeded(
        self,
        amount: Column,
        multiplier: float,
        count: Column,
        sums: Column | None = None,
    ) -> Column:
        """Return whether the amount exceeds ``multiplier`` times the mean; never null.

        Cross-multiplies instead of dividing, so the difference is exact within each tier. Double
        precision only matters when the differences of several tiers are combined.
        """
        ratio = Fraction(str(multiplier))
        scaled_parts = (
            F.coalesce(part, F.lit(0)) * count * ratio.denominator
            for part in self.parts(amount).values()
        )
        differences = [
            part - tier_sum * ratio.numerator
            for part, tier_sum in zip(scaled_parts, self._sums(sums))
        ]
        return is_true(
            amount.isNotNull() & (self._combined(differences, _OVERFLOW_SCALE) > 0)
        )

    def _combined(self, parts: Iterable[Column], scale: float = 1.0) -> Column:
        units = (_tier_unit(tier) * scale for tier in (0, *self.tiers))
        return reduce(
            operator.add,
            (part.cast("double") * unit for part, unit in zip(parts, units)),
        )

    def _sums(self, sums: Column | None) -> list[Column]:
        return [
            F.coalesce(F.col(name) if sums is None else sums[name], F.lit(0))
            for name in self.names
        ]


def _magnitude_tier(amount: Column) -> Column:
    return F.floor((F.log2(F.abs(amount)) - _FRACTION_BITS) / _TIER_BITS)


def _tier_unit(tier: int) -> float:
    return 2.0 ** (tier * _TIER_BITS)
