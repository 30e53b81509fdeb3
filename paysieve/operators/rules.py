"""The three stateless, row-level fraud rules, shared by batch and streaming jobs.

A rule never matches on a null. NaN compares greater than every number.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.values import is_true

HIGH = "HIGH"
MEDIUM = "MEDIUM"


@dataclass(frozen=True)
class RowRule:
    """A row-level predicate and the metadata that identifies it in alerts and on flagged rows."""

    name: str
    severity: str
    flag_column: str
    reason_column: str
    reason: str
    test: Callable[[RuleConfig], Column]

    def matches(self, rules: RuleConfig = DEFAULT_RULES) -> Column:
        """Return whether the row matches the rule; never null."""
        return is_true(self.test(rules))

    def columns(self, flag: Column) -> dict[str, Column]:
        """Return the flag and reason columns. The reason is null unless the flag is true."""
        return {self.flag_column: flag, self.reason_column: F.when(flag, self.reason)}


def is_spike(avg_col: str, rules: RuleConfig = DEFAULT_RULES) -> Column:
    """Return whether ``amount`` exceeds ``avg_col`` times the spike multiplier; never null."""
    return is_true(F.col("amount") > F.col(avg_col) * rules.amount_spike_multiplier)


# Downstream consumers of the tables depend on these rule names, severities, column names and reason strings.
HIGH_AMOUNT = RowRule(
    name="high_amount",
    severity=HIGH,
    flag_column="fraud_flag",
    reason_column="fraud_reason",
    reason="high_amount",
    test=lambda rules: F.col("amount") > rules.high_amount_threshold,
)
GEO_ANOMALY = RowRule(
    name="geo_anomaly",
    severity=MEDIUM,
    flag_column="geo_flag",
    reason_column="geo_reason",
    reason="high_risk_country",
    test=lambda rules: F.col("country").isin(list(rules.geo_risk_countries)),
)
AMOUNT_SPIKE = RowRule(
    name="amount_spike",
    severity=HIGH,
    flag_column="amount_spike_flag",
    reason_column="amount_spike_reason",
    reason="amount_spike_3x_average",
    test=lambda rules: is_spike("user_avg_amount", rules),
)

ROW_RULES = (HIGH_AMOUNT, GEO_ANOMALY, AMOUNT_SPIKE)
FLAG_COLUMNS = tuple(rule.flag_column for rule in ROW_RULES)
FLAG_AND_REASON_COLUMNS = tuple(
    name for rule in ROW_RULES for name in (rule.flag_column, rule.reason_column)
)


def is_flagged(rules: RuleConfig = DEFAULT_RULES) -> Column:
    """Return whether the row matches any row rule; never null."""
    return reduce(operator.or_, (rule.matches(rules) for rule in ROW_RULES))


def flag_transactions(
    events: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    enabled_rules: tuple[RowRule, ...] = ROW_RULES,
) -> DataFrame:
    """Add or recompute the flag and reason columns of each enabled rule in a single projection."""
    columns: dict[str, Column] = {}
    for rule in enabled_rules:
        columns |= rule.columns(rule.matches(rules))
    return events.withColumns(columns)


def flag_high_amount(events: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add ``fraud_flag`` and ``fraud_reason`` for amounts above the threshold."""
    return flag_transactions(events, rules, (HIGH_AMOUNT,))


def flag_risky_country(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Add ``geo_flag`` and ``geo_reason`` for exact matches against the high-risk country list."""
    return flag_transactions(events, rules, (GEO_ANOMALY,))


def flag_amount_spike(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Add ``amount_spike_flag`` and ``amount_spike_reason`` based on the client-reported average."""
    return flag_transactions(events, rules, (AMOUNT_SPIKE,))
