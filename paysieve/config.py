"""Configuration for the four detection rules."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

_DURATION_PATTERN = re.compile(
    r"(\d+(?:\.\d+)?)\s*(millisecond|second|minute|hour|day|week)s?"
)


def parse_duration(text: str) -> timedelta:
    """Parse a duration string such as ``"5 minutes"`` or ``"1 day"``."""
    match = _DURATION_PATTERN.fullmatch(str(text).strip().lower())
    if not match:
        raise ValueError(f"expected a duration such as '5 minutes', got {text!r}")
    return timedelta(**{f"{match[2]}s": float(match[1])})


@dataclass(frozen=True)
class RuleConfig:
    """Detection rule thresholds. Comparisons are strict: a value equal to its threshold is not flagged."""

    high_amount_threshold: float = 1000.0
    amount_spike_multiplier: float = 3.0
    # ISO 3166 codes of the default high-risk countries.
    geo_risk_countries: tuple[str, ...] = ("NG", "RU", "KP", "IR")
    velocity_threshold: int = 5
    velocity_window: timedelta = timedelta(minutes=5)
    # How long, in event time, a stream keeps a window open for late rows.
    velocity_watermark: timedelta = timedelta(minutes=10)

    def __post_init__(self) -> None:
        if self.velocity_window <= timedelta(0):
            raise ValueError("velocity_window must be positive")
        if self.velocity_watermark < timedelta(0):
            raise ValueError("velocity_watermark must not be negative")
        countries = self.geo_risk_countries
        # YAML parses the unquoted code NO as false, which would silently match nothing.
        if isinstance(countries, str) or not all(
            isinstance(code, str) for code in countries
        ):
            raise ValueError(
                f"geo_risk_countries must be a list of strings, got {countries!r}"
            )
        object.__setattr__(self, "geo_risk_countries", tuple(countries))

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> RuleConfig:
        """Build a config from a mapping, parsing duration strings and using defaults for null values."""
        overrides = {
            name: value for name, value in settings.items() if value is not None
        }
        for name in overrides.keys() & {"velocity_window", "velocity_watermark"}:
            overrides[name] = parse_duration(overrides[name])
        return cls(**overrides)


DEFAULT_RULES = RuleConfig()
