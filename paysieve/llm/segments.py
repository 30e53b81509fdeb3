"""Maximal-scoring segments of a sequence and the statistical significance of their scores."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, sum)`` for the top-scoring segment and, recursively, for those on either side of it.

    Uses the single scan of Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring
    Subsequences" (1999). Segments start and end on positive scores, so only those positions are visited.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positives = np.flatnonzero(scores > 0)
    # Each segment also stores the prefix sums at its ends and the index of the last earlier one with a lower start sum.
    segments: list[tuple[int, int, float, float, int]] = []
    for index, low, high in zip(
        positives.tolist(),
        prefix_sums[positives].tolist(),
        prefix_sums[positives + 1].tolist(),
    ):
        start, predecessor = index, len(segments) - 1
        while predecessor >= 0:
            prev_start, _, prev_low, prev_high, next_predecessor = segments[predecessor]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del segments[predecessor:]
            predecessor = next_predecessor
        segments.append((start, index + 1, low, high, predecessor))
    return [(start, end, high - low) for start, end, low, high, _ in segments]


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null model that expects ``n * exp(log_rate - decay * s)`` segments scoring at least ``s`` in ``n`` tokens.

    The maximum score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    log_rate: float
    decay: float

    @classmethod
    def fit(
        cls, background_scores: Sequence[float], num_tokens: int
    ) -> ExtremeValueModel:
        """Fit the model to segments of benign text, using their rate and mean excess over the minimum score.

        The fit is smoothed with one pseudo-observation at decay 1, the theoretical value for true log-odds.
        """
        min_score = min(background_scores, default=0.0)
        count = len(background_scores) + 1
        decay = count / (sum(score - min_score for score in background_scores) + 1)
        return cls(math.log(count / (num_tokens + 1)) + decay * min_score, decay)

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return the negative log-probability that benign text of this length reaches ``score``."""
        log_expected = self.log_rate + math.log(num_tokens) - self.decay * score
        if log_expected < -30:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(min(log_expected, 30))))
