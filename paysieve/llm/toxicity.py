"""Detect toxic passages as maximum-scoring segments of word log-odds.

Each word's log-odds of appearing in a toxic text are estimated from labelled texts with Dirichlet priors.
A linear scan finds all maximal segments of these scores. Extreme-value statistics give each segment's
surprisal for the text's length, so a short insult in a long text is not diluted, and length alone does
not raise the score. The surprisals are summed into an evidence score, which is calibrated to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.segments import ExtremeValueModel, find_maximal_segments
from paysieve.llm.tasks import (
    decode_texts,
    map_columns,
    enumerate_groups,
    slice_batches,
)
from paysieve.llm.words import Words, WordSplitter, mix_bits
from paysieve.session import materialize

# Each fold is scored with a lexicon trained on the other folds, to avoid leakage into the calibration.
_NUM_FOLDS = 4
_NO_FOLD = _NUM_FOLDS

# Dirichlet pseudocount added to every term, split between the classes in proportion to their sizes.
_PRIOR_COUNT = 1.0
# A term is toxic if its toxic-to-harmless frequency ratio exceeds this minimum by this many standard errors.
# Differences in language and topic alone stay below that ratio.
_MIN_RATIO = 3.0
_MIN_STANDARD_ERRORS = 3.0
# Background words must have a negative score, or a single passage would span the whole text.
_MAX_BACKGROUND_LOG_ODDS = -0.01
# Calibration prior (intercept, slope), which gives even odds to a single barely significant passage.
_PRIOR_CURVE = np.array([-5.0, 3.0])
_PRIOR_STRENGTH = 0.05

_SCORE_SCHEMA = "doc_id long, score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Log-odds keyed by word or stem hash, with ``background`` log-odds for all other words."""

    log_odds: pd.Series
    background: float

    def segments(self, words: Words) -> Iterator[list[tuple[int, int, float]]]:
        """Yield each text's maximal segments as (start, end, score), with offsets in code points.

        A word's entry takes precedence over its stem's.
        """
        scores = np.full(len(words.hashes), self.background)
        for hashes in (words.stems, words.hashes):
            indices = self.log_odds.index.get_indexer(hashes)
            scores[indices >= 0] = self.log_odds.to_numpy()[indices[indices >= 0]]
        for text_start, text_end in pairwise(words.bounds):
            text_segments = find_maximal_segments(scores[text_start:text_end])
            yield [
                (
                    words.starts[text_start + start],
                    words.ends[text_start + end - 1],
                    score,
                )
                for start, end, score in text_segments
            ]


@dataclass(frozen=True)
class Calibration:
    """Maps evidence to a probability, with log-odds linear in ``log1p(evidence)``, or ``base_rate`` without evidence."""

    base_rate: float
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, evidence: np.ndarray, labels: np.ndarray, class_sizes: Sequence[int]
    ) -> Calibration:
        """Fit by Platt scaling, reweighting each class to its proportion of all labels."""
        weights = (
            np.array(class_sizes) / np.maximum(np.bincount(labels, minlength=2), 1)
        )[labels]
        weights *= len(labels) / max(sum(class_sizes), 1)
        has_evidence = evidence > 0
        false_negative_weight = weights[~has_evidence] @ labels[
            ~has_evidence
        ] + _sigmoid(_PRIOR_CURVE[0])
        base_rate = false_negative_weight / (weights[~has_evidence].sum() + 1)
        weights = weights[has_evidence]
        labels = labels[has_evidence]
        design = np.column_stack(
            [np.ones(len(labels)), np.log1p(evidence[has_evidence])]
        )
        coefficients = _PRIOR_CURVE.copy()
        for _ in range(100):
            predicted = _sigmoid(design @ coefficients)
            gradient = design.T @ (weights * (predicted - labels)) + _PRIOR_STRENGTH * (
                coefficients - _PRIOR_CURVE
            )
            hessian = (
                design.T * weights * predicted * (1 - predicted)
            ) @ design + _PRIOR_STRENGTH * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            coefficients -= step / max(1.0, np.abs(step).max())
        return cls(
            float(base_rate), float(coefficients[0]), max(0.0, float(coefficients[1]))
        )

    def probabilities(self, evidence: np.ndarray) -> np.ndarray:
        """Return the toxicity probability for each evidence score."""
        calibrated = _sigmoid(self.intercept + self.slope * np.log1p(evidence))
        return np.maximum(self.base_rate, calibrated * (evidence > 0))


@dataclass(frozen=True)
class ToxicityModel:
    """Trained model with all the parameters needed for scoring."""

    lexicon: Lexicon
    chance: ExtremeValueModel
    max_p_value: float
    calibration: Calibration


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_class: int = 5000,
    max_terms: int = 50_000,
    max_p_value: float = 0.01,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Up to ``max_texts_per_class`` texts are sampled from each class by a hash of their ids, and the
    lexicon is limited to ``max_terms`` terms. A passage is significant if its p-value is at most
    ``max_p_value``. Null labels are ignored, and conflicting labels resolve to toxic. Without
    toxic examples, the model finds no passages and scores every text near 0.
    """
    sample, class_sizes = _build_training_sample(docs, labels, max_texts_per_class)
    lexicons = _build_fold_lexicons(sample, max_terms)
    scored_rows = sorted(_score_out_of_fold(sample, lexicons).collect())
    harmless_rows = [row for row in scored_rows if not row.toxic]
    null_model = ExtremeValueModel.fit(
        [s for row in harmless_rows for s in row.scores],
        sum(row.words for row in harmless_rows),
    )
    evidence = [
        _compute_evidence(
            [null_model.surprise(s, row.words) for s in row.scores], max_p_value
        )
        for row in scored_rows
    ]
    calibration = Calibration.fit(
        np.array(evidence),
        np.array([row.toxic for row in scored_rows], int),
        class_sizes,
    )
    return ToxicityModel(lexicons[_NO_FOLD], null_model, max_p_value, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score``, and all significant ``passages`` in its full text.

    The score depends only on ``text``. A null or empty text has no passages and is scored at the base
    rate. Duplicate rows and null ids are scored like any other, extra columns are ignored, and empty
    input returns no rows. No shuffle is required.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon.log_odds, model.lexicon.background)
    )
    null_model = model.chance
    max_p_value = model.max_p_value
    calibration = model.calibration

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        splitter = WordSplitter()
        lexicon = Lexicon(*broadcast_lexicon.value)
        for batch in slice_batches(batches):
            words = splitter.split(decode_texts(batch["text"]))
            evidence, passages = [], []
            for segments, num_words in zip(
                lexicon.segments(words), np.diff(words.bounds)
            ):
                surprisals = [
                    null_model.surprise(log_odds, num_words)
                    for _, _, log_odds in segments
                ]
                evidence.append(_compute_evidence(surprisals, max_p_value))
                candidates = (
                    (*segment, math.exp(-surprisal))
                    for segment, surprisal in zip(segments, surprisals)
                )
                passages.append(
                    [passage for passage in candidates if passage[-1] <= max_p_value]
                )
            yield batch["doc_id"], calibration.probabilities(
                np.array(evidence)
            ), passages

    return map_columns(
        docs.select(F.col("doc_id").cast("long"), "text"), score_batches, _SCORE_SCHEMA
    )


def _compute_evidence(surprisals: Sequence[float], max_p_value: float) -> float:
    """Sum the surprisals of the significant segments, falling back to the maximum surprisal if there are none."""
    return sum(
        surprisal for surprisal in surprisals if math.exp(-surprisal) <= max_p_value
    ) or max(surprisals, default=0.0)


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_texts_per_class: int
) -> tuple[DataFrame, list[int]]:
    """Return a sample of distinct texts with ``toxic`` and ``fold``, and the total harmless and toxic document counts."""
    doc_labels = materialize(
        labels.where(F.col("toxic").isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    class_filters = ~F.col("toxic"), F.col("toxic")
    harmless, toxic = (
        doc_labels.where(condition)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_texts_per_class)
        for condition in class_filters
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(harmless.union(toxic)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.bool_or("toxic").alias("toxic"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).cast("int"))
    )
    return materialize(sample), list(
        doc_labels.agg(*map(F.count_if, class_filters)).first()
    )


def _count_words(sample: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``stem`` and an array of ``toxic`` and ``harmless`` counts with each fold held out.

    A word is counted once per distinct context (previous and next word), so duplicates, near-duplicates
    and boilerplate contribute no more than a single text, however often they occur.
    """

    def extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        splitter = WordSplitter()
        for batch in slice_batches(batches):
            words = splitter.split(decode_texts(batch["text"]))
            text_indices, positions = enumerate_groups(np.diff(words.bounds))
            prev_hashes = np.where(positions > 0, np.roll(words.hashes, 1), 0)
            next_hashes = np.where(
                np.roll(positions, -1) > 0, np.roll(words.hashes, -1), 0
            )
            context_hashes = (mix_bits(prev_hashes) + next_hashes).astype(np.int32)
            yield words.hashes, words.stems, context_hashes, batch["toxic"].take(
                text_indices
            ), batch["fold"].take(text_indices)

    occurrences = map_columns(
        sample,
        extract_occurrences,
        "word long, stem long, neighbours int, toxic boolean, fold int",
    )
    is_toxic = F.col("toxic")
    training_counts = [
        F.struct(
            F.count_if(is_toxic & in_training).alias("toxic"),
            F.count_if(~is_toxic & in_training).alias("harmless"),
        )
        for in_training in (
            F.col("folds") != 1 << fold for fold in range(_NUM_FOLDS + 1)
        )
    ]
    return (
        occurrences.groupBy("word", "stem", "neighbours", "toxic")
        .agg(F.bit_or(F.expr("shiftleft(1, fold)")).alias("folds"))
        .groupBy("word", "stem")
        .agg(F.array(*training_counts).alias("counts"))
    )


def _build_fold_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Build one lexicon with each fold held out, followed by one trained on the full sample."""
    counts_by_fold = materialize(_count_words(sample)).select(
        "word", "stem", F.posexplode("counts").alias("fold", "count")
    )
    word_counts = counts_by_fold.select("fold", "word", "stem", "count.*")
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    totals = np.ones((_NUM_FOLDS + 1, 2))
    for fold, *counts in word_counts.groupBy("fold").agg(*sum_exprs).collect():
        totals[fold] += counts

    # Expected share of a term's occurrences in toxic texts if it is exactly _MIN_RATIO times as frequent there.
    toxic_share = F.lit(
        [
            float(_MIN_RATIO * toxic / (_MIN_RATIO * toxic + harmless))
            for toxic, harmless in totals
        ]
    )[F.col("fold")]
    expected = (F.col("toxic") + F.col("harmless")) * toxic_share
    z_score = (F.col("toxic") - expected) / F.sqrt(
        F.greatest(expected * (1 - toxic_share), F.lit(0.25))
    )
    is_toxic = z_score >= _MIN_STANDARD_ERRORS
    toxic_stems = materialize(
        word_counts.groupBy("fold", "stem").agg(*sum_exprs).where(is_toxic)
    )
    harmless_overrides = word_counts.where(
        (z_score < -1) & (F.col("harmless") > 1)
    ).join(toxic_stems, ["fold", "stem"], "left_semi")
    terms = (
        word_counts.where(is_toxic)
        .unionByName(harmless_overrides)
        .unionByName(toxic_stems, allowMissingColumns=True)
        .withColumns(
            {
                "term": F.coalesce("word", "stem"),
                "is_stem": F.col("word").isNull(),
                "is_toxic": is_toxic,
            }
        )
        .drop("word", "stem")
        .orderBy(F.desc(F.col("toxic") + F.col("harmless")), "term", "fold")
        .limit(max_terms * len(totals))
        .toArrow()
        .to_pandas()
    )
    return [
        _build_lexicon(terms[terms["fold"] == fold].head(max_terms), *fold_totals)
        for fold, fold_totals in enumerate(totals)
    ]


def _build_lexicon(
    terms: pd.DataFrame, toxic_total: float, harmless_total: float
) -> Lexicon:
    prior_rate = _PRIOR_COUNT / (toxic_total + harmless_total)

    def compute_log_odds(
        toxic_count: pd.Series | float, harmless_count: pd.Series | float
    ) -> pd.Series | float:
        return np.log(
            (toxic_count / toxic_total + prior_rate)
            / (harmless_count / harmless_total + prior_rate)
        )

    toxic_words = terms[terms["is_toxic"] & ~terms["is_stem"]]
    raw_background = compute_log_odds(
        toxic_total - toxic_words["toxic"].sum(),
        harmless_total - toxic_words["harmless"].sum(),
    )
    background = min(float(raw_background), _MAX_BACKGROUND_LOG_ODDS)
    scores = compute_log_odds(terms["toxic"], terms["harmless"]).where(
        terms["is_toxic"], background
    )
    return Lexicon(
        pd.Series(scores.to_numpy(float), terms["term"].to_numpy(np.int64)), background
    )


def _score_out_of_fold(sample: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Return each text's ``toxic`` label, number of ``words``, and segment ``scores`` from the lexicon trained without its fold."""
    broadcast_lexicons = sample.sparkSession.sparkContext.broadcast(
        [(lexicon.log_odds, lexicon.background) for lexicon in lexicons]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        splitter = WordSplitter()
        for batch in slice_batches(batches):
            for fold in range(_NUM_FOLDS):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                words = splitter.split(decode_texts(fold_batch["text"]))
                segments_by_text = Lexicon(*broadcast_lexicons.value[fold]).segments(
                    words
                )
                yield fold_batch["toxic"], np.diff(words.bounds), [
                    [segment[-1] for segment in segments]
                    for segments in segments_by_text
                ]

    return map_columns(
        sample, score_batches, "toxic boolean, words long, scores array<double>"
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
