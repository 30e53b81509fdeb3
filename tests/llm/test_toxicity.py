"""Tests for toxic passage detection. The insults are synthetic nonsense words."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from paysieve.llm.segments import ExtremeValueModel, find_maximal_segments
from paysieve.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_column, collect_sorted_rows

INSULTS = ["zzork", "wuxxle", "yechhead", "jazzwit"]
LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(seed):
    rng = Random(seed)
    return " ".join(
        f"{prose(seed * 9 + part, 15)} {rng.choice(INSULTS)}" for part in range(4)
    )


def find_maximal_scoring_spans(scores, start, end):
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *find_maximal_scoring_spans(scores, start, a),
            (a, b, total),
            *find_maximal_scoring_spans(scores, b, end),
        ]
        if total > 0
        else []
    )


@pytest.fixture(scope="module")
def model(spark):
    # A third of the rows are near-duplicates of one toxic text. Its benign words must not be learned as toxic.
    near_duplicates = [f"{insulting(1)} {i}" for i in range(250)]
    texts = [
        *map(insulting, range(1, 101)),
        *near_duplicates,
        *map(prose, range(2000, 2400)),
        None,
    ]
    labels = [(doc_id, int(doc_id < 350)) for doc_id in range(len(texts))] + [
        (0, 0),
        (400, None),
        (9999, 1),
    ]
    return train_toxicity(
        with_conflicting_columns(table(spark, enumerate(texts))),
        table(spark, labels, LABEL_SCHEMA),
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_maximal_scoring_spans(
        scores, 0, len(scores)
    )


def test_p_values_are_calibrated():
    scores = np.random.default_rng(0).normal(-1, 1.5, (2000, 200))
    segment_scores = [
        [score for _, _, score in find_maximal_segments(word_scores)]
        for word_scores in scores
    ]
    null_model = ExtremeValueModel.fit(
        [score for doc_scores in segment_scores for score in doc_scores], scores.size
    )
    assert (
        0.02
        < np.mean(
            [
                null_model.surprise(max(doc_scores), 200) > -np.log(0.05)
                for doc_scores in segment_scores
            ]
        )
        < 0.12
    )


def test_classifies_unseen_texts(spark, model):
    benign_texts = [
        *map(prose, range(3000, 3050)),
        " ".join(word for word in insulting(1).split() if word not in INSULTS),
    ]
    docs = table(spark, enumerate([*map(insulting, range(500, 550)), *benign_texts]))
    scores = collect_sorted_rows(score_toxicity(docs, model), "doc_id", "score")
    assert [score > 0.5 for _, score in scores] == [True] * 50 + [False] * 51


def test_detects_all_toxic_passages_in_long_text_including_unseen_inflections(
    spark, model
):
    passages = [
        "ZZORK, ba wuxxle ga yechhead jazzwit",
        "jazzwits ba zzorking wuxxles yechheads",
    ]
    text = f"😀 {LONG_TEXT} {passages[0]} {prose(7, 9000)} {passages[1]}."
    scored = score_toxicity(table(spark, [(1, text)]), model).first()
    assert [
        text[passage.start : passage.end] for passage in scored.passages
    ] == passages
    assert scored.score > 0.9


def test_edge_case_rows_get_baseline_score(spark, model):
    scores = collect_sorted_column(
        score_toxicity(
            with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS)), model
        ),
        "score",
    )
    assert (
        len(scores) == len(EDGE_CASE_DOCUMENTS) and 0 < scores[0] <= scores[-1] < 0.05
    )
    assert score_toxicity(table(spark, []), model).count() == 0


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = table(spark, [(1, insulting(1))])
    assert (
        score_toxicity(docs, train_toxicity(docs, table(spark, [], LABEL_SCHEMA)))
        .first()
        .score
        < 0.05
    )
