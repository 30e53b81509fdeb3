"""Test benchmark leak detection on a synthetic corpus, and its components against brute-force references."""

from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve.llm import latent
from paysieve.llm.decontamination import (
    LeakSettings,
    lcs_length,
    drop_contaminated,
    find_leaks,
    overlap,
    find_ngram_matches,
)
from paysieve.llm.words import WordSplitter
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    prose,
    table,
    compute_tfidf_vectors,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string, answer string"
BENCHMARK_ITEMS = [
    (item_id, prose(5000 + item_id, 15 + item_id % 45)) for item_id in range(180)
]
QUESTION = prose(6000, 24)
ANSWER = "zuxa wovi"
ESSAY = prose(6001, 300)


def replace_random_words(text, fraction):
    rng = Random(text)
    return " ".join(
        prose(rng.random(), rng.randrange(3)) if rng.random() < fraction else word
        for word in text.split()
    )


def embed_in_document(text, seed):
    return f"{prose(seed, 40 + seed % 23)} {text} {prose(seed + 0.5, 40)}"


def reorder_clauses(text):
    words = text.split()
    return " ".join(words[16:] + words[8:16] + words[:8])


CASES = {
    **{item_id: text.upper() for item_id, text in BENCHMARK_ITEMS[:60]},
    **{
        item_id: replace_random_words(text, 0.25)
        for item_id, text in BENCHMARK_ITEMS[60:]
    },
    200: f"{reorder_clauses(QUESTION)} {ANSWER}",
    201: reorder_clauses(QUESTION),
    202: " ".join(ESSAY.split()[100:140]),
    **dict.fromkeys(range(300, 900), ""),
}
DOCUMENTS = {doc_id: embed_in_document(text, doc_id) for doc_id, text in CASES.items()}


@pytest.fixture(scope="module")
def leaks(spark):
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (200, QUESTION, ANSWER),
        (202, ESSAY),
        (203, None),
        (204, prose(300, 5)),
    ]
    matches = find_leaks(
        table(spark, DOCUMENTS.items()), table(spark, items, ITEM_SCHEMA)
    ).collect()
    assert len(matches) == len({leak.doc_id for leak in matches})
    return {leak.doc_id: leak for leak in matches}


def test_locates_verbatim_items_without_false_positives(leaks):
    assert set(range(60)) <= leaks.keys()
    # Item 204 is the first five words of document 300.
    assert {
        doc_id: leak.item_id for doc_id, leak in leaks.items() if leak.item_id != doc_id
    } == {300: 204}
    for doc_id in range(60):
        midpoint = DOCUMENTS[doc_id].index(CASES[doc_id]) + len(CASES[doc_id]) // 2
        assert leaks[doc_id].start < midpoint < leaks[doc_id].end


def test_latent_search_paraphrase_recall_is_close_to_brute_force(spark, leaks):
    idf = latent.compute_idf(table(spark, DOCUMENTS.items()))
    splitter = WordSplitter()

    def contains_item(doc_id, item_text):
        return (
            overlap(
                splitter.split([item_text]).hashes,
                splitter.split([DOCUMENTS[doc_id]]).hashes,
                idf,
            )[0]
            >= 0.5
        )

    expected = {
        item_id
        for item_id, item_text in BENCHMARK_ITEMS[60:]
        if contains_item(item_id, item_text)
    }
    assert len(expected) > 110
    assert len(expected & leaks.keys()) >= 0.95 * len(expected)


def test_detects_excerpts_and_weak_matches_with_answer(leaks):
    assert leaks[200].answer_found and leaks[200].overlap < 0.5
    assert 201 not in leaks
    assert leaks[202].overlap < 0.35


def test_flags_13_word_quotes_but_not_6_word_quotes(spark):
    long_items = [
        (item_id, text.split())
        for item_id, text in BENCHMARK_ITEMS
        if len(text.split()) > 45
    ]
    long_quote_docs = [
        (item_id, embed_in_document(" ".join(words[5:18]), item_id))
        for item_id, words in long_items
    ]
    short_quote_docs = [
        (1000 + item_id, embed_in_document(" ".join(words[5:11]), 1000 + item_id))
        for item_id, words in long_items
    ]
    docs = table(
        spark,
        [
            *long_quote_docs,
            *short_quote_docs,
            *((doc_id, DOCUMENTS[doc_id]) for doc_id in range(300, 900)),
        ],
    )
    matches = collect_sorted_rows(
        find_leaks(docs, table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)),
        "doc_id",
        "item_id",
    )
    assert all(doc_id == item_id for doc_id, item_id in matches)
    assert len(matches) >= 0.9 * len(long_quote_docs)


def test_detects_verbatim_short_items_and_ignores_chance_matches(spark):
    question = "Which quoz vexes Jixwy?"
    common_words = " ".join(dict(Counter(LONG_TEXT.split()).most_common(2)))
    items = [
        BENCHMARK_ITEMS[0],
        (1, question, ANSWER),
        (2, common_words),
        (3, "hyxo cewy juqa"),
        (4, ""),
    ]
    cases = {
        1: f"{question} {ANSWER}",
        2: embed_in_document(f"{question.upper()} {ANSWER}. " * 2, 2),
        3: embed_in_document(question, 3),
        4: common_words,
        5: embed_in_document(common_words, 5),
        6: embed_in_document("hyxo cewy juqa", 6),
        7: embed_in_document("juqa cewy hyxo", 7),
        8: f"{prose(8)} hyxo",
        9: f"cewy juqa {prose(9)}",
        10: None,
    }
    docs = table(
        spark,
        [*cases.items(), *((doc_id, DOCUMENTS[doc_id]) for doc_id in range(300, 900))],
    ).coalesce(1)
    matches = find_leaks(docs, table(spark, items, ITEM_SCHEMA)).toArrow()
    expected = [(1, 1, True), (2, 1, True), (3, 1, False), (4, 2, True), (6, 3, True)]
    assert collect_sorted_rows(matches, "doc_id", "item_id", "answer_found") == expected
    matched_spans = {
        doc_id: cases[doc_id][start:end]
        for doc_id, start, end in collect_sorted_rows(matches, "doc_id", "start", "end")
    }
    assert (matched_spans[1], matched_spans[6]) == (cases[1], "hyxo cewy juqa")


@given(st.text("ab", max_size=9), st.text("ab", max_size=9), st.integers(1, 4))
def test_ngram_matches_agree_with_substring_search(target, region, n):
    expected = [
        start
        for start in range(len(region) - n + 1)
        if region[start : start + n] in target
    ]
    assert (
        list(
            find_ngram_matches(
                *(np.frombuffer(text.encode(), np.uint8) for text in (target, region)),
                n,
            )
        )
        == expected
    )


def test_handles_edge_case_rows_with_multi_block_benchmark(spark):
    contaminated_rows = [
        (8, f"{LONG_TEXT} {BENCHMARK_ITEMS[1][1]}"),
        *[(6, BENCHMARK_ITEMS[2][1]), (None, BENCHMARK_ITEMS[3][1])] * 2,
        (9, BENCHMARK_ITEMS[4][1]),
    ]
    docs = with_conflicting_columns(
        table(spark, EDGE_CASE_DOCUMENTS + contaminated_rows)
    )
    items = table(spark, BENCHMARK_ITEMS[:8], "item_id long, text string")
    clean_df = drop_contaminated(docs, items, LeakSettings(block_bytes=500))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS))
    )


@pytest.mark.parametrize("blocks_per_pass, passes", [(2, 2), (8, 1)])
def test_blocks_share_corpus_scans(spark, tmp_path, blocks_per_pass, passes):
    path = str(tmp_path / "documents")
    items = BENCHMARK_ITEMS[:12]
    table(spark, DOCUMENTS.items()).write.parquet(path)
    block_bytes = sum(len(text) for _, text in items) // 3 + 1
    settings = LeakSettings(block_bytes=block_bytes, blocks_per_pass=blocks_per_pass)
    matches = find_leaks(
        spark.read.parquet(path), table(spark, items, ITEM_SCHEMA), settings
    )
    with redirect_stdout(StringIO()) as plan:
        matches.explain()
    assert plan.getvalue().count("FileScan") == passes
    assert collect_sorted_rows(matches, "doc_id", "item_id") == [
        (item_id, item_id) for item_id, _ in items
    ]


def test_empty_benchmark_matches_nothing(spark):
    assert (
        find_leaks(
            table(spark, BENCHMARK_ITEMS[:3]), table(spark, [], ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_randomised_svd_approximates_exact_svd(spark):
    texts = table(spark, BENCHMARK_ITEMS)
    idf = latent.compute_idf(texts)
    terms = latent.Passages.of(
        WordSplitter().split(dict(BENCHMARK_ITEMS).values())
    ).terms
    vocabulary = np.unique([*terms.ravel(), latent.PADDING_TERM])
    counts = (terms[:, :, None] == vocabulary).sum(axis=1)
    assert idf[vocabulary[:-1]] == pytest.approx(
        np.log((len(terms) + 1) / ((counts > 0).sum(axis=0)[:-1] + 0.5))
    )
    matrix = counts * idf[vocabulary] / latent.compute_tfidf_norms(terms, idf)[:, None]
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, abs=1e-5)
    passages = latent.build_passage_table(texts).withColumn("weight", F.lit(1.0))
    basis = latent.randomised_svd(passages, vocabulary, idf, rank=20)
    assert basis.T @ basis == pytest.approx(np.eye(20), abs=1e-4)
    assert np.linalg.norm(matrix @ basis) > 0.95 * np.linalg.norm(
        np.linalg.svd(matrix, compute_uv=False)[:20]
    )


@pytest.fixture
def length_in_space(spark, monkeypatch):
    """Return a function that computes the norms of unit TF-IDF vectors projected onto the latent space ``find_leaks`` fits."""
    original_svd, captured = latent.randomised_svd, []

    def capture_svd(passages, vocabulary, idf, *args):
        captured[:] = vocabulary, idf, original_svd(passages, vocabulary, idf, *args)
        return captured[-1]

    def compute_projected_norms(documents, texts):
        find_leaks(
            table(spark, enumerate(documents)),
            table(spark, BENCHMARK_ITEMS[:8], ITEM_SCHEMA),
        )
        vocabulary, idf, basis = captured
        return np.linalg.norm(
            compute_tfidf_vectors(texts, vocabulary, idf) @ basis, axis=1
        )

    monkeypatch.setattr(latent, "randomised_svd", capture_svd)
    return compute_projected_norms


def test_latent_space_spans_every_passage_of_a_document(length_in_space):
    documents = [prose(seed, 150, "chjqvwxz") for seed in range(6)]
    assert length_in_space(documents, documents) == pytest.approx(1, abs=0.01)


def test_latent_space_spans_rare_documents_in_large_corpus(length_in_space):
    unique_docs = [prose(seed, 20, "chjqvwxz") for seed in range(20)]
    duplicate_docs = [prose(seed, 10) for seed in range(50)] * 600
    assert length_in_space(duplicate_docs + unique_docs, unique_docs) == pytest.approx(
        1, abs=0.01
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_sketch_is_exact_when_rank_equals_vocabulary_size(spark, partitions):
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS] + [
        prose(word_count, word_count) for word_count in range(70)
    ]
    docs = table(spark, enumerate(texts)).repartition(partitions)
    idf = latent.compute_idf(docs)
    vocabulary = np.unique(np.argsort(idf)[[*range(10), *range(10, 2000, 100)]])
    matrix = compute_tfidf_vectors(texts, vocabulary, idf)
    sketch = latent.compute_sketch(docs, vocabulary, idf, rank=30)
    assert sketch.passages == len(matrix)
    assert sketch.factor @ sketch.factor.T == pytest.approx(matrix.T @ matrix, abs=1e-3)


@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_lcs_length_matches_dynamic_programming(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lengths[i + 1, j + 1] = max(
                lengths[i, j] + (a == b), lengths[i, j + 1], lengths[i + 1, j]
            )
    assert lcs_length(np.array(left), np.array(right)) == lengths[-1, -1]
