"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import Counter, defaultdict
from random import Random

import pytest

from paysieve.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

TEXTS = (
    ["Hot"] * 30
    + ["hOT"] * 30
    + ["warm"] * 20
    + ["É", "é", "a b", "a  b", *map(str, range(60))]
)
DOCUMENTS = [
    *enumerate(Random(1).choices(TEXTS, k=400), 10),
    (999, "hot"),
    (999, "hot"),
    *EDGE_CASE_DOCUMENTS,
]


def brute_force_duplicate_groups():
    groups = defaultdict(list)
    for doc_id, text in sorted(DOCUMENTS, key=lambda row: -(row[0] or -1)):
        groups[hashlib.sha256((text or "").encode().lower()).digest()].append(
            (doc_id, text)
        )
    return groups


@pytest.mark.parametrize("counters", [4, 4096])
def test_marks_each_row_with_its_canonical_document(spark, counters):
    expected = [
        (doc_id, rows[0][0], len(rows), index == 0, digest)
        for digest, rows in brute_force_duplicate_groups().items()
        for index, (doc_id, _) in enumerate(rows)
    ]
    assert_same_rows(
        collect_sorted_rows(
            mark_exact_duplicates(
                with_conflicting_columns(table(spark, DOCUMENTS)), counters
            )
        ),
        expected,
    )


def test_deduplication_preserves_all_columns(spark):
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(table(spark, DOCUMENTS)), counters=4
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        with_conflicting_columns(
            table(spark, [rows[0] for rows in brute_force_duplicate_groups().values()])
        )
    )


def test_lowercases_only_ascii_letters(spark):
    texts = [f"Iz{chr(code_point)}" for code_point in [*range(0x250), 0x3A3, 0x212A]]
    expected = [
        (doc_id, hashlib.sha256(text.encode().lower()).digest())
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            mark_exact_duplicates(table(spark, enumerate(texts))), "doc_id", "digest"
        )
        == expected
    )


def test_merged_summary_satisfies_misra_gries_error_bound(spark):
    rng, counters = Random(2), 7
    keys = [int(rng.paretovariate(0.6)) for _ in range(5000)]
    summary = dict(
        collect_sorted_rows(
            misra_gries(table(spark, zip(keys), "key long"), len(keys), counters)
        )
    )
    assert 0 < len(summary) <= counters
    for key, count in Counter(keys).items():
        assert count - len(keys) / (counters + 1) <= summary.get(key, 0) <= count


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(table(spark, [])).count()
        == drop_exact_duplicates(table(spark, [])).count()
        == 0
    )
