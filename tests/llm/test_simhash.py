"""Tests for SimHash fingerprints and groups against a reference implementation and all-pairs comparison."""

import re
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from paysieve.llm.documents import BROADCAST_BYTES_KEY
from paysieve.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from paysieve.session import scoped_conf
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if (hashes >> bit & 1).sum() * 2 > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) & UINT64_MASK).bit_count() <= distance
    ]


@given(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=30))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text) & UINT64_MASK == reference_simhash(text)


def test_hashes_long_text_without_truncation():
    assert fingerprint(LONG_TEXT) & UINT64_MASK == reference_simhash(LONG_TEXT)
    assert fingerprint(f"a{' ' * 600_000}b") == fingerprint("a b")


@pytest.mark.parametrize("distance, crowded_bucket", [(3, 4096), (3, 64), (1, 8)])
def test_connected_components_match_brute_force_despite_bucket_skew(
    spark, distance, crowded_bucket
):
    rng = Random(4)
    centres = [rng.getrandbits(64) for _ in range(60)]
    small_clusters = [
        c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for c in centres * 4
    ]
    dense_cluster = [
        centres[0]
        ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(7)))
        for _ in range(700)
    ]
    fingerprints = (
        np.unique(np.array(small_clusters + dense_cluster, np.uint64))
        .view(np.int64)
        .tolist()
    )
    edges = find_similarity_edges(
        table(spark, zip(fingerprints), "fingerprint long"), distance, crowded_bucket
    )
    assert find_connected_components(
        fingerprints, collect_sorted_rows(edges)
    ) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_component_id_is_minimum_doc_id(spark):
    near_duplicates = [
        (100 + i, f"{prose(i % 4, 600)} {prose(i, i % 9)}") for i in range(60)
    ]
    docs = [
        (doc_id, fingerprint(text or ""))
        for doc_id, text in near_duplicates + EDGE_CASE_DOCUMENTS
    ]
    fingerprints = {fp for _, fp in docs}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    component_ids = {
        fp: min(
            (
                doc_id
                for doc_id, other_fp in docs
                if doc_id and other_fp in components[fp]
            ),
            default=None,
        )
        for fp in fingerprints
    }
    grouped_df = group_near_duplicates(
        with_conflicting_columns(table(spark, near_duplicates + EDGE_CASE_DOCUMENTS))
    )
    assert max(map(len, components.values())) > 3
    assert_same_rows(
        collect_sorted_rows(grouped_df, "doc_id", "fingerprint", "component_id"),
        [(*doc, component_ids[doc[1]]) for doc in docs],
    )


def test_keeps_one_document_per_group_with_broadcast_disabled(spark):
    docs = with_conflicting_columns(
        table(spark, [*EDGE_CASE_DOCUMENTS, (8, LONG_TEXT.upper() + " more")])
    )
    with scoped_conf(spark, {BROADCAST_BYTES_KEY: "0"}):
        deduplicated_rows = collect_sorted_rows(drop_near_duplicates(docs))
    blank_duplicates = [(2, ""), (3, " \n\t"), (None, None)]
    assert deduplicated_rows == collect_sorted_rows(
        with_conflicting_columns(
            table(
                spark,
                [row for row in EDGE_CASE_DOCUMENTS if row not in blank_duplicates],
            )
        )
    )


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(table(spark, [])).count() == 0
