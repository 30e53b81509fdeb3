"""Tests that tokenization, splitting and packing emit each token exactly once and use few sequences."""

import os
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paysieve.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_sequences,
)
from paysieve.llm.tokens import CachingEncoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

EDGE_CASE_TEXTS = st.lists(
    st.lists(
        st.sampled_from([*"ab's t.,1é я\n\xa0 \x1c😀", "  ", "<|endoftext|>"])
    ).map("".join)
)


def vocabulary(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_reference_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_in(data):
    return np.frombuffer(data, "<u4").tolist()


def pack_lengths(lengths, capacity):
    patterns = best_two_fit(Counter(lengths), capacity)
    return sorted(
        sorted(pattern.elements()) for pattern, count in patterns for _ in range(count)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    encoder = CachingEncoder(Path(vocabulary(name)).read_text(encoding="utf-8"))
    reference_encode = load_reference_tokenizer(vocabulary(name))

    @given(EDGE_CASE_TEXTS)
    @settings(max_examples=400, deadline=None)
    def assert_matches_reference(texts):
        assert list(map(ids_in, encoder.encode(texts))) == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()
    latin_texts = [f"a{character} {character}b" for character in map(chr, range(0x180))]
    assert list(map(ids_in, encoder.encode(latin_texts))) == list(
        map(reference_encode, latin_texts)
    )


def test_replaces_shortest_piece_with_better_fitting_pair():
    # Greedy packing alone needs three sequences: 5 + 4, 4 + 3 + 2, and 2.
    assert pack_lengths([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@given(st.lists(st.integers(1, 40), max_size=60))
@settings(deadline=None)
def test_packs_each_length_once_within_capacity(lengths):
    sequences = pack_lengths(lengths, 40)
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert all(sum(sequence) <= 40 for sequence in sequences)


def test_packing_plan_stays_small_for_large_corpus():
    rng = Random(5)
    assert (
        len(
            list(
                best_two_fit(
                    {length: rng.randrange(10**10) for length in range(1, 1025)}, 1024
                )
            )
        )
        < 4096
    )


def test_document_tokens_round_trip_through_packed_sequences(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *((seed, prose(seed, seed)) for seed in range(10, 90)),
    ]
    reference_encode = load_reference_tokenizer(vocabulary())
    packed = pack_sequences(
        with_conflicting_columns(
            tokenize_and_split(
                with_conflicting_columns(table(spark, docs)),
                vocabulary(),
                128,
                end_id=2,
            )
        ),
        128,
    )
    sequences = {
        sequence_id: ids_in(ids)
        for sequence_id, ids in collect_sorted_rows(
            assemble_sequences(packed), "sequence_id", "ids"
        )
    }
    pieces = collect_sorted_rows(
        packed, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    actual = [
        (*piece_key, tuple(sequences[sequence_id][offset : offset + length]))
        for *piece_key, sequence_id, offset, length in pieces
    ]
    expected = []
    for doc_id, text in docs:
        ids = reference_encode(text) + [2]
        ends = range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)
        expected += [
            (doc_id, n, max(0, end - 128), tuple(ids[max(0, end - 128) : end]))
            for n, end in enumerate(ends)
        ]
    assert_same_rows(actual, expected)
    assert max(map(len, sequences.values())) == 128
    assert len(sequences) <= sum(piece[-1] for piece in pieces) / 128 + 4


def test_sequence_assignments_are_independent_of_partitioning(spark):
    pieces = table(
        spark,
        [(i, 3 if i % 2 else i % 9 + 1) for i in range(500)],
        "id long, length int",
    )
    assert collect_sorted_rows(pack_sequences(pieces, 10)) == collect_sorted_rows(
        pack_sequences(pieces.repartition(3), 10)
    )


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_sequences(table(spark, [(length,)], "length long"), 10)


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_sequences(
            tokenize_and_split(table(spark, []), vocabulary(), 128, end_id=2), 128
        ).count()
        == 0
    )
