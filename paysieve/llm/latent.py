"""TF-IDF vectors for overlapping passages, and latent semantic analysis using a distributed randomised SVD."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from paysieve.llm.tasks import (
    decode_texts,
    map_columns,
    enumerate_groups,
    slice_batches,
)
from paysieve.llm.words import Words, WordSplitter

PASSAGE_WORDS = 32
_STRIDE = PASSAGE_WORDS // 2

# Words are hashed into this many terms, which bounds the size of every collected or broadcast table.
NUM_TERMS = 1 << 18
# Term used to pad short passages. It has zero weight.
PADDING_TERM = NUM_TERMS

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_PROJECTION_BATCH_SIZE = 32
_SKETCH_BATCH_SIZE = 16384
_SUM_BATCH_SIZE = 512
_MATRIX_COLUMN_SCHEMA = "column int, values binary"


@dataclass(frozen=True)
class Passages:
    """One row of sorted ``terms`` per passage, with its text index (``texts``) and first word index (``firsts``)."""

    terms: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Passages:
        """Split all words into passages with 50% overlap, aligning each text's last passage to its end."""
        lengths = np.diff(words.bounds)
        max_offsets = np.maximum(lengths - PASSAGE_WORDS, 0)
        text_ids, passage_indices = enumerate_groups(
            -(-max_offsets // _STRIDE) + (lengths > 0)
        )
        starts = words.bounds[text_ids] + np.minimum(
            passage_indices * _STRIDE, max_offsets[text_ids]
        )
        padded = np.concatenate(
            [
                hashes_to_terms(words.hashes),
                np.full(PASSAGE_WORDS, PADDING_TERM, np.int32),
            ]
        )
        terms = sliding_window_view(padded, PASSAGE_WORDS)[starts]
        terms[np.arange(PASSAGE_WORDS) >= lengths[text_ids, None]] = PADDING_TERM
        terms.sort(axis=1)
        return cls(terms, text_ids, starts)


@dataclass(frozen=True)
class Sketch:
    """Low-rank sketch of a corpus's row-normalised TF-IDF matrix ``A``: ``factor @ factor.T`` approximates ``A.T @ A``."""

    vocabulary: np.ndarray
    factor: np.ndarray
    passages: int

    def rows_for(self, terms: np.ndarray) -> np.ndarray:
        """Return the factor rows for a subset of the vocabulary."""
        return self.factor[np.searchsorted(self.vocabulary, terms)]


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids."""
    return (hashes & (NUM_TERMS - 1)).astype(np.int32)


def compute_tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute each passage's TF-IDF L2 norm. A term's nth repeat adds ``2n + 1`` to its squared count."""
    positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
    repeats = positions - np.maximum.accumulate(
        positions * _is_first_occurrence(terms), axis=1
    )
    weights = idf.take(terms)
    return np.sqrt(np.einsum("ij,ij->i", weights * (2 * repeats + 1), weights))


def project_passages(rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum the word vectors of each passage, looking them up in ``table`` by the indices in ``rows``."""
    sums = np.empty((len(rows), table.shape[1]), table.dtype)
    for offset in range(0, len(rows), _PROJECTION_BATCH_SIZE):
        batch = slice(offset, offset + _PROJECTION_BATCH_SIZE)
        table.take(rows[batch].T, axis=0).sum(axis=0, out=sums[batch])
    return sums


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each term's smoothed IDF over all passages. The padding term gets 0."""

    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        splitter = WordSplitter()
        counts = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in slice_batches(batches):
            terms = Passages.of(splitter.split(decode_texts(batch["text"]))).terms
            counts[:NUM_TERMS] += np.bincount(
                terms[_is_first_occurrence(terms)], minlength=NUM_TERMS + 1
            )[:NUM_TERMS]
            # Store the total passage count in the padding term's entry.
            counts[PADDING_TERM] += len(terms)
        seen_terms = np.flatnonzero(counts)
        yield seen_terms, counts[seen_terms]

    partial_counts = map_columns(
        texts.select("text"), count_frequencies, "term int, passages long"
    )
    total_counts = partial_counts.groupBy("term").sum("passages").toArrow()
    counts = np.zeros(NUM_TERMS + 1)
    counts[total_counts[0].to_numpy()] = total_counts[1].to_numpy()
    idf = np.log((counts[PADDING_TERM] + 1) / (counts + 0.5))
    idf[PADDING_TERM] = 0
    return idf.astype(np.float32)


def build_passage_table(texts: DataFrame) -> DataFrame:
    """Return one row per passage, with a single ``terms`` column."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        splitter = WordSplitter()
        for batch in slice_batches(batches):
            yield [list(Passages.of(splitter.split(decode_texts(batch["text"]))).terms)]

    return map_columns(texts.select("text"), split_passages, "terms array<int>")


def build_vocabulary_index(vocabulary: np.ndarray) -> np.ndarray:
    """Map each term to its index in the sorted ``vocabulary``. Unknown terms map to the last entry, the padding."""
    rows = np.full(NUM_TERMS + 1, len(vocabulary) - 1, np.int32)
    rows[vocabulary] = np.arange(len(vocabulary))
    return rows


def compute_sketch(
    texts: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, rank: int
) -> Sketch:
    """Factorise the passage matrix in a single pass, without persisting or shuffling the texts.

    Each task accumulates ``A.T @ A @ probes`` over its own passages, using the same random probes. The factor
    is derived from the total by the Nyström method; see Tropp, Yurtsever, Udell and Cevher, "Fixed-Rank
    Approximation of a Positive-Semidefinite Matrix from Streaming Data" (2017).
    """
    shape = len(vocabulary), min(rank + _OVERSAMPLING, len(vocabulary))
    probes, _ = np.linalg.qr(
        np.random.default_rng(1).standard_normal(shape, np.float32)
    )
    lookups = build_vocabulary_index(vocabulary), idf, probes * idf[vocabulary, None]
    broadcast_lookups = texts.sparkSession.sparkContext.broadcast(lookups)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        splitter, sums = WordSplitter(), np.zeros(shape)
        for batch in slice_batches(batches):
            _accumulate_passages(
                sums,
                splitter.split(decode_texts(batch["text"])),
                *broadcast_lookups.value,
            )
        if sums.any():
            yield np.arange(shape[1]), [
                column.tobytes() for column in sums.T.astype(np.float32)
            ]

    total = _sum_partial_matrices(
        map_columns(texts.select("text"), multiply_partition, _MATRIX_COLUMN_SCHEMA),
        shape,
    )
    broadcast_lookups.unpersist()
    product = total.astype(np.float64) * idf[vocabulary, None]
    core = probes.T @ product
    eigvals, eigvecs = np.linalg.eigh((core + core.T) / 2)
    # Any asymmetry in the core matrix is rounding error, so eigenvalues below that level are noise.
    is_significant = eigvals > max(
        np.linalg.norm(core - core.T), eigvals[-1] * np.finfo(np.float32).eps
    )
    factor = product @ (eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant]))
    return Sketch(vocabulary, factor.astype(np.float32), int(total[-1, 0]))


def randomised_svd(
    passages: DataFrame,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    rank: int,
    sketched: np.ndarray | None = None,
) -> np.ndarray:
    """Return up to ``rank`` leading right singular vectors as columns, with one row per ``vocabulary`` term.

    The input matrix has one row for each of the persisted ``passages``: the unit TF-IDF vector of its ``terms``
    scaled by its ``weight``. It stays distributed; only its products with a thin matrix are collected. Uses
    the subspace iteration of Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011).
    Pass the factor of a :class:`Sketch` as ``sketched`` to include the rows that it approximates.
    """
    shape = len(vocabulary), min(rank + _OVERSAMPLING, len(vocabulary))
    product = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS + 1):
        basis, _ = np.linalg.qr(product)
        product = _compute_gram_product(passages, vocabulary, idf, basis)
        if sketched is not None:
            product += sketched @ (sketched.T @ basis)
    _, eigvecs = np.linalg.eigh(basis.T @ product)
    return basis @ eigvecs[:, ::-1][:, :rank]


def _compute_gram_product(
    passages: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``. Each task multiplies its own rows, and a shuffle sums the results by column."""
    lookups = build_vocabulary_index(vocabulary), idf, basis * idf[vocabulary, None]
    broadcast_lookups = passages.sparkSession.sparkContext.broadcast(lookups)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        vocab_index, weights, table = broadcast_lookups.value
        for batch in batches:
            terms = batch["terms"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS)
            rows = vocab_index.take(terms).astype(np.intp)
            projections = (
                project_passages(rows, table).T
                * (batch["weight"].to_numpy() / compute_tfidf_norms(terms, weights))
                ** 2
            )
            sums = (
                np.bincount(rows.ravel(), projection.repeat(PASSAGE_WORDS), len(table))
                for projection in projections
            )
            yield np.arange(len(projections)), [
                column.astype(np.float32).tobytes() for column in sums
            ]

    product = _sum_partial_matrices(
        map_columns(passages, multiply_partition, _MATRIX_COLUMN_SCHEMA), basis.shape
    )
    broadcast_lookups.unpersist()
    return product * idf[vocabulary, None]


def _sum_partial_matrices(partials: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum the per-task matrices, streaming each column's partial sums one batch at a time to bound memory use."""

    def sum_column(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        values = (
            np.frombuffer(buffer, np.float32)
            for batch in batches
            for buffer in batch["values"].to_pylist()
        )
        column = sum(values, np.zeros(shape[0])).astype(np.float32)
        yield pa.record_batch({"column": pa.array(key), "values": [column.tobytes()]})

    total = np.zeros(shape, np.float32)
    for column, values in (
        partials.groupBy("column")
        .applyInArrow(sum_column, _MATRIX_COLUMN_SCHEMA)
        .collect()
    ):
        total[:, column] = np.frombuffer(values, np.float32)
    return total


def _accumulate_passages(
    sums: np.ndarray,
    words: Words,
    vocab_index: np.ndarray,
    idf: np.ndarray,
    table: np.ndarray,
) -> None:
    """Add each passage's projection onto ``table``, divided by its squared norm, to its words' rows in ``sums``.

    Words are split into segments at every passage boundary, so that overlapping passages can reuse
    the segment sums. The padding row accumulates the passage count.
    """
    passages = Passages.of(words)
    rows = vocab_index.take(hashes_to_terms(words.hashes))
    ends = np.minimum(passages.firsts + PASSAGE_WORDS, words.bounds[passages.texts + 1])
    for offset in range(0, len(ends), _SKETCH_BATCH_SIZE):
        batch = slice(offset, offset + _SKETCH_BATCH_SIZE)
        bounds, bound_indices = np.unique(
            np.concatenate([passages.firsts[batch], ends[batch]]), return_inverse=True
        )
        low, high = bound_indices.reshape(2, -1)
        passage_ids, segment_offsets = enumerate_groups(high - low)
        segment_ids = low[passage_ids] + segment_offsets
        in_vocab = np.flatnonzero(rows[bounds[0] : bounds[-1]] != len(table) - 1)
        terms = rows[bounds[0] :].take(in_vocab)
        term_segments = (
            np.arange(len(bounds) - 1).repeat(np.diff(bounds)).take(in_vocab)
        )
        projections = _sum_rows_by_group(
            _sum_rows_by_group(table, terms, term_segments, len(bounds)),
            segment_ids,
            passage_ids,
            len(low),
        )
        projections /= compute_tfidf_norms(passages.terms[batch], idf)[:, None] ** 2
        sums += _sum_rows_by_group(
            _sum_rows_by_group(projections, passage_ids, segment_ids, len(bounds)),
            term_segments,
            terms,
            len(table),
        )
    sums[-1] += len(ends)


def _sum_rows_by_group(
    table: np.ndarray, rows: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the selected ``rows`` of ``table`` into ``num_groups`` groups, batching groups of equal size."""
    rows = np.sort(groups.astype(np.int64) << 32 | rows) & 0xFFFFFFFF
    sizes = np.bincount(groups)
    starts = np.cumsum(sizes) - sizes
    sums = np.zeros((num_groups, table.shape[1]), table.dtype)
    for size in np.unique(sizes[(sizes > 0) & (sizes <= _SUM_BATCH_SIZE)]).tolist():
        group_ids = np.flatnonzero(sizes == size)
        step = _SUM_BATCH_SIZE // size
        indices = rows.take(starts[group_ids] + np.arange(size)[:, None])
        for offset in range(0, len(group_ids), step):
            sums[group_ids[offset : offset + step]] = table.take(
                indices[:, offset : offset + step], axis=0
            ).sum(axis=0)
    for group in np.flatnonzero(sizes > _SUM_BATCH_SIZE):
        indices = rows[starts[group] :][: sizes[group]]
        for offset in range(0, len(indices), _SUM_BATCH_SIZE):
            sums[group] += table.take(
                indices[offset : offset + _SUM_BATCH_SIZE], axis=0
            ).sum(axis=0)
    return sums


def _is_first_occurrence(terms: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each term in a passage. Terms must be sorted."""
    return np.diff(terms, axis=1, prepend=np.int32(-1)) != 0
