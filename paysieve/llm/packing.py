"""Best-two-fit bin packing of tokenised documents into training sequences.

Best-two-fit (Friesen and Langston, 1991) fills one sequence at a time with the longest pieces that
fit, then swaps its shortest piece for two unpacked ones if that leaves less unused capacity.
Pieces of equal length are interchangeable, so the algorithm runs on the length histogram, which has
at most ``capacity`` entries regardless of corpus size. Pieces are then ranked within each length in
parallel, and each rank maps to one slot in one sequence. The result is equivalent to packing the
whole corpus at once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.documents import unpack_row_columns, row_struct
from paysieve.llm.tasks import (
    decode_texts,
    map_columns,
    enumerate_groups,
    slice_batches,
)
from paysieve.llm.tokens import ID_TYPE, CachingEncoder
from paysieve.session import materialize

# Pieces are ranked in roughly this many buckets, so that a common length does not skew work onto one task.
_MAX_RANK_BUCKETS = 1 << 16
_MIN_PIECES_PER_BUCKET = 32

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length``, and
    ``ids`` as little-endian unsigned 32-bit integers. Only a document's first piece can be under capacity.
    Null or empty text produces just ``end_id``. Duplicate rows and null ids are processed normally, and
    extra columns are ignored. ``tokenizer_file`` only needs to exist on the driver.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    id_size = ID_TYPE.itemsize
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or CachingEncoder(broadcast_tokenizer.value)
            encoded = [
                ids + end_bytes for ids in encoder.encode(decode_texts(batch["text"]))
            ]
            token_counts = np.array([len(ids) // id_size for ids in encoded])
            rows, piece_indices = enumerate_groups(-(-token_counts // capacity))
            ends = (token_counts[rows] - 1) % capacity + 1 + piece_indices * capacity
            starts = np.maximum(ends - capacity, 0)
            ids = [
                encoded[row][start * id_size : end * id_size]
                for row, start, end in zip(rows, starts, ends)
            ]
            yield batch["doc_id"].take(rows), piece_indices, starts, ends - starts, ids

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_columns(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, which must be from 1 to ``capacity``.

    Offsets start at 0 and leave no gaps. Pieces of equal length are ordered by row hash, so the result
    does not depend on partitioning. Duplicate rows each get their own slot. Empty input gives empty
    output, and existing ``sequence_id`` or ``offset`` columns are replaced.
    """
    materialized = materialize(
        pieces.select(row_struct(), F.col("length").cast("long")).withColumn(
            "lot", F.xxhash64("row")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every length must be from 1 to {capacity}")
    placements = np.array(
        list(_iter_placements(best_two_fit(histogram, capacity))), np.int64
    ).reshape(-1, len(_PLACEMENT_COLUMNS))
    placements_df = pieces.sparkSession.createDataFrame(
        pa.table(list(placements.T), names=_PLACEMENT_COLUMNS)
    )
    slot = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot, F.col("per_sequence")
    )
    offset = F.col("first_offset") + slot % F.col("per_sequence") * F.col("length")
    assigned = _rank_within_length(materialized, histogram).join(
        F.broadcast(placements_df), "length"
    )
    assigned = assigned.filter((slot >= 0) & (F.col("rank") < F.col("end_rank")))
    return assigned.select(
        *unpack_row_columns(pieces, sequence_id=sequence_id, offset=offset)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (piece counts by length) and the number of sequences that use it.

    A pattern repeats until one of its lengths has too few pieces left, which at least halves the remaining
    count for that length. The number of patterns is therefore driven by ``capacity`` rather than the counts.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        pattern = Counter(_fill_sequence(remaining.copy(), capacity))
        repeats = int(
            min(remaining[length] // count for length, count in pattern.items())
        )
        for length, count in pattern.items():
            remaining[length] -= count * repeats
        yield pattern, repeats


def _fill_sequence(remaining: np.ndarray, capacity: int) -> list[int]:
    """Select the piece lengths for the next sequence, given the ``remaining`` count for each length."""
    selected, free_space = [], capacity
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        longest = int(candidates[-1])
        count = min(int(remaining[longest]), free_space // longest)
        selected += [longest] * count
        remaining[longest] -= count
        free_space -= longest * count
    if free_space and len(selected) > 1:
        pair = _find_best_fit_pair(remaining, free_space + selected[-1], capacity)
        if sum(pair) > selected[-1]:
            selected[-1:] = pair
    return selected


def _find_best_fit_pair(
    remaining: np.ndarray, free_space: int, capacity: int
) -> list[int]:
    """Return the two unpacked lengths with the largest sum that fits in ``free_space``, or an empty list.

    Ties go to the most balanced pair. As in the published algorithm, both lengths must be at least a
    sixth of the capacity, which reserves short pieces for the gaps that only they can fill.
    """
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[(lengths * 2 <= free_space) & (lengths * 6 >= capacity)]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    sums = np.where((shorter < longer) | (remaining[shorter] > 1), shorter + longer, 0)
    if not sums.any():
        return []
    best = np.flatnonzero(sums == sums.max())[-1]
    return [int(longer[best]), int(shorter[best])]


def _iter_placements(
    patterns: Iterator[tuple[Counter[int], int]],
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and position assigned to each length in each pattern; see ``_PLACEMENT_COLUMNS``."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, repeats in patterns:
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Broadcasts at most ``_MAX_RANK_BUCKETS`` rows plus one per length."""
    bucket_size = max(
        _MIN_PIECES_PER_BUCKET, math.ceil(sum(histogram.values()) / _MAX_RANK_BUCKETS)
    )
    counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2)
    bucket_counts = pa.table(
        {"length": counts[:, 0], "lanes": -(-counts[:, 1] // bucket_size)}
    )
    bucket_counts_df = pieces.sparkSession.createDataFrame(bucket_counts)
    bucketed = pieces.join(F.broadcast(bucket_counts_df), "length").withColumn(
        "lane", F.pmod("lot", "lanes")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    starts = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("lane_start"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("lot")) - 1
    )
    return bucketed.join(F.broadcast(starts), ["length", "lane"]).withColumn(
        "rank", F.col("lane_start") + local_rank
    )
