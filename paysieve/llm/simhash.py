"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

Fingerprints within Hamming distance ``d`` match on at least three of ``d + 3`` blocks (Manku et
al., 2007). Each distinct fingerprint therefore goes into one bucket per combination of three blocks,
and is compared only within those buckets. Buckets are never truncated, and none emits all of its pairs:

- small buckets use a self-join;
- larger buckets are processed as a single array and emit only the edges of a spanning forest;
- hot buckets, too large for that, are split the same way on the bits that vary among their members.

Null texts and texts without words have fingerprint 0 and are matched like any other. Exact duplicate
rows count as one document. A null id never labels a group that has a non-null id. Empty input returns
an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.documents import text_hash, anti_join_findings
from paysieve.llm.tasks import map_columns, make_text_udf
from paysieve.operators.networks import connected_components
from paysieve.session import materialize

_SEED = 42
_MATCHING_BLOCKS = 3

_SMALL_BUCKET_SIZE = 8
HOT_BUCKET_THRESHOLD = 4096

# Hash long texts in chunks that end at whitespace, to avoid holding all their words in memory.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A to Z lowercased. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _CHUNK_PATTERN.finditer(text.encode().lower()):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk[0].split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes) // 8
    bits = (
        xxhash.xxh64_digest(b" ".join(words), _SEED)
        if words and not num_shingles
        else np.packbits(bit_counts * 2 > num_shingles)
    )
    return int.from_bytes(bytes(bits), "big", signed=True)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component, where edges join fingerprints
    within Hamming distance ``max_distance``. The texts are read once and never shuffled.
    """
    simhash_udf = make_text_udf(
        docs.sparkSession,
        lambda: partial(fingerprint, shingle_words=shingle_words),
        "long",
    )
    fingerprinted = materialize(
        docs.select("doc_id", text_hash(), simhash_udf("text").alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"))
    )
    components = connected_components(
        find_similarity_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    component_members = materialize(
        distinct_fingerprints.join(components, "fingerprint")
    )
    component_ids = materialize(
        component_members.groupBy("component").agg(F.min("component_id").alias("name"))
    )
    relabeled = component_members.join(component_ids, "component").select(
        "fingerprint", "name"
    )
    labels = distinct_fingerprints.join(relabeled, "fingerprint", "left").select(
        "fingerprint", F.coalesce("name", "component_id").alias("component_id")
    )
    # Both sides of the component and fingerprint joins are materialized so that AQE can split skewed partitions.
    return fingerprinted.join(materialize(labels), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all columns unchanged."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    return anti_join_findings(
        docs, groups.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return (``one``, ``other``) edges that connect the distinct fingerprints into the same components as all near-duplicate pairs."""
    if not 0 <= max_distance <= 64 - _MATCHING_BLOCKS or hot_bucket_threshold < max(
        _SMALL_BUCKET_SIZE, 2**max_distance
    ):
        raise ValueError(
            "max_distance is out of range, or too large for crowded_bucket"
        )
    masks = F.lit(_build_block_masks(max_distance)).cast("array<long>")
    members = _explode_into_buckets(
        fingerprints.select("fingerprint", F.lit(0).alias("bucket")), masks
    )
    size, edge_dfs = F.col("size"), []
    while True:
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        bucket_stats = materialize(
            members.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits)
            .filter(size > 1)
        )
        candidates = materialize(members.join(bucket_stats, "bucket"))
        edge_dfs.append(
            _find_edges_by_self_join(
                candidates.filter(size <= _SMALL_BUCKET_SIZE), max_distance
            )
        )
        edge_dfs.append(
            _find_spanning_edges(
                candidates.filter(
                    size.between(_SMALL_BUCKET_SIZE + 1, hot_bucket_threshold)
                ),
                max_distance,
            )
        )
        if not bucket_stats.filter(size > hot_bucket_threshold).count():
            return reduce(DataFrame.union, edge_dfs)
        members = _explode_into_buckets(
            candidates.filter(size > hot_bucket_threshold),
            _split_bits_round_robin(F.col("varying"), max_distance + 1),
        )


def _build_block_masks(max_distance: int) -> list[int]:
    num_blocks = max_distance + _MATCHING_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, _MATCHING_BLOCKS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits round-robin across an array of ``num_masks`` masks."""
    powers = F.lit((np.int64(1) << np.arange(64)).tolist()).cast("array<long>")
    set_bits = F.filter(powers, lambda power: bits.bitwiseAND(power) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(
            set_bits, lambda _, index: index % num_masks == mask_index
        )
        return F.aggregate(
            assigned_bits,
            F.lit(0).cast("long"),
            lambda acc, power: acc.bitwiseOR(power),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _explode_into_buckets(members: DataFrame, masks: Column) -> DataFrame:
    """Emit one row per member and mask, rebucketed by its parent bucket, the mask and the masked bits."""
    exploded = members.select("bucket", "fingerprint", F.explode(masks).alias("mask"))
    bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return exploded.select(bucket.alias("bucket"), "fingerprint")


def _find_edges_by_self_join(members: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        members.select("bucket", F.col("fingerprint").alias(name))
        for name in ("one", "other")
    )
    is_close = F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= max_distance
    return (
        left.join(right, "bucket")
        .filter((F.col("one") < F.col("other")) & is_close)
        .select("one", "other")
    )


def _find_spanning_edges(members: DataFrame, max_distance: int) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for bucket in batch["members"]:
                fingerprints = np.sort(bucket.values.to_numpy())
                roots = _find_component_roots(
                    fingerprints.view(np.uint64), max_distance
                )
                is_non_root = roots != np.arange(len(fingerprints))
                yield fingerprints[roots[is_non_root]], fingerprints[is_non_root]

    buckets = members.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return map_columns(buckets, generate_edges, "one long, other long")


def _find_component_roots(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component."""
    roots = np.arange(len(fingerprints))
    unvisited = np.arange(len(fingerprints))
    while len(unvisited):
        root = unvisited[0]
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            is_close = (
                np.bitwise_count(fingerprints[unvisited] ^ fingerprints[frontier.pop()])
                <= max_distance
            )
            neighbours = unvisited[is_close]
            unvisited = unvisited[~is_close]
            roots[neighbours] = root
            frontier.extend(neighbours)
    return roots
