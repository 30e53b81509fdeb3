"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built by concatenating the most frequent words
across its training texts. A text is assigned the language whose dictionary gives the smallest
compressed size. The prediction is rejected if the margin over the runner-up is too small.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paysieve.llm.documents import prepare_for_join, text_hash
from paysieve.llm.tasks import decode_texts, map_columns, make_text_udf, slice_batches
from paysieve.session import materialize

UNDETERMINED = "und"
MIN_MARGIN = 0.01
# Together with the dictionary size, this limits how much data is collected and broadcast.
MAX_LANGUAGES = 256

# Runs longer than 48 bytes (e.g. in scripts without spaces) are split into multiple words.
_WORD_PATTERN = re.compile(rb"\S{1,48}")
# A task flushes its partial counts once it holds this many distinct words.
_COUNTED_AT_ONCE = 1 << 17
_RANKING_GROUPS = 256
# Compress in chunks so that back-references within a long text don't outweigh dictionary matches.
_CHUNK_BYTES = 1024
# Faster levels miss dictionary matches, which makes languages harder to distinguish.
_COMPRESSION_LEVEL = 12
# Zstandard stores very short inputs raw regardless of the dictionary. Compressible padding forces compression.
_TAIL_PADDING = bytes(16)

_NOISE = (string.punctuation + string.digits).encode()
_NOISE_TO_SPACES = bytes.maketrans(_NOISE, b" " * len(_NOISE))

_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, margin: double, rejected: boolean>"
)


def train_dictionaries(
    examples: DataFrame, dictionary_bytes: int = 128 << 10
) -> dict[str, bytes]:
    """Train a compression dictionary per ``lang``, ignoring rows with no language or no letters.

    Word frequencies are computed over all deduplicated texts. The most frequent words fill
    ``dictionary_bytes``, with the most common placed last, where match offsets are smallest.
    """
    labelled = examples.select("lang", "text").filter(F.col("lang").isNotNull())
    counts = materialize(
        _count_words(_deduplicate_texts(labelled.filter(F.col("text").rlike(r"\p{L}"))))
    )
    if counts.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    top_words = _select_top_words(counts, dictionary_bytes)
    ranked = top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("rank"))["word"].alias("words")
    )
    return {
        lang: b" ".join([b"", *words, b""])[-dictionary_bytes:]
        for lang, words in sorted(ranked.collect())
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Classify each row's full ``text`` independently and add or replace the ``language`` struct column.

    - ``lang``: the predicted language; ties are broken alphabetically.
    - ``score``: its softmax probability over all compressed sizes, from 0 to 1.
    - ``margin``: the size reduction relative to the runner-up; 1 if there is only one language.
    - ``rejected``: whether the margin is below ``min_margin``.

    If the text is null or has no letters, or if there are no dictionaries, the result is ``und`` and
    rejected, with score and margin 0. Each input row, including duplicates, produces exactly one
    output row with its other columns unchanged, so empty input gives empty output.
    """
    return docs.withColumn(
        "language", _predict_language(docs, dictionaries, min_margin)
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that :func:`identify_languages` would reject, leaving all columns unchanged."""
    return docs.filter(~_predict_language(docs, dictionaries, min_margin)["rejected"])


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Deduplicate on ``lang`` and ``text``, comparing full texts only for rows that share a hash."""
    hashed = labelled.select("*", text_hash())
    join_keys = ["lang", "text_hash"]
    duplicate_keys = prepare_for_join(
        hashed.groupBy(join_keys).count().filter("count > 1").select(join_keys)
    )
    unique, candidates = (
        hashed.join(duplicate_keys, join_keys, how).drop("text_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique.union(candidates.distinct())


def _count_words(labelled: DataFrame) -> DataFrame:
    """Count the occurrences (``uses``) of each ``word`` per ``lang``."""

    def flush_counts(counts: dict[str, Counter]) -> Iterator[tuple]:
        while counts:
            lang, word_counts = counts.popitem()
            yield [lang] * len(word_counts), list(word_counts), list(
                word_counts.values()
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = defaultdict(Counter)
        for batch in slice_batches(batches):
            for lang, text in zip(
                decode_texts(batch["lang"]), decode_texts(batch["text"])
            ):
                counts[lang].update(_WORD_PATTERN.findall(_normalize_text(text)))
            if sum(map(len, counts.values())) >= _COUNTED_AT_ONCE:
                yield from flush_counts(counts)
        yield from flush_counts(counts)

    partial_counts = map_columns(
        labelled, count_partition, "lang string, word binary, uses long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))


def _select_top_words(counts: DataFrame, size: int) -> DataFrame:
    """Select the top words per ``lang`` to fill ``size`` bytes, with a ``rank`` struct that sorts by frequency.

    Byte totals per frequency determine the frequency cutoff. Any number of words may tie at the
    cutoff, so words are ranked within hash buckets first to avoid sending a whole vocabulary to one task.
    """
    rank = F.struct("uses", F.xxhash64("word").alias("tie_break"), "word")
    words = counts.select(
        "lang", "uses", rank.alias("rank"), (F.length("word") + 1).alias("bytes")
    )
    bytes_by_frequency = words.groupBy("lang", "uses").agg(
        F.sum("bytes").alias("bytes")
    )
    top_frequencies = _take_until_size(
        bytes_by_frequency, Window.partitionBy("lang").orderBy(F.desc("uses")), size
    )
    words = words.join(top_frequencies, ["lang", "uses"], "left_semi")
    bucket = F.pmod("rank.tie_break", F.lit(_RANKING_GROUPS))
    words = _take_until_size(
        words, Window.partitionBy("lang", bucket).orderBy(F.desc("rank")), size
    )
    return _take_until_size(
        words, Window.partitionBy("lang").orderBy(F.desc("rank")), size
    )


def _take_until_size(rows: DataFrame, window: WindowSpec, size: int) -> DataFrame:
    """Take rows from each window partition until the running total of ``bytes`` reaches or exceeds ``size``."""
    preceding_bytes = F.sum("bytes").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("bytes")
    return (
        rows.withColumn("before", preceding_bytes)
        .filter(F.col("before") < size)
        .drop("before")
    )


def _predict_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    return make_text_udf(
        docs.sparkSession,
        lambda: _build_classifier(broadcast_dicts.value, min_margin),
        _PREDICTION_SCHEMA,
    )("text")


def _build_classifier(
    dictionaries: Mapping[str, bytes], min_margin: float
) -> Callable[[str], tuple]:
    compressors = {
        lang: _build_compressor(content) for lang, content in dictionaries.items()
    }

    def classify(text: str) -> tuple[str, float, float, bool]:
        if not dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, True
        padded = _normalize_text(text) + _TAIL_PADDING
        chunks = [
            padded[offset : offset + _CHUNK_BYTES]
            for offset in range(0, len(padded), _CHUNK_BYTES)
        ]
        ranking = sorted(
            (sum(map(len, map(compress, chunks))), lang)
            for lang, compress in compressors.items()
        )
        best_size, lang = ranking[0]
        margin = 1 - best_size / ranking[1][0] if len(ranking) > 1 else 1.0
        # Random variation in compressed size grows with the square root of the size.
        score = 1 / sum(
            math.exp(2 * (best_size - size) / math.sqrt(best_size))
            for size, _ in ranking
        )
        return lang, score, margin, margin < min_margin

    return classify


def _build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, source_size=_CHUNK_BYTES, dict_size=len(content)
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, replace ASCII digits and punctuation with spaces, pad both ends and collapse spaces."""
    normalized = b" %b " % text.lower().encode().translate(_NOISE_TO_SPACES)
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized
