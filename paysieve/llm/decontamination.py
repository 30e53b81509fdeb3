"""Detect verbatim and paraphrased benchmark contamination in a corpus using latent semantic retrieval.

Texts are split into overlapping passages and weighted by TF-IDF, computed over the whole corpus. A
randomised SVD of the passages defines a latent space, where every document passage is compared with
every benchmark passage by cosine similarity. Candidates are verified against the surrounding text
using the longest common subsequence and a check for the item's answer or a long n-gram match. Short
items use exact matching at every word position instead. The documents are scanned but never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm import latent
from paysieve.llm.documents import text_hash, anti_join_findings
from paysieve.llm.latent import PADDING_TERM, PASSAGE_WORDS, Passages
from paysieve.llm.tasks import decode_texts, map_columns, slice_batches
from paysieve.llm.words import Words, WordSplitter, mix_bits
from paysieve.session import materialize

LEAK_SCHEMA = """doc_id long, text_hash long, item_id long, start long, end long,
    cosine double, overlap double, answer_found boolean"""

# Number of most frequent corpus terms included in the vocabulary, in addition to the benchmark terms.
_CORPUS_TERMS = 4096
_PASSAGES_PER_TASK = 4096
_COMPARISON_BATCH_SIZE = 1024
_MIN_ANSWER_OVERLAP = 0.8
_MIN_ANSWER_WORDS = 6


@dataclass(frozen=True)
class LeakSettings:
    """Search parameters and thresholds for leak detection. See :func:`overlap` for the overlap metric."""

    # The number of latent dimensions.
    rank: int = 128
    # Larger benchmarks are split into blocks to bound the amount of data collected and broadcast.
    block_bytes: int = 256 << 10
    # Number of blocks sharing one corpus sketch and search. Each task holds all of their latent spaces in memory.
    blocks_per_pass: int = 8
    # Minimum cosine similarity for a candidate, as a fraction of what a verbatim copy would score.
    min_cosine: float = 0.2
    # Minimum overlap between the text and an item, or one of its full passages, to report a leak.
    min_overlap: float = 0.5
    # Lower overlap threshold used when the item's answer is found nearby.
    min_overlap_with_answer: float = 0.35
    # An exact match of this many consecutive words also counts as a leak.
    min_quoted_words: int = 13
    # Shorter items partially match by chance, so they require an exact match of the item or its question.
    min_item_words: int = 8
    # A short match must be this many times rarer (by summed IDF) than the rarest term, or span the whole text.
    min_rarity: float = 100


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return a ``LEAK_SCHEMA`` row per document and leaked item, with approximate offsets in code points.

    The benchmark has ``item_id``, ``text`` and an optional ``answer`` column. A missing answer defaults
    to the last quarter of the text. Null and empty texts never match, and the result is empty if either
    input is empty. Benchmark items are deduplicated, but duplicate documents each produce their own rows.
    Other columns are ignored.

    Items with fewer than ``min_item_words`` words, including the answer, require an exact match of the
    item or its question; paraphrases are not detected. A phrase common enough to occur by chance
    (see ``min_rarity``), which includes any single word, only matches if it is the entire document.
    """
    answer = (F.col("answer") if "answer" in benchmark.columns else F.lit(None)).cast(
        "string"
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), F.concat_ws(" ", "text", answer), answer
    )
    items = materialize(items.toDF("item_id", "text", "answer").distinct())
    texts = docs.select(F.col("doc_id").cast("long"), text_hash(), "text")
    idf = latent.compute_idf(texts.select("text").union(items.select("text")))
    num_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            / settings.block_bytes
        ),
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    blocks = [items.filter(block_id == i) for i in range(num_blocks)]
    step = settings.blocks_per_pass
    pass_results = (
        _search_blocks(texts, blocks[i : i + step], idf, settings)
        for i in range(0, num_blocks, step)
    )
    return reduce(DataFrame.union, pass_results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    return anti_join_findings(docs, find_leaks(docs, benchmark, settings))


def lcs_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the longest common subsequence length, using the bit-vector method of Crochemore et al. (2001)."""
    position_masks = defaultdict(int)
    for position, word in enumerate(left.tolist()):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word in right.tolist():
        matches = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(left) - unmatched.bit_count()


def overlap(
    target: np.ndarray, region: np.ndarray, idf: np.ndarray
) -> tuple[float, int, int]:
    """Return the overlap score and the indices of the first and last matching words in ``region``.

    Selects the window, about 1.5 times the target length, with the highest IDF weight of target words.
    The score is the minimum of two ratios: the fraction of target words in the longest common subsequence,
    and the fraction of target IDF weight in the window. Common words alone therefore cannot score highly.
    """
    width = min(len(region), len(target) * 3 // 2 + 2)
    is_shared = _among(region, target)
    prefix_sums = np.concatenate(
        [
            [0],
            np.cumsum(
                is_shared * idf[latent.hashes_to_terms(region)], dtype=np.float64
            ),
        ]
    )
    start = int(np.argmax(prefix_sums[width:] - prefix_sums[:-width]))
    window = region[start : start + width]
    weights = idf[latent.hashes_to_terms(target)]
    ratios = (
        lcs_length(target, window) / len(target),
        weights[_among(target, window)].sum() / weights.sum(),
    )
    match_indices = start + np.flatnonzero(is_shared[start : start + width])
    return (
        float(min(ratios)),
        match_indices.min(initial=start + width - 1),
        match_indices.max(initial=start),
    )


def find_ngram_matches(
    target: np.ndarray, region: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the sorted start indices in ``region`` of the n-grams that also occur in ``target``."""
    matches = target[:, None] == region
    for _ in range(ngram_size - 1):
        matches = matches[:-1, :-1] & matches[1:, 1:]
    return np.flatnonzero(matches.any(axis=0))


def _among(words: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, avoiding the setup overhead that dominates for a few dozen words."""
    lookup = np.sort(lookup)
    return lookup.take(lookup.searchsorted(words), mode="clip") == words


def _iter_ngram_hashes(hashes: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all word n-grams for each n from 1 to ``max_length``."""
    keys = np.zeros(len(hashes) + 1, np.int64)
    for offset in range(max_length):
        keys = mix_bits(keys[:-1] + hashes[offset:])
        yield keys


class _ShortItemMatcher:
    """Exact matcher for items with fewer than ``min_item_words`` words, and for their questions."""

    def __init__(
        self,
        words: Words,
        answer_lengths: np.ndarray,
        idf: np.ndarray,
        settings: LeakSettings,
    ) -> None:
        lengths = np.diff(words.bounds)
        min_idf = idf.max() + math.log(settings.min_rarity)
        self._items = defaultdict(list)
        self._longest = 0
        rare_keys = []
        for item_idx in np.flatnonzero(lengths < settings.min_item_words):
            for length in {
                lengths[item_idx],
                lengths[item_idx] - answer_lengths[item_idx],
            } - {0}:
                phrase = words.hashes[words.bounds[item_idx] :][:length]
                *_, (key,) = _iter_ngram_hashes(phrase, length)
                self._items[key].append(item_idx)
                self._longest = max(self._longest, length)
                if idf[np.unique(latent.hashes_to_terms(phrase))].sum() >= min_idf:
                    rare_keys.append(key)
        self._rare = np.array(rare_keys, np.int64)
        # Prefilter that rejects nearly all n-grams with a single lookup each.
        self._may_be_rare = np.zeros(latent.NUM_TERMS, bool)
        self._may_be_rare[latent.hashes_to_terms(self._rare)] = True

    def copies(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text, item, first word and last word indices of the longest match per text and item."""
        matches, lengths = {}, np.diff(words.bounds)
        for length, keys in enumerate(
            _iter_ngram_hashes(words.hashes, self._longest), 1
        ):
            starts = np.flatnonzero(
                self._may_be_rare.take(latent.hashes_to_terms(keys))
            )
            starts = np.union1d(
                starts[np.isin(keys[starts], self._rare)],
                words.bounds[:-1][lengths == length],
            )
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + length <= words.bounds[text_indices + 1]
            for text_idx, start in zip(text_indices[in_bounds], starts[in_bounds]):
                matches |= {
                    (text_idx, i): (start, start + length - 1)
                    for i in self._items.get(keys[start], ())
                }
        return (pair + span for pair, span in matches.items())


class _BenchmarkIndex:
    """Per-task search index over one benchmark block and its latent space."""

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        vocabulary: np.ndarray,
        basis: np.ndarray,
        settings: LeakSettings,
    ) -> None:
        splitter = WordSplitter()
        self.item_ids = items["item_id"].combine_chunks()
        self._settings, self._idf = settings, idf
        self._words = splitter.split(decode_texts(items["text"]))
        self._answer_lengths = np.diff(
            splitter.split(decode_texts(items["answer"])).bounds
        )
        self._short_items = _ShortItemMatcher(
            self._words, self._answer_lengths, idf, settings
        )
        self._passages = Passages.of(self._words)
        self._row_of = latent.build_vocabulary_index(vocabulary)
        self._table = basis * idf[vocabulary, None]
        self._norms = latent.compute_tfidf_norms(self._passages.terms, idf)
        # A short item fills only part of a document passage, which lowers the cosine even for an exact copy.
        self._bars = settings.min_cosine * np.sqrt(
            (self._passages.terms != PADDING_TERM).mean(axis=1, dtype=np.float32)
        )
        vectors = self._embed(self._passages.terms, self._norms)
        squared_norms = np.maximum((vectors**2).sum(axis=1), 1e-12)
        self._probes = np.ascontiguousarray(vectors.T / (squared_norms * self._bars))

    def leaks(self, words: Words, passages: Passages) -> Iterator[tuple]:
        """Yield the text index, item index and remaining ``LEAK_SCHEMA`` fields for each leak."""
        confirmed = set()
        for i in range(0, len(passages.terms), _COMPARISON_BATCH_SIZE):
            candidates = self._candidates(
                passages.terms[i : i + _COMPARISON_BATCH_SIZE]
            )
            for cosine, query_idx, bench_idx in sorted(candidates, reverse=True):
                pair = passages.texts[i + query_idx], self._passages.texts[bench_idx]
                if pair not in confirmed and (
                    leak := self._check(
                        words, pair[0], passages.firsts[i + query_idx], bench_idx
                    )
                ):
                    confirmed.add(pair)
                    start, end, score, answer_found = leak
                    yield *pair, start, end, cosine, score, answer_found
        yield from self._short_leaks(words, passages)

    def _short_leaks(self, words: Words, passages: Passages) -> Iterator[tuple]:
        for text_idx, item_idx, first, last in self._short_items.copies(words):
            terms = passages.terms[
                np.searchsorted(passages.firsts, [first], "right") - 1
            ]
            bench_indices = np.searchsorted(self._passages.texts, [item_idx])
            (cosine,) = self._cosines(
                terms, latent.compute_tfidf_norms(terms, self._idf), bench_indices
            ).tolist()
            target = self._words.hashes[
                self._words.bounds[item_idx] : self._words.bounds[item_idx + 1]
            ]
            region = words.hashes[
                first : min(words.bounds[text_idx + 1], last + PASSAGE_WORDS)
            ]
            score = overlap(target, region, self._idf)[0]
            answer_found = self._has_answer(item_idx, target, region)
            yield text_idx, item_idx, words.starts[first], words.ends[
                last
            ], cosine, score, answer_found

    def _embed(self, terms: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Project unit TF-IDF vectors into the latent space, where dot products approximate cosine similarity."""
        return (
            latent.project_passages(self._row_of.take(terms), self._table)
            / norms[:, None]
        )

    def _candidates(self, terms: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Yield the passage pairs from the latent search whose exact cosine similarity meets the threshold."""
        norms = latent.compute_tfidf_norms(terms, self._idf)
        hits = np.flatnonzero(self._embed(terms, norms) @ self._probes >= 1)
        for i in range(0, len(hits), _COMPARISON_BATCH_SIZE):
            query_indices, bench_indices = np.divmod(
                hits[i : i + _COMPARISON_BATCH_SIZE], len(self._norms)
            )
            cosines = self._cosines(
                terms[query_indices], norms[query_indices], bench_indices
            )
            mask = cosines >= self._bars[bench_indices]
            yield from zip(
                cosines[mask].tolist(),
                query_indices[mask].tolist(),
                bench_indices[mask].tolist(),
            )

    def _cosines(
        self, terms: np.ndarray, norms: np.ndarray, bench_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the exact cosine similarity between each passage and its paired benchmark passage."""
        matches = (
            terms[:, None, :] == self._passages.terms[bench_indices, :, None]
        ).sum(axis=1, dtype=np.uint8)
        return (matches * self._idf.take(terms) ** 2).sum(axis=1) / (
            norms * self._norms[bench_indices]
        )

    def _has_answer(
        self, item_idx: int, target: np.ndarray, region: np.ndarray
    ) -> bool:
        answer = target[
            -(
                self._answer_lengths[item_idx]
                or max(_MIN_ANSWER_WORDS, len(target) // 4)
            ) :
        ]
        return overlap(answer, region, self._idf)[0] >= _MIN_ANSWER_OVERLAP

    def _check(
        self, words: Words, text_idx: int, word_idx: int, bench_idx: int
    ) -> tuple[int, int, float, bool] | None:
        """Verify a candidate near ``word_idx``, returning ``(start, end, overlap, answer_found)`` or None."""
        settings = self._settings
        item_idx = self._passages.texts[bench_idx]
        anchor = self._passages.firsts[bench_idx]
        item_start, item_end = self._words.bounds[item_idx : item_idx + 2]
        target = self._words.hashes[item_start:item_end]
        if len(target) < settings.min_item_words:
            return None
        margin = PASSAGE_WORDS + len(target) // 2
        region_start = max(
            words.bounds[text_idx], word_idx - (anchor - item_start) - margin
        )
        region = words.hashes[
            region_start : min(
                words.bounds[text_idx + 1], word_idx + (item_end - anchor) + margin
            )
        ]
        answer_found = self._has_answer(item_idx, target, region)
        score, first, last = overlap(target, region, self._idf)
        if score < (
            settings.min_overlap_with_answer if answer_found else settings.min_overlap
        ):
            excerpt = target[anchor - item_start :][:PASSAGE_WORDS]
            excerpt_score, first, last = overlap(excerpt, region, self._idf)
            if excerpt_score < settings.min_overlap:
                ngram_starts = find_ngram_matches(
                    excerpt, region, settings.min_quoted_words
                )
                if not len(ngram_starts):
                    return None
                first = ngram_starts[0]
                last = ngram_starts[-1] + settings.min_quoted_words - 1
        return (
            words.starts[region_start + first],
            words.ends[region_start + last],
            score,
            answer_found,
        )


def _build_vocabulary(passages: DataFrame, idf: np.ndarray) -> np.ndarray:
    benchmark_terms = (
        passages.select(F.explode("terms")).distinct().toArrow()[0].to_numpy()
    )
    return np.unique(
        np.concatenate(
            [
                benchmark_terms,
                np.argsort(idf, kind="stable")[:_CORPUS_TERMS],
                [PADDING_TERM],
            ]
        )
    )


def _fit_latent_spaces(
    texts: DataFrame, blocks: Sequence[DataFrame], idf: np.ndarray, rank: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's vocabulary and singular vectors, downweighting the corpus to match the block's weight."""
    passage_dfs = [materialize(latent.build_passage_table(items)) for items in blocks]
    vocabularies = [_build_vocabulary(df, idf) for df in passage_dfs]
    sketch = latent.compute_sketch(texts, reduce(np.union1d, vocabularies), idf, rank)
    for df, vocabulary in zip(passage_dfs, vocabularies):
        num_passages = df.count()
        weight = math.sqrt(num_passages / max(num_passages, sketch.passages, 1))
        weighted = materialize(
            df.withColumn("weight", F.lit(1.0)).repartition(
                num_passages // _PASSAGES_PER_TASK + 2
            )
        )
        yield vocabulary, latent.randomised_svd(
            weighted, vocabulary, idf, rank, weight * sketch.rows_for(vocabulary)
        )


def _search_blocks(
    texts: DataFrame,
    blocks: Sequence[DataFrame],
    idf: np.ndarray,
    settings: LeakSettings,
) -> DataFrame:
    """Find leaks for the given benchmark blocks, scanning the texts once to fit and once to search."""
    spaces = _fit_latent_spaces(texts, blocks, idf, settings.rank)
    models = [(items.toArrow(), idf, *space) for items, space in zip(blocks, spaces)]
    broadcast_models = texts.sparkSession.sparkContext.broadcast(models)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        splitter, indexes = WordSplitter(), []
        for batch in slice_batches(batches):
            indexes = indexes or [
                _BenchmarkIndex(*model, settings) for model in broadcast_models.value
            ]
            words = splitter.split(decode_texts(batch["text"]))
            passages = Passages.of(words)
            for index in indexes:
                if leaks := list(index.leaks(words, passages)):
                    row_indices, item_indices, *detail_columns = map(list, zip(*leaks))
                    doc_keys = batch["doc_id"].take(row_indices), batch[
                        "text_hash"
                    ].take(row_indices)
                    yield *doc_keys, index.item_ids.take(item_indices), *detail_columns

    return map_columns(texts, search_partition, LEAK_SCHEMA)
