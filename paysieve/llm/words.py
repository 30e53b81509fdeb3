"""Vectorized tokenization of texts into hashed, lowercase words."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Prefix length used for stemming, so that inflected forms of a word share a stem.
STEM_LETTERS = 5

_CHUNK_SIZE = 1 << 16
# Odd multipliers for the polynomial hash and for bit mixing.
_HASH_BASE = 0x2545F4914F6CDD1D
_MIX_MULTIPLIER = 0x5851F42D4C957F2D

_UNSEEN, _SEPARATOR = 0, 1
# Unicode character name prefixes of scripts that are written without spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")


@dataclass(frozen=True)
class Words:
    """Flattened word arrays for a batch of texts. Text ``i`` spans the slice ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    stems: np.ndarray
    # Start and end offsets of each word within its source text, in code points.
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class WordSplitter:
    """Word tokenizer. A word is a run of letters, marks and digits, or one character of an unspaced script."""

    def __init__(self) -> None:
        self._codes = np.zeros(sys.maxunicode + 1, np.int32)
        self._powers = np.cumprod(np.full(_CHUNK_SIZE + 1, _HASH_BASE, np.int64))

    def split(self, texts: Iterable[str]) -> Words:
        """Tokenize a batch of texts into words."""
        texts = list(texts)
        joined = " ".join(texts) + " "
        chunk_results, offset = [], 0
        while offset < len(joined):
            words = self._split_chunk(joined[offset : offset + _CHUNK_SIZE])
            step = _CHUNK_SIZE
            if words.size and words[0, -1] > 0 and words[1, -1] == _CHUNK_SIZE:
                # The last word may cross the chunk boundary, so start the next chunk at that word.
                words, step = words[:, :-1], int(words[0, -1])
            words[:2] += offset
            chunk_results.append(words)
            offset += step
        starts, ends, hashes, stems = np.concatenate(chunk_results, axis=1)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(starts, text_starts)
        text_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
        return Words(hashes, stems, starts - text_offsets, ends - text_offsets, bounds)

    def _split_chunk(self, chunk: str) -> np.ndarray:
        """Return a ``(4, num_words)`` array of start offsets, end offsets, word hashes and stem hashes."""
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.int32)
        codes = self._codes.take(code_points)
        if not codes.all():
            uncached = np.unique(code_points[codes == _UNSEEN])
            self._codes[uncached] = [
                _encode_character(chr(code_point)) for code_point in uncached
            ]
            codes = self._codes.take(code_points)
        in_word = codes != _SEPARATOR
        is_joinable = codes > _SEPARATOR
        is_boundary = np.concatenate(
            [[True], ~(is_joinable[:-1] & is_joinable[1:]), [True]]
        )
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        prefix_sums = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(codes * self._powers[: len(codes)], out=prefix_sums[1:])
        # Scale by the complementary power of the base so that the hash is independent of the word's offset.
        start_sums = prefix_sums.take(starts)
        scale = self._powers.take(_CHUNK_SIZE - starts)
        end_sums = prefix_sums.take(ends)
        stem_end_sums = prefix_sums.take(np.minimum(ends, starts + STEM_LETTERS))
        return np.stack(
            [
                starts,
                ends,
                mix_bits((end_sums - start_sums) * scale),
                mix_bits(~((stem_end_sums - start_sums) * scale)),
            ]
        )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers so that any subset of bits can be used as a smaller hash."""
    values = (values ^ (values.view(np.uint64) >> 32).view(np.int64)) * _MIX_MULTIPLIER
    return values ^ (values.view(np.uint64) >> 32).view(np.int64)


def _encode_character(character: str) -> int:
    """Return the lowercase code point, negated for unspaced scripts, or ``_SEPARATOR`` for non-word characters."""
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR
    lowercase_code = ord(character.lower()[0])
    return (
        -lowercase_code
        if unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        else lowercase_code
    )
