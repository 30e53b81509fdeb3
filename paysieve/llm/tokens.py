"""Batch encoding of texts into token ids with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_CHARS = 1 << 24

# Lookup tables that classify UTF-8 bytes. Non-ASCII whitespace starts with C2 or E1 to E3.
_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_STARTS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])

# Byte-level vocabularies map bytes that are not visible Latin-1 characters to code points starting at 256.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _INVISIBLE_BYTES.index(b) if b in _INVISIBLE_BYTES else b)
    for b in range(256)
)
# The pre-tokenizer would not split these words further, so they can go straight to the BPE merges.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class CachingEncoder:
    """Encoder that returns the same ids as the tokenizer, but caches them for each distinct word.

    This requires a standard byte-level tokenizer, whose tokens never span words. Other tokenizers
    receive whole texts. Special token strings within a text are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if isinstance(tokenizer.model, BPE):
            # Disable the built-in word cache: it outlives the model, so a worker would leak one cache per task.
            tokenizer.model._resize_cache(0)
        pre_tokenizer = tokenizer.pre_tokenizer
        self._merge = tokenizer.model.tokenize
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._known: dict[str, bytes] = {}
        self._known_chars = 0

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Return each text's token ids as the raw bytes of an ``ID_TYPE`` array."""
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        split_offsets = self._cuts(np.frombuffer(data, np.uint8), text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = pa.array(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(split_offsets, text_offsets), ids.take(words.indices)
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return offsets that no token spans: text boundaries, ends of ASCII words, and the last space before a word."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and len(data):
            is_letter = _IS_LETTER.take(data)
            is_boundary[:-2] = (data[:-1] == 0x20) & _STARTS_VISIBLE.take(data[1:])
            # Ignore the lookahead at a text's last byte, since the next byte belongs to another text.
            is_boundary[text_offsets - 1] = False
            is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        if (
            len(self._known) > _MAX_CACHED_WORDS
            or self._known_chars > _MAX_CACHED_CHARS
        ):
            self._known, self._known_chars = {}, 0
        cache = self._known
        cache_misses = [word for word in words if word not in cache]
        self._known_chars += sum(map(len, cache_misses))
        cache.update(zip(cache_misses, map(self._ask, cache_misses)))
        return [cache[word] for word in words]

    def _ask(self, word: str) -> bytes:
        if self._by_word and _PLAIN_WORD_PATTERN.fullmatch(word):
            ids = [
                token.id
                for token in self._merge(
                    word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
            ]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)
