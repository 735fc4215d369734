"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldbrief.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)
from fieldbrief.llm.blocks import get_bytes_and_offsets

SPACE_BYTE = ord(" ")

_ALL_BYTES = [bytes([byte]) for byte in range(256)]
_WHITESPACE_TRANSLATION_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _ALL_BYTES
)
_SYMBOL_TRANSLATION_TABLE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte for byte in _ALL_BYTES
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_MIN_THREE_BYTE_LEAD = 0xE0


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds each text's word offset."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        offsets = lengths_to_offsets(self.ends - self.starts).astype(np.int32)
        word_bytes = self.data[self.data != SPACE_BYTE]
        return pa.StringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over eight-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) // 8
        offsets = 8 * concat_ranges(np.zeros_like(lengths), chunk_counts)
        remaining = (np.repeat(lengths, chunk_counts) - offsets).astype(np.uint64)
        chunks = self._eight_bytes_at(np.repeat(self.starts, chunk_counts) + offsets)
        chunks <<= 64 - 8 * np.minimum(remaining, 8)
        return np.add.reduceat(
            mix64(chunks + remaining * HASH_MULTIPLIER),
            lengths_to_offsets(chunk_counts)[:-1],
        )

    def stem_hashes(self, prefix_len: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words with at least ``prefix_len`` (<= 8) bytes."""
        indices = np.flatnonzero(self.ends - self.starts >= prefix_len)
        return indices, mix64(
            self._eight_bytes_at(self.starts[indices]) << 64 - 8 * prefix_len
        )

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words with indices in ``[start, stop)``."""
        return self.data[self.starts[start] : self.ends[stop - 1]].tobytes().split()

    def _eight_bytes_at(self, positions: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))[positions]


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing only ASCII letters."""
    return _find_word_spans(*_pad_and_translate(texts, _WHITESPACE_TRANSLATION_TABLE))


def split_alphanumeric_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words; see :func:`normalize_to_bytes`."""
    return _find_word_spans(*normalize_to_bytes(texts))


def normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, replace non-alphanumerics with spaces and pad both ends with a space.

    In scripts that are written without spaces, each character becomes a separate word.
    """
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    texts = pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL_PATTERN, " ")
    if get_bytes_and_offsets(texts)[0].max(initial=0) >= _MIN_THREE_BYTE_LEAD:
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    return _pad_and_translate(texts, _SYMBOL_TRANSLATION_TABLE)


def shingles(words: list[bytes], width: int) -> list[tuple[bytes, ...]]:
    """Return all ``width``-word shingles. Shorter input gives one shingle, and empty input none."""
    return list(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def _pad_and_translate(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    return np.frombuffer(data.tobytes().translate(table), np.uint8), offsets


def _find_word_spans(data: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    is_word_byte = data != SPACE_BYTE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))
