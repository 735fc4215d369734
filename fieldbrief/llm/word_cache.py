"""Cache token ids by word so that a task only encodes words it has not seen yet.

Most tokenizers never merge across a space that follows a non-whitespace character. For those, a
text's ids are the concatenated ids of the *words* between such boundaries, and most words repeat.
"""

from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldbrief.llm.arrays import to_list_array, lengths_to_offsets
from fieldbrief.llm.blocks import get_bytes_and_offsets
from fieldbrief.llm.byte_code import ByteVocabulary
from fieldbrief.llm.words import SPACE_BYTE

MAX_CACHED_BYTES = 1 << 23

_WORDS_PER_CALL = 64

# The second-to-last byte of every multibyte UTF-8 whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class Tokenizer(Protocol):
    """A tokenizer whose ids decode to the input text with a leading space.

    ``restarts_at_words`` is true if encoding word by word always matches encoding the whole text.
    """

    spellings: ByteVocabulary
    restarts_at_words: bool

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""


class WordCache:
    """Caches each tokenizer's ids for the first ``max_bytes`` of distinct words."""

    def __init__(
        self, tokenizers: Sequence[Tokenizer], max_bytes: int = MAX_CACHED_BYTES
    ):
        self._tokenizers = tokenizers
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = [pa.array([], pa.list_(pa.int32())) for _ in tokenizers]

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Encode the texts, returning one array of token ids per tokenizer."""
        if not all(tokenizer.restarts_at_words for tokenizer in self._tokenizers):
            return [tokenizer.encode(texts) for tokenizer in self._tokenizers]
        words, text_offsets = _split_into_words(texts)
        dictionary_indices = pc.index_in(self._words, words.dictionary)
        cache_indices = np.full(len(words.dictionary), -1, np.int32)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        new_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        updated_ids = [
            (
                pa.concat_arrays([ids, _encode_words(tokenizer, new_words)])
                if len(new_words)
                else ids
            )
            for tokenizer, ids in zip(self._tokenizers, self._ids)
        ]
        if self._words.nbytes + new_words.nbytes <= self._max_bytes:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                updated_ids,
            )
        ids_by_word = (
            ids.take(cache_indices).take(words.indices) for ids in updated_ids
        )
        return [
            to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])
            for ids in ids_by_word
        ]


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, with leading spaces, and each text's offset into them."""
    data, text_offsets = get_bytes_and_offsets(
        pc.binary_replace_slice(texts, 0, 0, " ")
    )
    space_positions = np.flatnonzero(data == SPACE_BYTE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = _is_word_end(data, space_positions)
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _build_string_array(
        data, word_offsets
    ).dictionary_encode(), word_offsets.searchsorted(text_offsets)


def _is_word_end(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is definitely not whitespace."""
    last_byte = data.take(positions - 1, mode="clip")
    prev_byte = data.take(positions - 2, mode="clip")
    return (last_byte > SPACE_BYTE) & (
        (last_byte < 0x80) | ~np.isin(prev_byte, _MULTIBYTE_SPACE_BYTES)
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in concatenated batches, then split the ids per word by token byte length."""
    data, word_offsets = get_bytes_and_offsets(words)
    is_empty_text = np.diff(word_offsets, append=0) == 1
    is_batch_boundary = ~_is_word_end(data, word_offsets) | is_empty_text
    is_batch_boundary[::_WORDS_PER_CALL] = is_batch_boundary[-1] = True
    batches = _build_string_array(data, word_offsets[is_batch_boundary])
    ids = tokenizer.encode(pc.utf8_slice_codeunits(batches, 1))
    round_trips = pc.equal(tokenizer.spellings.join(ids), batches.cast(pa.binary()))
    is_splittable = np.repeat(round_trips, np.diff(np.flatnonzero(is_batch_boundary)))

    flat_ids = ids.filter(round_trips).flatten().to_numpy()
    token_offsets = lengths_to_offsets(tokenizer.spellings.lengths[flat_ids])
    split_ids = to_list_array(
        flat_ids,
        token_offsets.searchsorted(
            lengths_to_offsets(np.diff(word_offsets)[is_splittable])
        ),
    )
    if is_splittable.all():
        return split_ids
    fallback_ids = tokenizer.encode(
        pc.utf8_slice_codeunits(words.filter(~is_splittable), 1)
    )
    return pa.concat_arrays([split_ids, fallback_ids]).take(
        np.argsort(~is_splittable, kind="stable").argsort()
    )


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )
