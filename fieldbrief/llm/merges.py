"""Apply byte-pair encoding (BPE) merges to batches of words and compute the required lookahead."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from fieldbrief.llm.arrays import offsets_to_row_indices

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_UNICODE = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)

_NO_MERGE = np.iinfo(np.uint32).max
_MERGED_AWAY = -1


class MergeList:
    """Ranked BPE merges over a byte-level vocabulary whose end-of-word symbols end in ``suffix``.

    ``lookahead`` is a number of bytes sufficient to make any token stable: once that many bytes of
    the same word follow a token, further input cannot change it.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str,
    ):
        self.lookahead = compute_lookahead_bytes(merges)
        self._inner_ids = np.array([vocabulary[symbol] for symbol in BYTE_TO_UNICODE])
        self._final_ids = np.array(
            [vocabulary[symbol + suffix] for symbol in BYTE_TO_UNICODE]
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )

    def encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in ``data`` delimited by ``offsets`` into token ids and start positions.

        Each pass applies every unfinished word's highest-priority merge to all non-overlapping
        occurrences, from left to right.
        """
        tokens = self._inner_ids[data]
        tokens[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        positions = np.arange(len(data))
        word_ids = offsets_to_row_indices(offsets)
        ranks = np.full(len(data), _NO_MERGE, np.uint32)
        changed = positions
        while len(positions):
            ranks[changed] = _NO_MERGE
            changed = changed[changed < len(positions) - 1]
            changed = changed[word_ids[changed] == word_ids[changed + 1]]
            pair_keys = (
                tokens[positions[changed]] << 32 | tokens[positions[changed + 1]]
            )
            ranks[changed] = self._pairs.get_indexer(pair_keys)

            word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            min_ranks = np.minimum.reduceat(ranks, word_starts).repeat(
                np.diff(word_starts, append=len(word_ids))
            )
            is_active = min_ranks != _NO_MERGE
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            tokens[positions[pair_starts]] = self._merged_ids[ranks[pair_starts]]
            tokens[positions[pair_starts + 1]] = _MERGED_AWAY

            is_stale = np.zeros(len(positions), bool)
            is_stale[pair_starts] = is_stale[pair_starts - 1] = True
            is_active[pair_starts + 1] = False
            remaining = np.flatnonzero(is_active)
            positions = positions[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            changed = np.flatnonzero(is_stale[remaining])
        starts = np.flatnonzero(tokens != _MERGED_AWAY)
        return tokens[starts].astype(np.int32), starts

    def encode_stable(self, prefix: bytes) -> tuple[np.ndarray, bytes]:
        """Encode a word prefix and return its stable token ids and the remaining bytes."""
        data = np.frombuffer(prefix, np.uint8)
        ids, starts = self.encode_words(data, np.array([0, len(data)]))
        num_stable = max(
            starts.searchsorted(len(data) - self.lookahead, "right") - 1, 0
        )
        return ids[:num_stable], prefix[starts[num_stable] :]


def compute_lookahead_bytes(merges: Sequence[Sequence[str]]) -> int:
    """Return the number of trailing bytes whose tokens can change when more input is appended.

    The last byte is unstable because it may or may not end its word. Instability propagates one
    token to the left whenever a merge could join that token to an unstable one, and merges apply in
    rank order. The lookahead is the longest such chain (cf. Berglund and van der Merwe, 2023).
    """
    chain_bytes: dict[str, int] = {}
    used_symbols: set[str] = set()
    for left, right in merges:
        if left + right in used_symbols:
            raise ValueError(
                f"The merge list uses {left + right!r} before a merge that makes it."
            )
        used_symbols.update((left, right))
        chain_bytes[left] = max(
            chain_bytes.get(left, 0), chain_bytes.get(right, 0) + len(left)
        )
        chain_bytes[left + right] = max(
            chain_bytes.get(left + right, 0), chain_bytes[left]
        )
    return max(chain_bytes.values(), default=0) + 1


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as produced by a repeated symbol."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) & 1 == 0]
