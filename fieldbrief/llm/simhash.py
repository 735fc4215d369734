"""64-bit SimHash of sliding word windows, and a multi-index search by Hamming distance."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from fieldbrief.llm.arrays import lengths_to_offsets, concat_ranges, iter_row_slices

MAX_WORD_WEIGHT = 3
MAX_WINDOW_WORDS = 4096

_WORDS_PER_CHUNK = 2048
_COMPARISON_BATCH_SIZE = 1 << 18
_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_VALUES_PER_BLOCK = 1 << _BLOCK_BITS
_NUM_GROUPS = 8
_BYTE_LOW_BITS_MASK = np.uint64(0x0101_0101_0101_0101)


def compute_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Sequence[int]
) -> list[np.ndarray]:
    """Compute the SimHash fingerprint of every sliding word window, for each window size.

    Each word adds its weight to a bit's sum if that bit is set in its hash, and subtracts it
    otherwise. Prefix sums give the total for any window with a single subtraction.
    """
    fingerprints = [
        np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in window_sizes
    ]
    for start in range(0, len(hashes), _WORDS_PER_CHUNK):
        span = slice(start, start + _WORDS_PER_CHUNK + max(window_sizes, default=0))
        for output, chunk in zip(
            fingerprints, _iter_majority_bits(hashes[span], weights[span], window_sizes)
        ):
            output[start : start + len(chunk)] = chunk
    return fingerprints


def _iter_majority_bits(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    bits = np.unpackbits(hashes.view(np.uint8)).astype(np.uint16)
    # Signed weights are biased to be non-negative and summed four 16-bit lanes at a time. Carries
    # between lanes cancel in the subtraction, since no window's sum overflows its lane.
    lane_ones = np.uint64(0x0001_0001_0001_0001)
    weights = weights.astype(np.uint64)[:, None]
    prefix_sums = np.zeros((len(hashes) + 1, 16), np.uint64)
    np.multiply(bits.view(np.uint64).reshape(-1, 16), 2 * weights, out=prefix_sums[1:])
    prefix_sums[1:] += (MAX_WORD_WEIGHT - weights) * lane_ones
    np.cumsum(prefix_sums, axis=0, out=prefix_sums)
    for size in window_sizes:
        window_sums = (prefix_sums[size:] - prefix_sums[:-size]).view(np.uint16).ravel()
        yield np.packbits(window_sums > MAX_WORD_WEIGHT * size).view(np.uint64)


class HammingIndex:
    """Finds all stored fingerprints within ``radius`` bits of a query (Norouzi et al., 2012).

    Two such fingerprints differ by at most ``radius // 4`` bits in one of their four 16-bit blocks.
    Each fingerprint is therefore indexed by its four block values, and a query is compared with the
    entries in every bucket within that distance of its own blocks. Many queries are pruned before
    the lookup, because the distances from their blocks to the nearest stored blocks already sum to
    more than the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        patterns = np.arange(_VALUES_PER_BLOCK, dtype=np.int32)
        self._flips = patterns[np.bitwise_count(patterns) <= radius // _NUM_BLOCKS]
        keys = _block_keys(fingerprints).ravel()
        self._entries = (np.argsort(keys, kind="stable") // _NUM_BLOCKS).astype(
            np.int32
        )
        sizes = np.bincount(keys, minlength=_NUM_BLOCKS * _VALUES_PER_BLOCK)
        self._bounds = lengths_to_offsets(sizes).astype(np.int32)
        self._is_filled = sizes > 0

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, entry index and distance of each match. Matches may repeat."""
        candidates = self._hopeful(queries)
        keys_per_query = _NUM_BLOCKS * len(self._flips)
        matches = [(np.zeros(0, np.int64),) * 3]
        for rows in iter_row_slices(
            np.arange(len(candidates) + 1) * keys_per_query, _COMPARISON_BATCH_SIZE
        ):
            keys = (
                _block_keys(queries[candidates[rows]])[:, :, None] ^ self._flips
            ).ravel()
            hits = np.flatnonzero(self._is_filled[keys])
            hit_queries = candidates[rows][hits // keys_per_query]
            starts = self._bounds[keys[hits]]
            sizes = self._bounds[keys[hits] + 1] - starts
            for batch in iter_row_slices(
                lengths_to_offsets(sizes), _COMPARISON_BATCH_SIZE
            ):
                query_idx = hit_queries[batch].repeat(sizes[batch])
                entry_idx = self._entries[concat_ranges(starts[batch], sizes[batch])]
                distances = np.bitwise_count(
                    queries[query_idx] ^ self._fingerprints[entry_idx]
                )
                in_radius = np.flatnonzero(distances <= self._radius)
                matches.append(
                    (query_idx[in_radius], entry_idx[in_radius], distances[in_radius])
                )
        return tuple(map(np.concatenate, zip(*matches)))

    def _hopeful(self, queries: np.ndarray) -> np.ndarray:
        """Return indices of queries whose distance lower bound to some group is within radius."""
        blocks = queries.view(np.uint16).reshape(-1, _NUM_BLOCKS)
        # Each group of entries uses one byte, biased so that exceeding the radius sets its top bit.
        lower_bounds = np.full(
            len(queries), _BYTE_LOW_BITS_MASK * np.uint64(127 - self._radius)
        )
        for block, distances in enumerate(self._block_distances):
            lower_bounds += distances.take(blocks[:, block])
        return np.flatnonzero(~lower_bounds & _BYTE_LOW_BITS_MASK * np.uint64(128) != 0)

    @cached_property
    def _block_distances(self) -> np.ndarray:
        """Distance from each block value to the nearest one in each group, one byte per group."""
        table = np.full(
            (_NUM_BLOCKS * _VALUES_PER_BLOCK, _NUM_GROUPS), _BLOCK_BITS, np.uint8
        )
        groups = (
            np.arange(len(self._fingerprints)) * _NUM_GROUPS // len(self._fingerprints)
        )
        table[_block_keys(self._fingerprints), groups[:, None]] = 0
        for bit in range(_BLOCK_BITS):
            halves = table.reshape(-1, 2, _NUM_GROUPS << bit)
            np.minimum(halves, halves[:, ::-1] + 1, out=halves)
        return table.view(np.uint64).reshape(_NUM_BLOCKS, _VALUES_PER_BLOCK)


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    blocks = fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS)
    return blocks + np.arange(_NUM_BLOCKS, dtype=np.int32) * _VALUES_PER_BLOCK
