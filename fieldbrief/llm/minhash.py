"""One-permutation MinHash with optimal densification (Shrivastava, 2017) and LSH banding."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fieldbrief.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    sorted_unique,
    mix64,
    concat_ranges,
)
from fieldbrief.llm.words import split_on_whitespace


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` bands of ``rows`` MinHash values each.

    Two sets are a candidate pair if all values match in at least one band.
    """

    rows: int
    bands: int

    @classmethod
    def with_rows(cls, rows: int, similarity: float, miss_rate: float) -> "Banding":
        """Choose enough bands to miss at most ``miss_rate`` of pairs at this Jaccard similarity."""
        if similarity >= 1:
            return cls(rows, 1)
        return cls(
            rows, math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows)))
        )

    @classmethod
    def sharpest(
        cls, similarity: float, miss_rate: float, max_hashes: int
    ) -> "Banding":
        """Maximize rows per band while meeting ``miss_rate`` with at most ``max_hashes`` hashes.

        Falls back to single-row bands if nothing else fits.
        """
        best = cls.with_rows(1, similarity, miss_rate)
        while (
            candidate := cls.with_rows(best.rows + 1, similarity, miss_rate)
        ).minima <= max_hashes:
            best = candidate
        return best

    @property
    def minima(self) -> int:
        """The number of MinHash values in a signature."""
        return self.rows * self.bands

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity collides in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def hash_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles."""
    words = split_on_whitespace(texts)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )

    # Zero-pad each text so that one with fewer than shingle_size words still yields a shingle.
    text_starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    padded_hashes = np.zeros(words.bounds[-1] + shingle_size * len(texts), np.uint64)
    padded_hashes[concat_ranges(text_starts, word_counts)] = words.hashes()
    rolling_hashes = padded_hashes.copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes[:-shift] += padded_hashes[shift:]
    hashes = mix64(rolling_hashes[concat_ranges(text_starts, shingle_counts)])
    return [
        sorted_unique(hashes[start:end])
        for start, end in pairwise(lengths_to_offsets(shingle_counts))
    ]


def compute_signatures(shingle_sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute each set's signature as the minimum hash in each of ``num_bins`` equal-width bins.

    Sets must be sorted and non-empty. An empty bin is densified by copying the first non-empty bin
    in its own random probe order, which is the same for all sets.
    """
    bin_edges = np.arange(num_bins, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // num_bins
    )
    probe_order = _densification_probe_order(num_bins)
    signatures = np.empty((len(shingle_sets), num_bins), np.uint64)
    for row, hashes in enumerate(shingle_sets):
        bin_starts = hashes.searchsorted(bin_edges)
        is_nonempty = bin_starts < np.append(bin_starts[1:], len(hashes))
        signatures[row] = hashes[
            bin_starts[probe_order[is_nonempty].min(axis=0) % num_bins]
        ]
    return signatures


def compute_band_keys(shingle_sets: list[np.ndarray], banding: Banding) -> np.ndarray:
    """Compute a signed 64-bit LSH bucket key for each set and band."""
    signatures = compute_signatures(shingle_sets, banding.minima)
    salted = mix64(
        signatures + np.arange(banding.minima, dtype=np.uint64) * HASH_MULTIPLIER
    )
    return (
        salted.reshape(len(shingle_sets), banding.bands, banding.rows)
        .sum(axis=2)
        .view(np.int64)
    )


def _densification_probe_order(num_bins: int) -> np.ndarray:
    """Return ``rank * num_bins + source_bin`` for each source bin (row) and target bin (column).

    Lower ranks are probed first, and each bin probes itself before any other.
    """
    hashes = mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)).reshape(
        num_bins, num_bins
    )
    ranks = 1 + (hashes % np.uint64(2**31 // num_bins - 1)).astype(np.int32)
    np.fill_diagonal(ranks, 0)
    return ranks * num_bins + np.arange(num_bins, dtype=np.int32)[:, None]
