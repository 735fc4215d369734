"""One-bit quantization with a random rotation, for estimating inner products (Gao and Long, 2024).

A vector's residual from the centroid is randomly rotated, and only its sign bits are stored, with
two scalars: a ``scale`` that makes the estimate unbiased, and its standard ``error``. Queries are
quantized to a few bits per dimension, so an estimate needs only bitwise ANDs and popcounts.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_QUERY_BITS = 4

# The variance that quantization adds to a rotated query, as a fraction of the query's variance.
_ROUNDING_VARIANCE = 0.015


@dataclass(frozen=True)
class BitQuantizer:
    """Quantizes vectors to one bit per dimension, using at least ``min_bits`` bits per code."""

    dimensions: int
    min_bits: int
    seed: int

    @property
    def bits(self) -> int:
        """The code length in bits, rounded up to a multiple of 64."""
        return 64 * math.ceil(max(self.dimensions, self.min_bits) / 64)

    def encode(
        self, residuals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each residual's packed sign bits, scale and standard error."""
        unit_vectors, norms = normalize_vectors(residuals)
        rotated = unit_vectors @ self._rotation
        cosines = np.where(
            norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(self.bits), 1.0
        )
        variances = (1 - cosines**2 + _ROUNDING_VARIANCE) / (self.bits - 1)
        scales = norms / cosines
        return np.packbits(rotated > 0, axis=1), scales, scales * np.sqrt(variances)

    def estimate(
        self, unit_queries: np.ndarray, words: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner product of each unit query (row) with each residual (column).

        ``words`` has one row per 64-bit word of the codes, as returned by :func:`codes_to_words`.
        """
        rotated = unit_queries @ self._rotation
        minimum = rotated.min(axis=1, keepdims=True)
        step = (rotated.max(axis=1, keepdims=True) - minimum) / ((1 << _QUERY_BITS) - 1)
        levels = np.rint((rotated - minimum) / step).astype(np.uint8)

        count_dtype = np.min_scalar_type(self.bits << _QUERY_BITS)
        weighted_popcounts = np.zeros((len(levels), words.shape[1]), count_dtype)
        for bit in reversed(range(_QUERY_BITS)):
            weighted_popcounts *= 2
            for query_word, code_word in zip(
                codes_to_words(np.packbits(levels >> bit & 1, axis=1)), words
            ):
                weighted_popcounts += np.bitwise_count(query_word[:, None] & code_word)
        positive_sum = step * weighted_popcounts + minimum * np.bitwise_count(
            words
        ).sum(axis=0)
        total_sum = step * levels.sum(axis=1, keepdims=True) + minimum * self.bits
        return (2 * positive_sum - total_sum) * (scales / math.sqrt(self.bits))

    @cached_property
    def _rotation(self) -> np.ndarray:
        gaussian = np.random.default_rng(self.seed).normal(
            size=(self.bits, self.dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        return (q * np.sign(np.diag(r))).T


def codes_to_words(codes: np.ndarray) -> np.ndarray:
    """Transpose packed codes from one row per code to one row per 64-bit word."""
    return np.ascontiguousarray(codes.view(np.uint64).T)


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their norms. Zero vectors are left unchanged."""
    norms = np.hypot.reduce(vectors, axis=1, initial=0.0)
    return vectors / np.where(norms > 0, norms, 1.0)[:, None], norms
