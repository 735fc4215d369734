"""Find corpus passages that are exact or near duplicates of benchmark items.

Sliding word windows of roughly an item's length are fingerprinted with SimHash and looked up in an
index of item fingerprints. Each candidate is then verified by the weighted Jaccard similarity
between the shingles of the item and those of the aligned passage of the same length. Case,
punctuation and whitespace are ignored. The corpus is only scanned, never shuffled.

A prefilter skips a window if too few of the surrounding shingles occur in the benchmark for
verification to succeed. It causes no false negatives and prunes most windows of clean text.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fieldbrief.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)
from fieldbrief.llm.blocks import (
    BroadcastModel,
    map_texts,
    to_valid_utf8,
    iter_text_blocks,
)
from fieldbrief.llm.frames import pack_rows, unpack_columns
from fieldbrief.llm.simhash import (
    MAX_WINDOW_WORDS,
    MAX_WORD_WEIGHT,
    HammingIndex,
    compute_window_fingerprints,
)
from fieldbrief.llm.words import WordSpans, split_alphanumeric_words, shingles
from fieldbrief.sources.store import ScratchTable

MAX_INDEX_TEXT_BYTES = 1 << 25

_MATCHES_TYPE = (
    "array<struct<item_id long, similarity double, first_word long, n_words long>>"
)
_WINDOW_GROWTH_FACTOR = 1.25
_BYTES_PER_WEIGHT = 4
_FILTER_BITS_PER_BYTE = 4


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for detecting benchmark contamination.

    A window is a candidate if its 64-bit fingerprint is within Hamming distance ``radius`` of an
    item's. A candidate matches if the similarity of their length-weighted shingles, each of
    ``shingle_words`` words, is at least ``threshold``.
    """

    radius: int = 11
    shingle_words: int = 3
    threshold: float = 0.6

    def similarity(self, left: list[bytes], right: list[bytes]) -> float:
        """Return the Jaccard similarity of two word sequences, weighting shingles by length."""
        left_counts, right_counts = (
            Counter(shingles(words, self.shingle_words)) for words in (left, right)
        )
        intersection = _total_shingle_weight(left_counts & right_counts)
        return (
            intersection
            / (
                _total_shingle_weight(left_counts)
                + _total_shingle_weight(right_counts)
                - intersection
            )
            if intersection
            else 0.0
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    text_col: str = "text",
    max_index_bytes: int = MAX_INDEX_TEXT_BYTES,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns for the ``benchmark`` items ``(item_id, text)``.

    ``matches`` holds the best passage for each matched item, sorted by item id, with its
    ``similarity``, zero-based ``first_word`` and ``n_words``. Ties go to the earliest passage.
    Texts and items that are null, empty or have no words never match, and duplicate items count
    once. Each row is searched independently and in full, and empty input gives empty output.
    Existing columns with either output name are overwritten.

    A benchmark with more than ``max_index_bytes`` of text is broadcast in shards of about that
    size, which does not affect the result. The rows are then materialized between shards, keeping
    one copy at a time.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / max_index_bytes)

    df = pack_rows(docs, text_col).select(
        "row", F.array().cast(_MATCHES_TYPE).alias("matches")
    )
    checkpoint = None
    for shard in range(num_shards):
        if shard:
            previous_checkpoint = checkpoint
            checkpoint = ScratchTable(df)
            df = checkpoint.rows
            if previous_checkpoint:
                previous_checkpoint.release()
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(num_shards)) == shard
        ).toArrow()
        shard_matches = _find_matches(
            df, BenchmarkIndex(shard_items, config), F.col("row")[text_col]
        )
        df = df.withColumn("matches", F.concat("matches", shard_matches))
    return df.select(
        *unpack_columns(docs.drop("contaminated", "matches")),
        (F.size("matches") > 0).alias("contaminated"),
        F.sort_array("matches").alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving the input columns."""
    flagged = find_contamination(pack_rows(docs, text_col), benchmark, config)
    return flagged.filter(~F.col("contaminated")).select("row.*")


class ShingleBloomFilter:
    """A single-hash Bloom filter over shingles, with false positives but no false negatives."""

    def __init__(self, num_bits: int, shingle_words: int):
        self._bitmap = np.zeros(num_bits // 8 + 1, np.uint8)
        self._width = shingle_words

    def add(self, word_hashes: np.ndarray) -> None:
        """Add every shingle of the word sequence."""
        np.bitwise_or.at(self._bitmap, *self._places(word_hashes))

    def holds(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return, for each shingle of the word sequence, whether the filter may contain it."""
        byte_indices, bit_masks = self._places(word_hashes)
        return self._bitmap[byte_indices] & bit_masks != 0

    def _places(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shingle_hashes = np.zeros(max(len(word_hashes) - self._width + 1, 0), np.uint64)
        for offset in range(self._width):
            shingle_hashes = (
                shingle_hashes * HASH_MULTIPLIER
                + word_hashes[offset : offset + len(shingle_hashes)]
            )
        shingle_hashes = mix64(shingle_hashes)
        byte_indices = (shingle_hashes >> 32) * np.uint64(len(self._bitmap)) >> 32
        return byte_indices.view(np.int64), np.uint8(1) << (shingle_hashes & 7).astype(
            np.uint8
        )


class _WindowGroup(NamedTuple):
    """Indexed windows of one size; the longest item exceeds that size by ``slack`` words."""

    index: HammingIndex
    items: np.ndarray
    offsets: np.ndarray
    slack: int


class BenchmarkIndex:
    """A fingerprint index of benchmark items, using about twice the memory of their text.

    Window sizes grow geometrically by 25%, so a few sizes cover all items. Each item is indexed by
    all of its windows of the largest size that fits within it.
    """

    def __init__(self, items: pa.Table, config: OverlapConfig):
        self._overlap = config
        self._ids = items["item_id"].to_pylist()
        self._wordings = []
        self._sieve = ShingleBloomFilter(
            _FILTER_BITS_PER_BYTE * items.nbytes, config.shingle_words
        )
        blocks_by_size = defaultdict(list)
        for texts in iter_text_blocks(items["text"].combine_chunks()):
            words = split_alphanumeric_words(texts)
            first_item = len(self._wordings)
            hashes, lengths = words.hashes(), np.diff(words.bounds)
            self._sieve.add(hashes)
            self._wordings += pc.binary_join(
                to_list_array(words.strings(), words.bounds), " "
            ).tolist()
            item_window_sizes = np.array(
                [_get_window_size(length) for length in lengths.tolist()]
            )
            sizes = np.unique(item_window_sizes[item_window_sizes > 0]).tolist()
            fingerprints_by_size = compute_window_fingerprints(
                hashes, _compute_word_weights(words), sizes
            )
            for size, fingerprints in zip(sizes, fingerprints_by_size):
                item_rows = np.flatnonzero(item_window_sizes == size)
                window_counts = lengths[item_rows] - size + 1
                windows = fingerprints[
                    concat_ranges(words.bounds[item_rows], window_counts)
                ]
                offsets = concat_ranges(np.zeros_like(item_rows), window_counts)
                blocks_by_size[size].append(
                    (windows, np.repeat(first_item + item_rows, window_counts), offsets)
                )

        self._by_size = {}
        for size, blocks in blocks_by_size.items():
            windows, item_indices, offsets = map(np.concatenate, zip(*blocks))
            index = HammingIndex(windows, config.radius)
            self._by_size[size] = _WindowGroup(
                index, item_indices, offsets, int(offsets.max())
            )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's best passages as ``(item_id, similarity, first_word, n_words)``."""
        words = split_alphanumeric_words(texts)
        best_matches = defaultdict(dict)
        for row, item, _, start in sorted(self._candidates(words)):
            current_best = best_matches[row].get(self._ids[item], (0.0,))
            if current_best[0] == 1:
                continue
            item_words = self._wordings[item].encode().split()
            text_start, text_end = words.bounds[row : row + 2].tolist()
            passage_start = max(start, text_start)
            passage_end = min(start + len(item_words), text_end)
            similarity = self._overlap.similarity(
                item_words, words.between(passage_start, passage_end)
            )
            if similarity >= self._overlap.threshold:
                passage = (
                    similarity,
                    text_start - passage_start,
                    passage_end - passage_start,
                )
                best_matches[row][self._ids[item]] = max(current_best, passage)
        return [
            [
                (item_id, score, -neg_offset, n_words)
                for item_id, (score, neg_offset, n_words) in best_matches[row].items()
            ]
            for row in range(len(texts))
        ]

    def _candidates(self, words: WordSpans) -> set[tuple[int, int, int, int]]:
        """Return ``(row, item, distance, aligned item start)`` for windows within the radius."""
        hashes = words.hashes()
        starts_by_size = self._possible_starts(words, hashes)
        coverage_deltas = np.zeros(len(hashes) + 1, np.int64)
        for size, starts in starts_by_size.items():
            coverage_deltas[starts] += 1
            coverage_deltas[starts + size] -= 1
        covered = np.flatnonzero(coverage_deltas.cumsum())
        fingerprints_by_size = compute_window_fingerprints(
            hashes[covered], _compute_word_weights(words)[covered], [*starts_by_size]
        )

        candidates = set()
        for fingerprints, (size, starts) in zip(
            fingerprints_by_size, starts_by_size.items()
        ):
            index, items, offsets, _ = self._by_size[size]
            probes, entries, distances = index.search(
                fingerprints[covered.searchsorted(starts)]
            )
            starts = starts[probes]
            rows = words.bounds.searchsorted(starts, "right") - 1
            hits = np.column_stack(
                [rows, items[entries], distances, starts - offsets[entries]]
            )
            within_text = starts + size <= words.bounds[rows + 1]
            candidates.update(map(tuple, hits[within_text].tolist()))
        return candidates

    def _possible_starts(
        self, words: WordSpans, hashes: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Return, for each window size, the start positions of windows that could be in a match.

        In a match, the weighted fraction of shingles found in the benchmark is at least the
        threshold. Each shingle is therefore scored as ``weight * (in_bloom_filter - threshold)``.
        For a window inside a match, its total score plus all positive scores within ``slack`` words
        on either side is non-negative.
        """
        width = self._overlap.shingle_words
        byte_offsets = lengths_to_offsets(words.ends - words.starts)
        weights = byte_offsets[width:] - byte_offsets[:-width]
        scores = weights * (self._sieve.holds(hashes) - self._overlap.threshold)
        negative_cumsum = np.append(0, np.minimum(scores, 0).cumsum())
        max_slack = max((group.slack for group in self._by_size.values()), default=0)
        positive_cumsum = np.pad(
            np.append(0, np.maximum(scores, 0).cumsum()), max_slack, "edge"
        )

        starts_by_size = {}
        for size, group in self._by_size.items():
            num_windows = max(len(hashes) - size + 1, 0)
            num_shingles = size - width + 1
            if num_shingles < 1 or not num_windows:
                starts_by_size[size] = np.arange(num_windows)
                continue
            left = max_slack - group.slack
            right = max_slack + num_shingles + group.slack
            upper_bound = (
                positive_cumsum[right:][:num_windows]
                - positive_cumsum[left:][:num_windows]
                + negative_cumsum[num_shingles:]
                - negative_cumsum[:num_windows]
            )
            starts_by_size[size] = np.flatnonzero(upper_bound > -1)
        return starts_by_size


def _find_matches(docs: DataFrame, index: BenchmarkIndex, text: Column) -> Column:
    broadcast_index = BroadcastModel(docs.sparkSession, index)
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_TYPE))
    return map_texts(
        text,
        lambda texts: pa.array(broadcast_index.value.search(texts), arrow_type),
        _MATCHES_TYPE,
    )


def _get_window_size(num_words: int) -> int:
    size = 0
    while (next_size := max(size + 1, int(size * _WINDOW_GROWTH_FACTOR))) <= min(
        num_words, MAX_WINDOW_WORDS
    ):
        size = next_size
    return size


def _compute_word_weights(words: WordSpans) -> np.ndarray:
    """Return SimHash weights that favour longer words, since those are rarer."""
    return np.minimum(
        1 + (words.ends - words.starts) // _BYTES_PER_WEIGHT, MAX_WORD_WEIGHT
    )


def _total_shingle_weight(counts: Counter) -> int:
    return sum(count * sum(map(len, shingle)) for shingle, count in counts.items())
