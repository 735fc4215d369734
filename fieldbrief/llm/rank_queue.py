"""Byte-pair merging with a bucket queue keyed by merge rank.

Tokens form a doubly linked list over the byte positions, and each bucket holds the candidate
positions for its merge. A hierarchical bitmap over the ranks finds the lowest non-empty bucket with
one find-first-set per level. Deletion is lazy: an entry invalidated by a neighbouring merge is
skipped when its bucket is popped. A pre-token of n bytes produces at most 3n entries, whereas
rescanning for the best pair takes O(n^2) steps.

Many pre-tokens share one queue, so a whole bucket is merged in a few vectorized operations. These
need far more memory than the entries themselves, so large buckets are merged in batches, from left
to right.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from fieldbrief.llm.arrays import sorted_unique

NO_RANK = np.iinfo(np.int32).max
ENTRIES_AT_ONCE = 1 << 18

_WORD_BITS = 64
_NO_TOKEN = -1


class RankQueue:
    """Priority queue of positions bucketed by rank, popped a bucket at a time, lowest first."""

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        # Level 0 has one bit per rank and the top level is a single word. Above level 0, a bit is
        # set if the corresponding word in the level below is non-zero.
        self._levels = [[0] * (n_ranks // _WORD_BITS + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // _WORD_BITS + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those with ``NO_RANK``."""
        ranked = np.flatnonzero(ranks != NO_RANK)
        if not len(ranked):
            return
        order = ranked[ranks[ranked].argsort()]
        ranks = ranks[order]
        positions = positions[order].astype(np.int32)
        split_points = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for start, end in pairwise([0, *split_points.tolist(), len(ranks)]):
            self._add(int(ranks[start]), positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and sorted distinct positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
        return rank, sorted_unique(np.concatenate(self._buckets.pop(rank)))

    def _add(self, rank: int, positions: np.ndarray) -> None:
        self._buckets.setdefault(rank, []).append(positions)
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit


class _TokenLinkedList:
    """Doubly linked list of tokens by byte position, with the rank of the pair starting at each.

    An extra sentinel slot, which holds no token, is the neighbour of both ends of every pre-token.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        sentinel = len(tokens)
        self.bounds = offsets
        self.tokens = np.append(tokens, np.int32(_NO_TOKEN))
        self.ranks = np.full(sentinel + 1, NO_RANK, np.int32)
        self.preceding = np.arange(-1, sentinel, dtype=np.int32)
        self.following = np.arange(1, sentinel + 2, dtype=np.int32)
        self.preceding[offsets], self.following[offsets - 1] = sentinel, sentinel


class RankedMerges:
    """BPE merge table that maps token pairs to their merge rank and merged token.

    ``byte_ids`` holds the token ids of the 256 single bytes, ``pair_ranks`` maps each mergeable
    pair of ids to its rank, and ``merged_ids`` holds the token id produced by each rank.
    """

    def __init__(
        self,
        byte_ids: Sequence[int],
        pair_ranks: Mapping[tuple[int, int], int],
        merged_ids: Sequence[int],
    ):
        self._byte_ids = np.array(byte_ids, np.int32)
        self._merged_ids = np.array(merged_ids, np.int64)
        entries = sorted(
            (left << 32 | right, rank) for (left, right), rank in pair_ranks.items()
        )
        entries.append((np.iinfo(np.int64).max, NO_RANK))
        self._pairs = np.array([pair for pair, _ in entries], np.int64)
        self._ranks = np.array([rank for _, rank in entries], np.int32)
        self._byte_pair_ranks = self._rank_of(self._byte_ids[:, None], self._byte_ids)

    def apply(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pre-tokens at ``offsets`` in ``data`` and return the ids and their offsets.

        Within each pre-token the lowest-ranked pair merges first, with ties broken left to right.
        """
        nodes = _TokenLinkedList(self._byte_ids[data], offsets)
        nodes.ranks[: max(len(data) - 1, 0)] = self._byte_pair_ranks[
            data[:-1], data[1:]
        ]
        nodes.ranks[offsets - 1] = NO_RANK
        queue = RankQueue(len(self._merged_ids))
        for start in range(0, len(data), ENTRIES_AT_ONCE):
            positions = np.arange(start, min(start + ENTRIES_AT_ONCE, len(data)))
            queue.push(nodes.ranks[positions], positions)

        while queue:
            rank, bucket = queue.pop()
            for start in range(0, len(bucket), ENTRIES_AT_ONCE):
                entries = bucket[start : start + ENTRIES_AT_ONCE].astype(np.intp)
                entries = entries[nodes.ranks[entries] == rank]
                if len(entries) and not self._merge(nodes, queue, rank, entries):
                    remaining = bucket[start + ENTRIES_AT_ONCE :]
                    queue.push(nodes.ranks[remaining], remaining)
                    break

        starts = np.flatnonzero(nodes.tokens != _NO_TOKEN)
        return nodes.tokens[starts], starts.searchsorted(offsets)

    def _merge(
        self, nodes: _TokenLinkedList, queue: RankQueue, rank: int, entries: np.ndarray
    ) -> bool:
        """Merge the pairs at ``entries`` and enqueue the new pairs.

        Return whether ``rank`` is still the lowest rank, so that the next batch can be merged.
        """
        tokens = nodes.tokens
        ranks = nodes.ranks
        following = nodes.following
        merged_id = self._merged_ids[rank]
        starts = _drop_overlapping_pairs(entries, following)
        prev_pos = nodes.preceding[starts]
        next_pos = following.take(following[starts])
        left_ids = tokens.take(prev_pos)
        adjacent = np.flatnonzero(next_pos[:-1] == starts[1:]) + 1
        prev_pos[adjacent], left_ids[adjacent] = starts[adjacent - 1], merged_id
        left_ranks = self._rank_of(left_ids, merged_id)
        right_ranks = self._rank_of(merged_id, tokens.take(next_pos))

        # A merge never creates a lower-ranked pair in a trained vocabulary, but it can in a
        # hand-written one. That pair takes priority, so the rest of its pre-token is deferred.
        inversions = starts[np.minimum(left_ranks, right_ranks) < rank]
        if len(inversions):
            deferred = entries[_has_preceding_mark(entries, inversions, nodes.bounds)]
            queue.push(ranks[deferred], deferred)
            is_ready = ~np.isin(starts, deferred)
            starts = starts[is_ready]
            prev_pos = prev_pos[is_ready]
            next_pos = next_pos[is_ready]
            left_ranks = left_ranks[is_ready]
            right_ranks = right_ranks[is_ready]

        removed = following[starts].astype(np.intp)
        tokens[removed], ranks[removed] = _NO_TOKEN, NO_RANK
        tokens[starts], following[starts], nodes.preceding[next_pos] = (
            merged_id,
            next_pos,
            starts,
        )
        ranks[starts], ranks[prev_pos] = right_ranks, left_ranks
        changed = np.concatenate([prev_pos, starts])
        queue.push(ranks[changed], changed)
        return not len(inversions)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_RANK)


def _drop_overlapping_pairs(entries: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in ``aaaaa``), from the first."""
    overlaps = next_pos[entries[:-1]] == entries[1:]
    if not overlaps.any():
        return entries
    indices = np.arange(len(entries))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return entries[(indices - run_starts) % 2 == 0]


def _has_preceding_mark(
    positions: np.ndarray, marks: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return whether each position follows one of the sorted ``marks`` in the same pre-token."""
    starts = offsets[offsets.searchsorted(positions, "right") - 1]
    return marks.searchsorted(positions) > marks.searchsorted(starts)
