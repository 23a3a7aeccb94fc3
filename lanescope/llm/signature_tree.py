"""Signature tree index for a set-similarity self-join over a bounded number of sets within a single task.

Each node stores the bitwise OR of its descendants' token bitmaps and the range of their set sizes. A dual-tree
traversal prunes a pair of nodes as soon as the upper bound on their overlap is too small for their sizes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lanescope.llm import ragged

FAN_OUT = 8

# Maximum number of 64-bit words (traversal) or tokens (exact verification) to process in one step.
_WORK_PER_STEP = 1 << 19


class _Level(NamedTuple):
    """The nodes at one level of the tree. The leaf level has one node per set."""

    bits: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    # Maximums over descendant sets: tokens shared with other sets, and tokens lost to bit collisions within the set.
    max_shared: np.ndarray
    max_hidden: np.ndarray
    # Bitmap of the marks common to all descendant sets.
    marks: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.bits), FAN_OUT)
        reducers = (
            np.bitwise_or,
            np.minimum,
            np.maximum,
            np.maximum,
            np.maximum,
            np.bitwise_and,
        )
        return _Level(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )


class SignatureTree:
    """A similarity index over sets with zero-based ids and the given ``sizes``.

    ``tokens`` and ``marks`` are each a pair of parallel arrays: set ids and values. Tokens unique to one set may be
    omitted. Sets that share a mark are never compared, which lets the caller partition the work.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: tuple[np.ndarray, np.ndarray],
        marks: tuple[np.ndarray, np.ndarray],
    ):
        num_sets = len(sizes)
        set_ids, ranks = _rank_shared_values(*tokens)
        shared_counts = np.bincount(set_ids, minlength=num_sets)

        # The most frequent tokens get dedicated bits in the leading words. The rest are folded into the remaining words.
        folded_words = int(shared_counts.max()) // 64 + 1
        self._own_words = 2 * folded_words
        dedicated_bits = 64 * self._own_words
        is_folded = ranks >= dedicated_bits
        bit_positions = np.where(
            is_folded, dedicated_bits + ranks % (64 * folded_words), ranks
        )
        bits = _build_bitmaps(
            num_sets, set_ids, bit_positions, self._own_words + folded_words
        )
        self._folded = np.sort(set_ids[is_folded] << 32 | ranks[is_folded])
        self._folded_offsets = np.searchsorted(
            self._folded, np.arange(num_sets + 1) << 32
        )

        mark_set_ids, mark_ranks = _rank_shared_values(*marks)
        mark_bits = _build_bitmaps(
            num_sets, mark_set_ids, mark_ranks, int(mark_ranks.max(initial=0)) // 64 + 1
        )

        # Sort similar sets next to each other to keep the bounds of their ancestor nodes tight.
        self._order = np.lexsort((bits[:, 0], shared_counts, sizes, mark_bits[:, 0]))
        leaves = _Level(
            bits,
            sizes,
            sizes,
            shared_counts,
            shared_counts - _popcount(bits),
            mark_bits,
        )
        self._levels = [_Level(*(field[self._order] for field in leaves))]
        while len(self._levels[-1].bits) > FAN_OUT:
            self._levels.append(self._levels[-1].parents())
        self.pairs_visited = 0

    def similar_pairs(
        self, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair of sets with Jaccard similarity of at least ``threshold_pct`` percent once, in bounded batches."""
        leaves = self._levels[0]
        batch_size = (
            _WORK_PER_STEP
            // (FAN_OUT**2 * (leaves.bits.shape[1] + leaves.marks.shape[1]))
            + 1
        )
        root = np.zeros(1, dtype=np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            left, right = self._promising(
                self._levels[height],
                *self._child_pairs(height, left, right),
                threshold_pct
            )
            if height:
                stack += [
                    (height - 1, left[i : i + batch_size], right[i : i + batch_size])
                    for i in range(0, len(left), batch_size)
                ]
            elif len(left):
                is_similar = self._confirm(left, right, threshold_pct)
                yield self._order[left[is_similar]], self._order[right[is_similar]]

    def _child_pairs(
        self, height: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        left = (left[:, None] * FAN_OUT + left_child).ravel()
        right = (right[:, None] * FAN_OUT + right_child).ravel()
        is_valid = (right < len(self._levels[height].bits)) & (
            left <= right if height else left < right
        )
        self.pairs_visited += int(is_valid.sum())
        return left[is_valid], right[is_valid]

    @staticmethod
    def _promising(
        level: _Level, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        def pairwise_min(field: np.ndarray) -> np.ndarray:
            return np.minimum(field[left], field[right])

        required_overlap = _min_overlap(
            level.min_size[left], level.min_size[right], threshold_pct
        )
        passes_size_filter = 100 * pairwise_min(
            level.max_size
        ) >= threshold_pct * np.maximum(level.min_size[left], level.min_size[right])
        no_shared_mark = ~_intersect_bitmaps(level.marks, left, right).any(axis=1)
        is_candidate = (
            passes_size_filter
            & no_shared_mark
            & (pairwise_min(level.max_shared) >= required_overlap)
        )
        left, right, required_overlap = (
            left[is_candidate],
            right[is_candidate],
            required_overlap[is_candidate],
        )
        is_candidate = (
            _popcount(_intersect_bitmaps(level.bits, left, right))
            + pairwise_min(level.max_hidden)
            >= required_overlap
        )
        return left[is_candidate], right[is_candidate]

    def _confirm(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        """Verify candidate pairs exactly, comparing folded tokens only when the dedicated bits give too little overlap."""
        leaves = self._levels[0]
        overlap_deficit = _min_overlap(
            leaves.min_size[left], leaves.min_size[right], threshold_pct
        )
        overlap_deficit -= _popcount(
            _intersect_bitmaps(leaves.bits, left, right)[:, : self._own_words]
        )
        unresolved = np.flatnonzero(overlap_deficit > 0)
        left_ids = self._order[left[unresolved]]
        right_ids = self._order[right[unresolved]]
        lengths = self._folded_offsets[left_ids + 1] - self._folded_offsets[left_ids]
        for chunk in ragged.iter_weighted_slices(lengths, _WORK_PER_STEP):
            pair_indices = ragged.lengths_to_parent_indices(lengths[chunk])
            tokens = (
                self._folded[
                    ragged.concat_ranges(
                        self._folded_offsets[left_ids[chunk]], lengths[chunk]
                    )
                ]
                & 0xFFFFFFFF
            )
            lookup_keys = right_ids[chunk][pair_indices] << 32 | tokens
            found = (
                self._folded.take(
                    np.searchsorted(self._folded, lookup_keys), mode="clip"
                )
                == lookup_keys
            )
            overlap_deficit[unresolved[chunk]] -= np.bincount(
                pair_indices[found], minlength=len(lengths[chunk])
            )
        return overlap_deficit <= 0


def _min_overlap(
    size: np.ndarray, other_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    return -(-threshold_pct * (size + other_size) // (100 + threshold_pct))


def _rank_shared_values(
    set_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop values that occur only once and replace the rest with their rank by descending frequency."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    ranks = np.empty(len(counts), dtype=np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    is_shared = counts[inverse] > 1
    return set_ids[is_shared], ranks[inverse[is_shared]]


def _build_bitmaps(
    num_sets: int, set_ids: np.ndarray, bit_positions: np.ndarray, num_words: int
) -> np.ndarray:
    """Build one bitmap per set.

    Position 0 is the most significant bit of the first word, so sorting by that word sorts by the lowest positions.
    """
    bitmaps = np.zeros(num_sets * num_words, dtype=np.uint64)
    np.bitwise_or.at(
        bitmaps,
        set_ids * num_words + (bit_positions >> 6),
        np.uint64(1 << 63) >> (bit_positions & 63).astype(np.uint64),
    )
    return bitmaps.reshape(num_sets, num_words)


def _intersect_bitmaps(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return bitmaps.take(left, axis=0) & bitmaps.take(right, axis=0)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
