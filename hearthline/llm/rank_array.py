"""BPE merging on contiguous arrays of ranks.

Each word is represented by two arrays: the start offset of each token and the merge rank of each adjacent
pair. Each step finds the lowest rank, merges that pair, and recomputes the two neighbouring ranks.
For short words this is faster than a priority queue. Words with the same token count are batched as
rows of one matrix, so a step takes only a few vectorised NumPy calls for the whole batch.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

NO_MERGE = 2**31 - 1

# Sentinel for a symbol that has been merged into the preceding one.
MERGED = -1

# Maximum word length, in symbols, for batched merging.
SHORT_WORD_LENGTH = 64


class MergeTable(NamedTuple):
    """BPE merge lookup: the sorted keys of mergeable id ``pairs``, their ``ranks``, and merged ids (``products``) by rank.

    The table is ``ordered`` if no merge uses the output of a later one, which holds for a trained vocabulary.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    ordered: bool

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]]) -> Self:
        """Build a table from ``(left, right, merged)`` ids in rank order. Duplicate pairs keep their last rank."""
        ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        } | {2**63 - 1: NO_MERGE}
        rank_by_merged_id = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        ordered = all(
            rank_by_merged_id.get(token_id, -1) < rank
            for rank, merge in enumerate(merges)
            for token_id in merge[:2]
        )
        pairs, pair_ranks = np.array(sorted(ranks.items()), np.int64).T.copy()
        return cls(
            pairs,
            pair_ranks.astype(np.int32),
            np.array([merge[2] for merge in merges], np.int32),
            ordered,
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, self.ranks[indices], NO_MERGE)


def merge_words(
    offsets: np.ndarray, symbols: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE to each word ``symbols[offsets[i]:offsets[i + 1]]``; return offsets and token ids. Ties merge leftmost first."""
    ids = symbols.astype(np.int32)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    is_short = lengths <= SHORT_WORD_LENGTH
    _merge_short_words(ids, starts[is_short], lengths[is_short], table)
    for start, length in zip(starts[~is_short], lengths[~is_short], strict=True):
        _merge_long_word(ids[start : start + length], table)
    remaining = np.flatnonzero(ids != MERGED)
    return remaining.searchsorted(offsets), ids[remaining]


def _merge_short_words(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> None:
    """Merge short words in place, batched in a matrix that shrinks by one column per step.

    A word is added when the width equals its length and removed when it has no merges left.
    """
    max_width = int(lengths.max(initial=1))
    offsets = np.empty((0, max_width), np.int64)
    ranks = np.empty((0, max_width - 1), np.int32)
    for width in range(max_width, 1, -1):
        new_offsets = starts[lengths == width, None] + np.arange(width)
        offsets = np.vstack([offsets, new_offsets])
        ranks = np.vstack(
            [ranks, table.rank(ids[new_offsets[:, :-1]], ids[new_offsets[:, 1:]])]
        )

        merge_idx = ranks.argmin(axis=1)
        can_merge = ranks[np.arange(len(merge_idx)), merge_idx] != NO_MERGE
        offsets = offsets[can_merge]
        ranks = ranks[can_merge]
        merge_idx = merge_idx[can_merge]
        rows = np.arange(len(merge_idx))
        ids[offsets[rows, merge_idx]], ids[offsets[rows, merge_idx + 1]] = (
            table.products[ranks[rows, merge_idx]],
            MERGED,
        )

        keep = np.arange(width) != merge_idx[:, None] + 1
        offsets = offsets[keep].reshape(len(merge_idx), width - 1)
        ranks = ranks[keep[:, 1:]].reshape(len(merge_idx), width - 2)
        for adjacent_idx in (merge_idx - 1, merge_idx):
            in_bounds = (adjacent_idx >= 0) & (adjacent_idx < width - 2)
            row = rows[in_bounds]
            column = adjacent_idx[in_bounds]
            ranks[row, column] = table.rank(
                ids[offsets[row, column]], ids[offsets[row, column + 1]]
            )


def _merge_long_word(ids: np.ndarray, table: MergeTable) -> None:
    """Merge one long word in place.

    With an ordered table, each pass merges all pairs of the lowest rank, so there is at most one pass per rank.
    """
    offsets = np.arange(len(ids), dtype=np.int32)
    ranks = table.rank(ids[:-1], ids[1:])
    while (min_rank := ranks.min(initial=NO_MERGE)) != NO_MERGE:
        merge_idx = np.flatnonzero(ranks == min_rank)[: None if table.ordered else 1]
        # Pairs overlap in a run of identical symbols, so merge only every other one.
        run_starts = np.maximum.accumulate(
            np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
        )
        merge_idx = merge_idx[(merge_idx - run_starts) % 2 == 0]
        ids[offsets[merge_idx]], ids[offsets[merge_idx + 1]] = (
            table.products[min_rank],
            MERGED,
        )

        offsets = np.delete(offsets, merge_idx + 1)
        ranks = np.delete(ranks, merge_idx)
        adjacent_idx = (merge_idx - np.arange(len(merge_idx)) - [[0], [1]]).ravel()
        adjacent_idx = adjacent_idx[(adjacent_idx >= 0) & (adjacent_idx < len(ranks))]
        ranks[adjacent_idx] = table.rank(
            ids[offsets[adjacent_idx]], ids[offsets[adjacent_idx + 1]]
        )
