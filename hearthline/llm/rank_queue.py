"""BPE merging with a priority queue, which avoids quadratic time in the length of a pre-token."""

from array import array
from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import accumulate, pairwise


class RankQueue:
    """A bucket queue of positions keyed by merge rank. A hierarchical bitmap of 64-bit words tracks the buckets in use."""

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[int]] = {}
        self._levels = [[0] * (n_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))
        self._lowest = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self._buckets.get(rank)
        if bucket is not None:
            heappush(bucket, position)
            return
        self._buckets[rank] = [position]
        self._lowest = min(self._lowest, rank)
        for bitmap in self._levels:
            rank, bit = divmod(rank, 64)
            bitmap[rank] |= 1 << bit

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield the smallest ``(rank, position)`` until empty, including entries pushed during iteration."""
        while self._levels[-1][0]:
            rank = self._lowest = self._find_first()
            bucket = self._buckets[rank]
            while bucket and self._lowest == rank:
                yield rank, heappop(bucket)
            if not bucket:
                self._release(rank)

    def _find_first(self) -> int:
        index = 0
        for bitmap in reversed(self._levels):
            index = index * 64 + (bitmap[index] & -bitmap[index]).bit_length() - 1
        return index

    def _release(self, rank: int) -> None:
        del self._buckets[rank]
        for bitmap in self._levels:
            rank, bit = divmod(rank, 64)
            bitmap[rank] ^= 1 << bit
            if bitmap[rank]:
                break


def merge_pairs(
    pre_tokens: Sequence[bytes], ranks: Mapping[bytes, int], n_ranks: int
) -> Iterator[list[int]]:
    """Yield each pre-token's token ids after applying all BPE merges, lowest rank first and leftmost first on ties.

    All pre-tokens share one linked list and one queue, and merges never cross pre-token boundaries. A token is
    identified by the offset of its first byte. A queue entry is stale if its pair has changed since it was pushed.
    """
    data = b"".join(pre_tokens)
    offsets = list(accumulate(map(len, pre_tokens), initial=0))
    is_boundary = bytearray(len(data) + 1)
    for offset in offsets:
        is_boundary[offset] = True
    next_pos = array("i", range(1, len(data) + 1))
    prev_pos = array("i", range(-1, len(data)))
    pair_rank: list[int | None] = [None] * len(data)
    queue = RankQueue(n_ranks)

    def enqueue_pair(left: int) -> None:
        right = next_pos[left]
        rank = pair_rank[left] = (
            None if is_boundary[right] else ranks.get(data[left : next_pos[right]])
        )
        if rank is not None:
            queue.push(rank, left)

    for position in range(len(data)):
        enqueue_pair(position)
    for rank, left in queue.drain():
        if pair_rank[left] == rank:
            right = next_pos[left]
            pair_rank[right] = None
            next_pos[left] = end = next_pos[right]
            prev_pos[end] = left
            enqueue_pair(left)
            if not is_boundary[left]:
                enqueue_pair(prev_pos[left])

    for position, end in pairwise(offsets):
        ids = []
        while position < end:
            ids.append(ranks[data[position : next_pos[position]]])
            position = next_pos[position]
        yield ids
