"""A cuckoo filter (Fan et al.) over 64-bit hashes: a compact set that, unlike a Bloom filter, supports deletion.

Each key is stored as a 16-bit fingerprint in one of its two buckets. There are no false negatives, and
the false positive rate is about one in ten thousand.
"""

import math
from random import Random
from typing import Self

import numpy as np

from hearthline.llm.words import mix64

BUCKET_SLOTS = 4
MAX_KICKS = 500

# Maximum load factor of a new filter, which leaves room for later inserts.
INITIAL_LOAD_FACTOR = 0.7


class CuckooFilter:
    """A cuckoo filter backed by ``slots``. The bucket count is a power of two, and zero marks an empty slot."""

    def __init__(self, data: bytes):
        self.slots = np.frombuffer(data, "<u2").reshape(-1, BUCKET_SLOTS).copy()

    def __bytes__(self) -> bytes:
        return self.slots.tobytes()

    @classmethod
    def holding(cls, keys: np.ndarray) -> Self:
        """Build a filter from distinct keys, sized to fit all of them."""
        n_buckets = 2 ** math.ceil(
            math.log2(1 + len(keys) / BUCKET_SLOTS / INITIAL_LOAD_FACTOR)
        )
        while not (cuckoo := cls(bytes(2 * BUCKET_SLOTS * n_buckets))).add(keys):
            n_buckets *= 2
        return cuckoo

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(keys)
        candidate_slots = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys. Return False if the filter overflowed and lost a key, in which case it must be rebuilt."""
        fingerprints, buckets = self._locate(keys)
        rng = Random(0)
        return all(
            self._place(*entry, rng)
            for entry in zip(fingerprints.tolist(), buckets.tolist(), strict=True)
        )

    def remove(self, keys: np.ndarray) -> None:
        """Remove previously added keys. Removing any other key could delete a colliding key's fingerprint."""
        for fingerprint, primary in zip(*self._locate(keys), strict=True):
            bucket = (
                primary
                if fingerprint in self.slots[primary]
                else self._other(primary, fingerprint)
            )
            self.slots[bucket, self.slots[bucket].tolist().index(fingerprint)] = 0

    def _place(self, fingerprint: int, bucket: int, rng: Random) -> bool:
        for _ in range(MAX_KICKS):
            for candidate in (bucket, self._other(bucket, fingerprint)):
                entries = self.slots[candidate].tolist()
                if 0 in entries:
                    self.slots[candidate, entries.index(0)] = fingerprint
                    return True
            slot = rng.randrange(BUCKET_SLOTS)
            fingerprint, self.slots[bucket, slot] = (
                int(self.slots[bucket, slot]),
                fingerprint,
            )
            bucket = self._other(bucket, fingerprint)
        return False

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's fingerprint and primary bucket. Keys are rehashed because a shard's keys share a remainder."""
        mixed = mix64(keys.astype(np.uint64))
        return ((mixed >> 40) % 0xFFFF + 1).astype(np.int64), (
            mixed % len(self.slots)
        ).astype(np.int64)

    def _other(self, bucket, fingerprint):
        """Return a fingerprint's alternate bucket, given either of its two buckets. Accepts scalars or arrays."""
        return (bucket ^ fingerprint * 0x5BD1E995) % len(self.slots)
