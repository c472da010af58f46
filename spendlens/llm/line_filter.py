"""A cuckoo filter: a compact set of 64-bit hashes that supports deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 500
# Multiplier that spreads a fingerprint over the buckets (odd, from the golden ratio).
SPREAD = 0x9E3779B97F4A7C15


class CuckooFilter:
    """16-bit fingerprints in buckets of four slots; each hash has two possible buckets.

    ``contains`` has no false negatives, and false positives for about 8 of 65,536 unknown hashes.
    The number of buckets is a power of two, so either bucket follows from the other one.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        """An empty filter that holds ``keys`` hashes at no more than 80 % load."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, keys) / (0.8 * SLOTS)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints (never 0) and both buckets of signed or unsigned 64-bit hashes."""
        hashes = hashes.astype(np.uint64)
        marks = (hashes >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        first = hashes & np.uint64(len(self.table) - 1)
        return marks, first, first ^ self._jump(marks)

    def _jump(self, marks: np.ndarray) -> np.ndarray:
        spread = marks.astype(np.uint64) * np.uint64(SPREAD)
        return (spread >> np.uint64(32)) & np.uint64(len(self.table) - 1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, first, second = self.places(hashes)
        marks = marks[:, None]
        return (self.table[first] == marks).any(axis=1) | (self.table[second] == marks).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add hashes; False if the filter is too full, after which it must be rebuilt larger."""
        marks, first, second = self.places(hashes)
        jumps = self._jump(np.arange(1 << 16, dtype=np.uint16))
        for mark, *buckets in zip(marks.tolist(), first.tolist(), second.tolist(), strict=True):
            for bucket in buckets:
                if self._put(bucket, mark):
                    break
            else:
                bucket = buckets[mark % 2]
                for kick in range(MAX_KICKS):
                    slot = (kick + mark) % SLOTS
                    mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
                    bucket ^= int(jumps[mark])
                    if self._put(bucket, mark):
                        break
                else:
                    return False
        return True

    def _put(self, bucket: int, mark: int) -> bool:
        for slot in range(SLOTS):
            if not self.table[bucket, slot]:
                self.table[bucket, slot] = mark
                return True
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Remove hashes that were inserted before, one copy each."""
        marks, first, second = self.places(hashes)
        for mark, *buckets in zip(marks.tolist(), first.tolist(), second.tolist(), strict=True):
            for bucket in buckets:
                slots = np.flatnonzero(self.table[bucket] == mark)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break
