"""Minimal perfect hashing of 64-bit keys by hash and displace."""

from __future__ import annotations

import numpy as np

_A, _B = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
_MASK = (1 << 64) - 1
_KEYS_PER_BUCKET = 4
_TRIES = np.arange(1, 257, dtype=np.uint64)


def mixed(values) -> np.ndarray:
    """Spread integers over 64 bits; distinct integers stay distinct."""
    x = np.asarray(values).astype(np.uint64) + np.uint64(_A)
    for shift in (30, 27):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(_B)
    return x ^ (x >> np.uint64(31))


def _slots(h, d, n: int):
    return ((((h ^ (d * np.uint64(_A))) * np.uint64(_B)) >> np.uint64(33)) % np.uint64(n)).astype(np.int64)


class PerfectHash:
    """Maps each of n distinct 64-bit hashes to its own slot in 0..n-1.

    Keys fall into small buckets; each bucket stores the displacement that sends
    all its keys to free slots (largest buckets first), and a bucket of one key
    stores its slot as a negative number. A hash outside the key set gets the slot
    of some key, so callers compare what they stored there.
    """

    def __init__(self, size: int, displacements: np.ndarray):
        self.size, self.displacements = size, displacements
        self._plain = displacements.tolist()

    @classmethod
    def build(cls, hashes: np.ndarray) -> "PerfectHash":
        h = np.asarray(hashes, dtype=np.uint64)
        n = len(h)
        if len(np.unique(h)) < n:
            raise ValueError("keys must be distinct")
        buckets = n // _KEYS_PER_BUCKET + 1
        order = np.argsort(h % np.uint64(buckets), kind="stable")
        owner = (h % np.uint64(buckets))[order].astype(np.int64)
        ends = np.searchsorted(owner, np.arange(buckets + 1))
        sizes = np.diff(ends)
        displacements, free = np.zeros(buckets, dtype=np.int64), np.ones(n, dtype=bool)
        for b in np.argsort(-sizes, kind="stable"):
            if sizes[b] < 2:
                break
            keys = h[order[ends[b]:ends[b + 1]]][:, None]
            base = 0
            while not displacements[b]:
                at = np.sort(_slots(keys, _TRIES + np.uint64(base), n), axis=0)
                good = free[at].all(axis=0) & (np.diff(at, axis=0) > 0).all(axis=0)
                if good.any():
                    k = int(good.argmax())
                    displacements[b] = base + k + 1
                    free[at[:, k]] = False
                base += len(_TRIES)
        displacements[sizes == 1] = -1 - np.flatnonzero(free)
        return cls(n, displacements)

    def slot(self, h: int) -> int:
        """Slot of one hash; there must be at least one key."""
        d = self._plain[h % len(self._plain)]
        return -1 - d if d < 0 else (((h ^ (d * _A & _MASK)) * _B & _MASK) >> 33) % self.size

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Slots of many hashes; there must be at least one key."""
        h = np.asarray(hashes, dtype=np.uint64)
        d = self.displacements[(h % np.uint64(len(self.displacements))).astype(np.int64)]
        return np.where(d < 0, -1 - d, _slots(h, d.astype(np.uint64), self.size))
