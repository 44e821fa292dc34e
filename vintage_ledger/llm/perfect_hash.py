"""A minimal perfect hash: every key of a fixed set gets a place of its own, from 0 without gaps.

Each level holds a bit for every place that exactly one of its keys falls on; the keys that collide go
on to the next, smaller level.  A key's place is the number of bits before its own.  A key outside the
set may get the place of another, so a caller stores the keys by place and compares.
"""

from __future__ import annotations

import numpy as np

from .words import mix

#: Places per key in a level.  More make fewer levels and more bits.
ROOM = 2
_STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self.before = np.cumsum(bits, dtype=np.int64) - bits

    @staticmethod
    def _fall(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * _STEP & 0xFFFFFFFFFFFFFFFF)
        return (mix(keys.astype(np.uint64) + seed) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of ``keys``, which have to be different."""
        sizes, levels = [], []
        while len(keys):
            size = ROOM * len(keys) + 1
            at = cls._fall(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(np.array(sizes, dtype=np.int64), np.concatenate([np.zeros(0, dtype=bool), *levels]))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; -1 for some that are outside the set."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + self._fall(keys[left], level, int(size))
            found = self.bits[at]
            out[left[found]] = self.before[at[found]]
            left, start = left[~found], start + int(size)
        return out

    def to_bytes(self) -> bytes:
        return np.array([len(self.sizes), *self.sizes], dtype=np.int64).tobytes() + np.packbits(self.bits).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        levels = int(np.frombuffer(data, np.int64, 1)[0])
        sizes = np.frombuffer(data, np.int64, levels, 8)
        bits = np.unpackbits(np.frombuffer(data, np.uint8, offset=8 * (levels + 1)), count=int(sizes.sum()))
        return cls(sizes, bits.astype(bool))
