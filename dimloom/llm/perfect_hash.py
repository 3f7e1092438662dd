"""Minimal perfect hashing: distinct 64-bit keys to the numbers 0 to n - 1, without gaps.

Keys are thrown into twice as many slots as there are keys. Those that land
alone are settled; the others are thrown again on the next level. A key's
number is its rank among the settled slots. Any other key gets some number
too, so a caller compares the key stored under it.
"""

from __future__ import annotations

import numpy as np

from dimloom.llm.words import mix

_SPREAD = 0x9E3779B97F4A7C15


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * _SPREAD % (1 << 64))
    return (mix(keys.view(np.uint64) + salt) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """The settled slots of every level, as one array of flags."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, first = [], 0
        for level in levels:
            self.ranks.append(first + np.cumsum(level) - 1)
            first += int(level.sum())
        self.size = first

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Settle distinct keys, given as 64-bit integers."""
        levels: list[np.ndarray] = []
        while len(keys):
            slots = _slots(keys, len(levels), 2 * len(keys))
            alone = np.bincount(slots, minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 where a key is surely not one of those settled."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for number, level in enumerate(self.levels):
            slots = _slots(keys[left], number, len(level))
            settled = level[slots]
            found[left[settled]] = self.ranks[number][slots[settled]]
            left = left[~settled]
        return found

    def to_bytes(self) -> tuple[bytes, list[int]]:
        """The flags as bits, and the slots of each level."""
        bits = np.concatenate([np.packbits(x) for x in self.levels]) if self.levels else np.empty(0, np.uint8)
        return bits.tobytes(), [len(x) for x in self.levels]

    @classmethod
    def from_bytes(cls, data: bytes, sizes: list[int]) -> PerfectHash:
        levels, first = [], 0
        for size in sizes:
            last = first + (size + 7) // 8
            levels.append(np.unpackbits(np.frombuffer(data[first:last], np.uint8), count=size).astype(bool))
            first = last
        return cls(levels)
