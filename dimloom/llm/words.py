"""Words of whole texts as 64-bit hashes, for one Arrow column at a time.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return, with A-Z lower-cased. UTF-8 keeps
those characters out of longer sequences, so the work is done on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes and rows of text handled at once; a longer text is handled alone.
SLICE_BYTES, SLICE_ROWS = 1 << 20, 1 << 15

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_SPACES = [0x20, *range(0x09, 0x0E)]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[_SPACES] = True
#: Bytes that do not belong to a letter: with these as separators, words are runs of letters.
NOT_LETTERS = np.array([not (chr(i).isascii() and chr(i).isalpha()) and i < 128 for i in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE[65:91] = _BYTE[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(size: int) -> list[np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < size:
        size = max(size, SLICE_BYTES + 1)
        for i, base in enumerate((_STEP, _BACK)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """Words of consecutive rows. Row ``first + i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, word: int) -> str:
        """A word as it is written in the text."""
        return self.data[self.starts[word]:self.ends[word]].tobytes().decode("utf-8", "replace")


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of bounded size; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def split(first: int, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _IS_SPACE) -> Words:
    """Find and hash the words of one run of rows; words end where their row ends."""
    size = len(data)
    solid = np.zeros(size + 2, bool)
    np.logical_not(separators[data], out=solid[1:-1])
    begins = solid[1:-1] & ~solid[:-2]
    stops = solid[1:-1] & ~solid[2:]
    inner = offsets[(offsets > 0) & (offsets < size)]
    begins[inner] = solid[1:-1][inner]
    stops[inner - 1] = solid[1:-1][inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    forth, back = _powers_to(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[data] * forth[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return Words(first, np.searchsorted(starts, offsets), hashes, starts, ends, data, offsets)


def batch_words(column: pa.Array, separators: np.ndarray = _IS_SPACE) -> Iterator[Words]:
    """Words of every row of a text column, in runs of rows of bounded size."""
    for piece in text_slices(column):
        yield split(*piece, separators)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive words; element ``i`` starts at word ``i``."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = total * _STEP + hashes[i:i + count]
    return mix(total)


def shingles(hashes: np.ndarray, length: int = 5) -> np.ndarray:
    """Distinct runs of ``length`` words, sorted; fewer words count as one run, none as no run."""
    return np.unique(runs(hashes, min(length, max(1, len(hashes)))))
