"""Local alignment of two word sequences."""

from __future__ import annotations

import numpy as np

MATCH, OTHER, GAP = 2, -1, -1


def _best_end(text: np.ndarray, item: np.ndarray, band: tuple[int, int] | None) -> tuple[int, int, int]:
    """Score and last elements (text, item) of the best alignment."""
    steps = np.arange(len(text) + 1) * -GAP
    row = np.zeros(len(text) + 1, np.int64)
    best = (0, -1, -1)
    for i, word in enumerate(item):
        fresh = np.zeros_like(row)
        fresh[1:] = np.maximum(0, np.maximum(row[:-1] + np.where(text == word, MATCH, OTHER), row[1:] + GAP))
        if band:
            low, high = i + band[0] + 1, i + band[1] + 1
            fresh[:max(0, low)] = 0
            fresh[max(0, high + 1):] = 0
        row = np.maximum.accumulate(fresh + steps) - steps
        top = int(row.argmax())
        if row[top] > best[0]:
            best = (int(row[top]), top - 1, i)
    return best


def align(text: np.ndarray, item: np.ndarray, band: tuple[int, int] | None = None) -> tuple[float, int, int]:
    """Smith-Waterman alignment of ``item`` within ``text``, both as word hashes.

    Returns the score as a share of a full match of ``item``, and the first
    and last aligned word of ``text`` (0, -1 without a match). With ``band``,
    word ``i`` of the item may only start a step at words ``i + band[0]`` to
    ``i + band[1]`` of the text.
    """
    if not len(text) or not len(item):
        return 0.0, 0, -1
    score, end, last = _best_end(text, item, band)
    if score <= 0:
        return 0.0, 0, -1
    _, back, _ = _best_end(text[end::-1], item[last::-1], None)
    return score / (MATCH * len(item)), end - back, end
