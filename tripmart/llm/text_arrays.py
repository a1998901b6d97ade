"""Texts as arrays of code points, so that numpy can hash and count across many at once."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

PLANES = 0x20000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' code points with a space behind each text, and where each text begins."""
    joined = " ".join(texts) + " "
    starts = np.cumsum([0, *(len(x) + 1 for x in texts)])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), starts


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Lower-case code point of each letter or mark, 0 for everything else."""
    table = np.zeros(PLANES, np.uint32)
    for point in range(PLANES):
        if unicodedata.category(chr(point))[0] in "LM":
            lower = chr(point).lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def letters(points: np.ndarray) -> np.ndarray:
    """Letters in lower case, 0 elsewhere; code points past the table are letters as they are."""
    if len(points) and points.max() >= PLANES:
        return np.where(points < PLANES, letter_table()[np.minimum(points, PLANES - 1)], points)
    return letter_table()[points]


def trigrams(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each position's character with its two neighbours."""
    wide = points.astype(np.uint64)
    before = np.concatenate([[np.uint64(0)], wide[:-1]])
    after = np.concatenate([wide[1:], [np.uint64(0)]])
    mixed = ((before << np.uint64(42)) ^ (wide << np.uint64(21)) ^ after) * _MIX
    return mixed ^ (mixed >> np.uint64(29))
