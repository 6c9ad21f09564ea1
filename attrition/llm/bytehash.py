"""64-bit hashes of byte windows and words of one text, computed with NumPy inside a task.

Every hash is a polynomial of randomly mapped bytes modulo 2**64, taken as a difference of prefix
sums, then mixed. All hashes of equal strings are equal, whatever surrounds them.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _power_table(base: int, length: int) -> np.ndarray:
    """The first `length` powers; tables are kept per power of two, so that few are built."""
    return _powers(base, 1 << max(12, (length - 1).bit_length()))[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


class TextHasher:
    """Hashes any byte range of one text in constant time after one pass over it."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n), out=self._sums[1:])
        self._inverse = _power_table(_BASE_INVERSE, n + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of `length` bytes, by its start."""
        count = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:count]) * self._inverse[:count])


def word_bounds(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that the 256-entry table `is_word` marks."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = is_word[data]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)
