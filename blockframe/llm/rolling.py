"""Hashes of any substring of a byte buffer in constant time, from prefix sums in NumPy.

A substring's hash is the sum of a random number per byte value times a power of an odd base,
modulo 2**64, divided by the base's power at its start.  Odd bases have inverses modulo 2**64, so
equal bytes get equal hashes wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_ASCII_LOWER = np.arange(256)
_ASCII_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others; one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=8)
def _powers(which: int, log_size: int) -> tuple[np.ndarray, np.ndarray]:
    base = _BASES[which]
    both = []
    for step in (base, pow(base, -1, 1 << 64)):
        steps = np.full(1 << log_size, step, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


@lru_cache(maxsize=4)
def _byte_values(which: int, lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASES[1 - which]))
    return values[_ASCII_LOWER] if lower else values


class SubstringHashes:
    """Hashes of substrings ``[start, end)`` of ``data``; ``lower`` ignores the case of A-Z."""

    def __init__(self, data: np.ndarray, which: int = 0, lower: bool = False):
        size = len(data) + 1
        powers, self._inverse = _powers(which, max(12, size.bit_length()))
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(_byte_values(which, lower)[data] * powers[:size - 1], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def of_length(self, n: int) -> np.ndarray:
        """The hash of every substring of ``n`` bytes, by its start."""
        count = max(0, len(self._sums) - n)
        return mix((self._sums[n:n + count] - self._sums[:count]) * self._inverse[:count])
