"""Hashes of any stretch of a sequence in constant time, as numpy array operations.

A sequence of 64-bit codes (one for each byte or word) is summed with the powers of
an odd base, modulo 2**64. The sum over a stretch, divided by the power at its
start, depends on nothing but its content. Two lanes with their own codes and bases
give 128 bits where a match must be certain.
"""

from __future__ import annotations

import numpy as np

_BYTE_CODES = np.random.default_rng(7).integers(1, 2 ** 64, size=(2, 256), dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

#: True for the six ASCII white-space bytes, which are what separates words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(lane: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    have = _powers.get(lane)
    if have is None or len(have[0]) < n:
        size = max(4096, 1 << (n - 1).bit_length())
        both = []
        for base in (_BASES[lane], pow(_BASES[lane], -1, 2 ** 64)):
            x = np.full(size, base, dtype=np.uint64)
            x[0] = 1
            both.append(np.cumprod(x, dtype=np.uint64))
        have = _powers[lane] = (both[0], both[1])
    return have


class Rolling:
    """Hashes of stretches of one sequence of codes."""

    def __init__(self, codes: np.ndarray, lane: int = 0):
        n = len(codes)
        up, self._down = _powers_of(lane, n + 1)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes * up[:n], out=self._sums[1:])

    def spans(self, start, length) -> np.ndarray:
        return mixed((self._sums[start + length] - self._sums[start]) * self._down[start])

    def all_of(self, length: int, count: int) -> np.ndarray:
        """The hashes of the stretches of this length that start at 0, 1, ... count - 1."""
        return mixed((self._sums[length:length + count] - self._sums[:count]) * self._down[:count])


def byte_codes(data: np.ndarray, lane: int = 0) -> np.ndarray:
    return _BYTE_CODES[lane][data]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: a longest run of bytes without ASCII white space."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_codes(data: np.ndarray, lane: int = 0, lower: bool = False) -> np.ndarray:
    start, end = word_bounds(data)
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    return Rolling(byte_codes(_LOWER[data] if lower else data, lane), lane).spans(start, end - start)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of `width` values, where its smallest value lies (the first of equal ones)."""
    place = np.arange(len(values), dtype=np.uint64)
    low = ((values >> np.uint64(32)) << np.uint64(32)) | place
    done = 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
