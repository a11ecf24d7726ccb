"""Minimal perfect hashing of a fixed set of 128-bit keys, as numpy array operations.

The keys are dealt into a bitmap with twice as many places. A key that has a place to itself
keeps it; the others are dealt anew into the next, smaller bitmap, until none is left. A key's
number is the number of set places before its own, so n keys get the numbers 0 to n - 1, at
about four bits for each key.
"""

from __future__ import annotations

import numpy as np

from chatframes.llm.rolling import mixed

_ROOM = 2


def _places(a: np.ndarray, b: np.ndarray, level: int, keys: int) -> np.ndarray:
    return (mixed(a + np.uint64(level) * b) % np.uint64(keys * _ROOM)).astype(np.int64)


def build(a: np.ndarray, b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bitmaps for distinct keys, whose halves are `a` and `b`, and each key's number."""
    numbers, left, bitmaps, given, level = np.zeros(len(a), dtype=np.int64), np.arange(len(a)), [], 0, 0
    while len(left):
        at = _places(a[left], b[left], level, len(left))
        alone = np.bincount(at, minlength=len(left) * _ROOM) == 1
        settled = alone[at]
        numbers[left[settled]] = given + np.cumsum(alone)[at[settled]] - 1
        bitmaps.append(np.packbits(alone).tobytes())
        given, left, level = given + int(alone.sum()), left[~settled], level + 1
    return b"".join(bitmaps), numbers


def find(bitmaps: bytes, keys: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of each key among the `keys` that the bitmaps were built for.

    Any other key gets -1 or some key's number, so what is stored under a number has to tell whose it is.
    """
    numbers, left, start, given, level = np.full(len(a), -1, dtype=np.int64), np.arange(len(a)), 0, 0, 0
    while given < keys:
        places = (keys - given) * _ROOM
        alone = np.unpackbits(np.frombuffer(bitmaps, np.uint8, (places + 7) // 8, start), count=places).astype(bool)
        at = _places(a[left], b[left], level, keys - given)
        settled = alone[at]
        numbers[left[settled]] = given + np.cumsum(alone)[at[settled]] - 1
        start, given, left, level = start + (places + 7) // 8, given + int(alone.sum()), left[~settled], level + 1
    return numbers
