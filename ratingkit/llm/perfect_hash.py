"""Minimal perfect hashing: numbers from 0 without gaps for a fixed set of keys.

The keys are hashed into a bit array of twice their number.  Those that have a
place for themselves set its bit; the others go on to the next, smaller array.
A key's number is the count of set bits before its own, so the function takes
a few bits for each key and holds no key itself.
"""

from __future__ import annotations

import numpy as np

_STEP, _SHIFT = np.uint64(0xD6E8FEB86659FD93), np.uint64(32)


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(level + 1)) * _STEP
    mixed = (mixed ^ (mixed >> _SHIFT)) * _STEP
    return mixed ^ (mixed >> _SHIFT)


class PerfectHash:
    """Numbers for the distinct 64-bit ``keys``; other keys get -1 or any number."""

    def __init__(self, keys: np.ndarray):
        left, self._sizes, arrays = keys.astype(np.uint64), [], []
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            place = _mix(left, len(self._sizes)) % np.uint64(size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            self._sizes.append(size)
            arrays.append(alone)
            left = left[~alone[place.astype(np.int64)]]
        bits = np.packbits(np.concatenate(arrays), bitorder="little") if arrays else np.empty(0, np.uint8)
        self._words = bits.view("<u8")
        self._before = np.cumsum(np.append(0, np.bitwise_count(self._words))).astype(np.int64)

    def __len__(self) -> int:
        return int(self._before[-1])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64)
        numbers, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self._sizes):
            place = _mix(keys[left], level) % np.uint64(size) + np.uint64(start)
            word, bit = self._words[(place >> np.uint64(6)).astype(np.int64)], place & np.uint64(63)
            there = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            numbers[left[there]] = (self._before[(place >> np.uint64(6)).astype(np.int64)] + below)[there]
            left, start = left[~there], start + size
        return numbers
