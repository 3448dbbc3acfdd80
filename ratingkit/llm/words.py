"""Hashes of words and word windows, computed on the UTF-8 bytes of whole texts."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def hashes(parts: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` neighbouring values; empty if there are fewer."""
    n = len(values) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for j in range(size):
        out = (out ^ values[j : j + n]) * _STEP
        out ^= out >> _SHIFT
    return out


def shingles(text: bytes | None, size: int = 5) -> np.ndarray:
    """The sorted set of hashed word shingles of a text.

    Words are runs of characters other than space and the control characters
    9 to 13; A-Z count as a-z.  A text of fewer than ``size`` words is one
    shingle; a text without words has none.
    """
    words = hashes((text or b"").lower().split())
    return np.unique(windows(words, min(size, len(words)))) if len(words) else words
