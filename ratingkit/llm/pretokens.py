"""Encoding texts by their distinct pre-tokens.

A byte-level vocabulary encodes every match of its split pattern on its own,
so each distinct match needs to be encoded once and is looked up after that.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex

#: The pattern that byte-level vocabularies of this family are used with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pre-tokens remembered by a worker before it starts afresh.
REMEMBERED = 600_000

#: What the pattern comes to in ASCII texts, which are split faster without character properties.
_ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""

_split = regex.compile(SPLIT_PATTERN).findall
_split_ascii = re.compile(_ASCII_PATTERN, re.ASCII).findall


class _Known(dict):
    """The ids of pre-tokens as bytes, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = array("i", self._encode(piece)).tobytes()
        return ids


class PretokenEncoder:
    """Token ids of texts, given a function that encodes one pre-token."""

    def __init__(self, encode: Callable[[str], list[int]], remembered: int = REMEMBERED):
        self._known, self._remembered = _Known(encode), remembered

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        if len(self._known) > self._remembered:
            self._known.clear()
        ids = self._known.__getitem__
        found = [b"".join(map(ids, (_split_ascii if text.isascii() else _split)(text))) for text in texts]
        return np.frombuffer(b"".join(found), np.int32), np.array([len(x) // 4 for x in found], np.int64)


def id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow column with one list of ids for each count."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
