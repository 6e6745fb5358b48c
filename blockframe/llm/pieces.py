"""Splitting texts into the pieces that byte-level tokenizers encode one by one."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import regex

#: The split pattern of the GPT-2 family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MOST_KEPT = 200_000


def packed(ids: Iterable[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.fromiter(ids, "<u4").tobytes()


class PieceEncoder(dict):
    """Encodes texts piece by piece and remembers the ids of pieces it has met."""

    def __init__(self, encode: Callable[[str], Iterable[int]]):
        self._encode, self._split = encode, regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        ids = packed(self._encode(piece))
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > _MOST_KEPT:
            self.clear()
        return b"".join(map(self.__getitem__, self._split(text or "")))
