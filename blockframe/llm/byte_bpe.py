"""Byte-level byte-pair encoding by a finite-state transducer, and decoding as a stream.

Of all splits of a byte string into tokens, byte-pair encoding gives the one in which every two
neighbours would also come out of encoding just these two.  So each beginning of the string has one
last token, which depends only on the last tokens of a bounded number of shorter beginnings.  A state holds these for as
far back as a token that isn't complete yet may begin, and its arcs are made when a text first needs them.  Tokens are
emitted at the end of each piece of the split pattern, which is as far as the transducer looks ahead.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from blockframe.llm.pieces import PieceEncoder
from blockframe.session import ship_package

_NONE = -1
_NEVER = 1 << 60
_MOST_STATES = 100_000
_BLOCK = 1 << 16


class Transducer:
    """Encodes byte strings by merge ranks, one byte after another."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {i: x for x, i in ranks.items()}
        self._beginnings = {token[:n] for token in ranks for n in range(len(token))}
        self._reset()

    def _reset(self) -> None:
        self._edges: tuple[dict, dict] = {}, {}
        start = (b"", (_NONE,))
        self._states, self._last, self._number, self._arcs = [start], [_NONE], {start: 0}, {}

    def _last_merge(self, data: bytes) -> list[bytes]:
        """Merge the neighbours of lowest rank until two parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at the left (0) or right (1) end of ``token`` while it is merged, each with the rank that ends it."""
        edge = self._edges[side].get(token)
        if edge is None:
            data, ends = self.tokens[token], _NEVER
            edge = [(data, ends)]
            while len(data) > 1:
                ends, data = self.ranks[data], self._last_merge(data)[-side]
                edge.append((data, ends))
            self._edges[side][token] = edge = edge[::-1]
        return edge

    def _can_meet(self, left: int, right: int) -> bool:
        """Whether no merge across the border of two tokens comes before those that complete them."""
        if left == _NONE:
            return True
        ends, starts, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            (a, a_ends), (b, b_ends) = ends[i], starts[j]
            across = self.ranks.get(a + b, _NEVER)
            # of equal ranks the leftmost merges first
            if across < a_ends and across <= b_ends and across != _NEVER:
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _arc(self, state: int, byte: int) -> int:
        recent, lasts = self._states[state]
        recent += bytes([byte])
        for n in range(min(len(recent), len(lasts)), 0, -1):
            token = self.ranks.get(recent[-n:])
            if token is not None and self._can_meet(lasts[-n], token):
                break
        else:
            raise ValueError("the ranks don't form a byte-pair encoding")
        open_ = next(n for n in range(len(recent), -1, -1) if recent[len(recent) - n:] in self._beginnings)
        target = (recent[len(recent) - open_:], (*lasts, token)[-open_ - 1:])
        if target not in self._number:
            self._number[target] = len(self._states)
            self._states.append(target)
            self._last.append(token)
        self._arcs[state << 8 | byte] = self._number[target]
        return self._number[target]

    def encode(self, data: bytes) -> list[int]:
        state, lasts = 0, []
        for byte in data:
            following = self._arcs.get(state << 8 | byte)
            state = self._arc(state, byte) if following is None else following
            lasts.append(self._last[state])
        ids, end = [], len(data)
        while end:
            ids.append(lasts[end - 1])
            end -= len(self.tokens[ids[-1]])
        if len(self._states) > _MOST_STATES:
            self._reset()
        return ids[::-1]


def _ranks(ranks_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}


@lru_cache(maxsize=1)
def _encoder(ranks_file: bytes) -> Callable[[str | None], bytes]:
    transducer = Transducer(_ranks(ranks_file))
    return PieceEncoder(lambda piece: transducer.encode(piece.encode())).encode


@lru_cache(maxsize=1)
def _decoder(ranks_file: bytes) -> Callable[[bytes | None], str]:
    tokens = {i: x for x, i in _ranks(ranks_file).items()}
    return partial(_decoded, [tokens.get(i, b"") for i in range(max(tokens) + 1)])


def _mapped(df: DataFrame, source: str, target: str, kind: str, ranks_path: str, coder: Callable) -> DataFrame:
    """``df`` with the column ``target``, which ``coder(ranks file)`` makes of ``source``."""
    ship_package(df.sparkSession)
    with open(ranks_path, "rb") as f:
        ranks_file = f.read()
    schema = df.drop(target).withColumn(target, F.lit(None).cast(kind)).schema
    arrow = {"binary": pa.binary(), "string": pa.string()}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = coder(ranks_file)
        for batch in batches:
            made = pa.array((each(x.as_py()) for x in batch[source]), arrow)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in schema.names[:-1]), made], schema.names)

    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the text's token ids as little-endian unsigned 32-bit integers (binary).

    ``ranks_path`` names a file of base64 tokens and ranks, which is read where the job is planned
    and sent along.  Strings of special tokens are ordinary text; null texts have no tokens.
    """
    return _mapped(docs, text, ids, "binary", ranks_path, _encoder)


def _decoded(tokens: list[bytes], ids: bytes | None) -> str:
    machine, numbers = codecs.getincrementaldecoder("utf-8")("replace"), np.frombuffer(ids or b"", "<u4")
    blocks = (b"".join(map(tokens.__getitem__, numbers[i:i + _BLOCK].tolist())) for i in range(0, len(numbers), _BLOCK))
    return "".join(map(machine.decode, blocks)) + machine.decode(b"", True)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for; a character may span tokens, and broken ones become U+FFFD."""
    return _mapped(encoded, ids, text, "string", ranks_path, _decoder)
