"""Pack tokenized documents into training sequences of several context sizes without padding.

Documents give whole windows of the largest context size as long as they can.  What is left opens a
window of the smallest size that holds it, the longest first, and gaps are filled by shorter rests: the
longest that fits, or else a cut one.  The few tokens over at the end make sequences whose lengths are powers of
two.  Every task packs its own documents, so nothing is shuffled; what one batch leaves over goes on to the next.
"""

from __future__ import annotations

import json
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import pyspark.sql.functions as F
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from blockframe.llm.pieces import PATTERN
from blockframe.session import ship_package

CONTEXT_SIZES = (1024, 512, 256, 128)
STEP_TOKENS = 1 << 16


def plan(lengths: list[int], sizes: tuple[int, ...] = CONTEXT_SIZES,
         ended: bool = True) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences as (size, [(document, start, length), ...]) that hold every token once, without gaps.

    Unless the documents have ``ended``, the pieces that fill no sequence are left as one of size 0.
    """
    largest, rests = max(sizes), []
    for k, n in enumerate(lengths):
        for start in range(0, n - largest + 1, largest):
            yield largest, [(k, start, largest)]
        if n % largest:
            rests.append((n % largest, k, n - n % largest))
    rests.sort()
    while rests:
        n, k, start = rests.pop()
        size = min(s for s in sizes if s >= n)
        window, gap = [(k, start, n)], size - n
        while gap and rests:
            fits = bisect_right(rests, (gap, len(lengths), 0))
            n, k, start = rests.pop(fits - 1 if fits else -1)
            if n > gap:
                insort(rests, (n - gap, k, start + gap))
                n = gap
            window.append((k, start, n))
            gap -= n
        if not gap:
            yield size, window
        elif ended:
            yield from _powers_of_two(window, size - gap)
        else:
            yield 0, window


def _powers_of_two(window: list[tuple[int, int, int]], total: int) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    window = window[::-1]
    while total:
        size = 1 << total.bit_length() - 1
        part, gap = [], size
        while gap:
            k, start, n = window.pop()
            if n > gap:
                window.append((k, start + gap, n - gap))
                n = gap
            part.append((k, start, n))
            gap -= n
        yield size, part
        total -= size


@lru_cache(maxsize=1)
def _encoding(tokenizer: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a byte-level tokenizer's JSON description; its special tokens are ordinary text."""
    model = json.loads(tokenizer)["model"]
    # such files write printable Latin-1 characters as themselves, and other bytes as U+0100 and up
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    tokens = [*signs, *("".join(pair).replace(" ", "") for pair in model["merges"])]
    ids = [model["vocab"][x] for x in tokens]
    if any(a >= b for a, b in pairwise(ids[256:])) or max(ids[:256]) > ids[256]:
        raise ValueError("the tokenizer's ids don't follow the order of its merges")
    return tiktoken.Encoding("byte level", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
        bytes(map(signs.__getitem__, x)): i for x, i in zip(tokens, ids)})


def pack(docs: DataFrame, tokenizer_path: str, id: str = "doc_id", text: str = "text", end_id: int = 0,
         sizes: tuple[int, ...] = CONTEXT_SIZES, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    A document is its token ids and ``end_id``; null and empty texts are ``end_id`` alone.
    ``tokenizer_path`` names a byte-level tokenizer's JSON file that splits by the pattern of
    ``pieces``.  Returns the id, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (long), ``context_size`` (int), ``step_group`` (long; sequences of one size that hold
    ``step_tokens`` tokens together) and ``ids`` (binary, little-endian unsigned 32-bit integers).
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    frame = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "context_size", "step_group", "ids"]
    kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, number, groups = _encoding(tokenizer), TaskContext.get().partitionId() << 40, {}
        # parts of documents: id, start, tokens of the whole document, token ids
        held, kind = [], None

        def packed(parts: list[tuple], ended: bool) -> pa.RecordBatch:
            nonlocal held, number
            rows, held = [], []
            for size, window in plan([len(part[3]) // 4 for part in parts], sizes, ended):
                pieces = [(parts[k][0], parts[k][1] + start, parts[k][2], parts[k][3][4 * start:4 * (start + n)]) for k, start, n in window]
                if not size:
                    held = pieces
                    continue
                tokens, group = groups.get(size, (step_tokens, 0))
                if tokens + size > step_tokens:
                    tokens, group = 0, number
                groups[size] = (tokens + size, group)
                offset = 0
                for doc, start, total, ids in pieces:
                    rows.append((doc, start, len(ids) // 4, total, number, offset, size, group, ids))
                    offset += len(ids) // 4
                number += 1
            return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows) if rows else [()] * 9, [kind, *kinds])), names)

        for batch in batches:
            kind = batch["id"].type
            ids = (encoding.encode_to_numpy(x.as_py() or "").astype("<u4").tobytes() + end for x in batch["text"])
            yield packed(held + [(doc, 0, len(x) // 4, x) for doc, x in zip(batch["id"].to_pylist(), ids)], False)
        if held:
            yield packed(held, True)

    kind = frame.schema["id"].dataType.simpleString()
    return frame.mapInArrow(run, f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, "
                                 "context_size int, step_group long, ids binary").withColumnRenamed("id", id)
