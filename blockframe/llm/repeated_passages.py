"""Remove passages that occur earlier in the corpus, byte by byte.

Every 100-byte string of a text that also starts earlier (in a document of smaller id, or earlier in
the same one) is removed; overlapping ones merge.  The work is that of a sorted suffix array cut at
100 bytes, induced from a sample of suffixes instead of sorting them all:

1. Each 100-byte window names one *sampled* suffix inside it, the one whose first bytes hash lowest.
   Equal windows name the same suffix at the same offset, so only about one suffix in thirty is sorted.
2. Suffix tuples (first bytes, surroundings, document) are dealt out by range and sorted there.
   Equal surroundings settle all windows that name the suffix at once.
3. Windows between a shared beginning and differing surroundings are induced from their own bytes,
   in a second, much smaller exchange of the same kind.

Texts are shuffled once; each task holds one shard of documents, never a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from blockframe.llm.questions import BLOCKS, answered, ask, heard, with_shard
from blockframe.llm.rolling import SubstringHashes, mix
from blockframe.session import ship_package

LENGTH = 100
_BEGINNING = 44
_STEP = 1 << 19
_LAST = np.uint64(2**64 - 1)
_NEW, _SEEN, _MIXED = 0, 1, 2


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, _LAST)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:count], left[width - 1:width - 1 + count])


class _Shard:
    """The texts of one shard, laid end to end in document order."""

    def __init__(self, docs: pa.Table, length: int):
        order = pc.sort_indices(docs, sort_keys=[("id", "ascending"), ("text", "ascending")])
        self.docs, self.length = docs.take(order), length
        texts = pc.fill_null(self.docs["text"], "").cast(pa.large_string()).combine_chunks()
        cuts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[cuts[0]:cuts[-1]]
        self.starts, self.ends = cuts[:-1] - cuts[0], cuts[1:] - cuts[0]
        ids = pc.fill_null(self.docs["id"], 2**63 - 1).to_numpy().astype(np.int64)
        self.ids = ids.view(np.uint64) ^ np.uint64(1 << 63)  # keeps the order of signed numbers

    def _steps(self) -> Iterator[tuple[int, np.ndarray]]:
        """Starts of the buffer's stretches, with the bytes of all windows that start there."""
        for at in range(0, max(0, len(self.data) - self.length + 1), _STEP):
            yield at, self.data[at:at + _STEP + self.length - 1]

    def _whole(self, at: int, count: int) -> np.ndarray:
        """Which of the ``count`` windows from ``at`` on lie inside one document."""
        inside = np.ones(count, bool)
        for k in range(np.searchsorted(self.ends, at, "right"), len(self.ends)):
            end = self.ends[k]
            start = max(self.starts[k], end - self.length + 1)
            if start >= at + count:
                break
            inside[max(0, start - at):end - at] = False
        return inside

    def runs(self) -> tuple[np.ndarray, ...]:
        """First and last start of the windows that name one suffix; hashes of its beginning and surroundings."""
        found = []
        for at, data in self._steps():
            first, second = SubstringHashes(data), SubstringHashes(data, 1)
            begins = first.of_length(_BEGINNING)
            place = np.arange(len(begins), dtype=np.uint64)
            named = _lowest(begins & np.uint64(0xFFFFFFFF00000000) | place, self.length - _BEGINNING + 1)
            named = (named & np.uint64(0xFFFFFFFF)).astype(np.int64)
            inside = self._whole(at, len(named))
            new = np.ones(len(named) + 1, bool)
            new[1:-1] = (named[1:] != named[:-1]) | ~inside[1:] | ~inside[:-1]
            start, last = np.flatnonzero(new[:-1] & inside), np.flatnonzero(new[1:] & inside)
            suffix = named[start]
            shape = ((suffix - start) << 32 | (last - start)).astype(np.uint64)
            # the lowest hashes were chosen, so they are spread again
            found.append((start + at, last + at, mix(begins[suffix]), mix(second(start, last + self.length) ^ mix(shape))))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2

    def windows(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of each window, by ascending start."""
        found = [(np.zeros(0, np.uint64),) * 2]
        for at, data in self._steps():
            own = starts[np.searchsorted(starts, at):np.searchsorted(starts, at + _STEP)] - at
            if len(own):
                found.append(tuple(SubstringHashes(data, k)(own, own + self.length) for k in (0, 1)))
        return tuple(map(np.concatenate, zip(*found)))

    def document(self, starts: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.ends, starts, "right")] if len(starts) else np.zeros(0, np.uint64)


def _first_of_each(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first of all equal pairs, in the pairs' order, and which positions these are."""
    order = np.lexsort((b, a))
    new = np.ones(len(order), bool)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    first = order[new]
    is_first = np.zeros(len(order), bool)
    is_first[first] = True
    return first, is_first


def _sorted_tuples(begins: np.ndarray, around: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Whether each suffix tuple is the first of its kind, and if so, whether others begin like it."""
    order = np.lexsort((document, around, begins))
    a, b = begins[order], around[order]
    same_a = np.zeros(len(a) + 1, bool)
    same_a[1:-1] = a[1:] == a[:-1]
    same_b = same_a[:-1].copy()
    same_b[1:] &= b[1:] == b[:-1]
    group = np.cumsum(~same_a[:-1]) - 1
    kinds = np.bincount(group, weights=~same_b)
    said = np.empty(len(a), np.uint8)
    said[order] = np.where(same_b, _SEEN, np.where(kinds[group] > 1, _MIXED, _NEW))
    return said


def _settle(shard: _Shard, answers: pa.Table) -> tuple[np.ndarray, ...]:
    """Runs that repeat as a whole, and starts of the windows that need a look of their own."""
    start, last, begins, around = shard.runs()
    first, is_first = _first_of_each(begins, around)
    said = np.full(len(start), _SEEN, np.uint8)
    said[first] = heard(answers, 1, np.uint8)
    mixed = said == _MIXED
    counts = (last - start + 1)[mixed]
    skip = np.repeat(np.cumsum(counts) - counts, counts)
    own = np.repeat(start[mixed], counts) + np.arange(counts.sum()) - skip
    return start[said == _SEEN], last[said == _SEEN], own


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   as_text: bool = False) -> DataFrame:
    """Each row of ``docs`` but for its text as struct ``row``, with what is left of the text.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (long; spans are maximal) and ``kept``: binary, UTF-8
    but for characters that a span cuts, or with ``as_text`` a string without those.  Null texts count as empty; texts under ``length`` bytes
    never lose any.  Rows with a null id come after all others; rows of equal id are ordered by text,
    and of rows alike in both the second repeats the first.
    """
    if length <= _BEGINNING:
        raise ValueError(f"length must be over {_BEGINNING} bytes")
    ship_package(docs.sparkSession)
    frame = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"),
                        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"))
    frame, n = with_shard(frame, F.col("id"))

    def suffixes(docs: pa.Table) -> pa.Table:
        shard = _Shard(docs, length)
        start, _, begins, around = shard.runs()
        first, _ = _first_of_each(begins, around)
        return ask(docs["shard"][0].as_py(), n, 1, begins[first], around[first], shard.document(start[first]))

    def induced(docs: pa.Table, answers: pa.Table) -> pa.Table:
        shard = _Shard(docs, length)
        *_, own = _settle(shard, answers)
        a, b = shard.windows(own)
        first, _ = _first_of_each(a, b)
        number = docs["shard"][0].as_py() if docs.num_rows else 0
        return ask(number, n, 2, a[first], b[first], shard.document(own[first]))

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        shard = _Shard(docs, length)
        start, last, own = _settle(shard, answers)
        a, b = shard.windows(own)
        first, _ = _first_of_each(a, b)
        seen = np.ones(len(own), bool)
        seen[first] = heard(answers, 2, np.uint8) == _SEEN
        change = np.zeros(len(shard.data) + 1, np.int32)
        np.add.at(change, np.concatenate([start, own[seen]]), 1)
        np.add.at(change, np.concatenate([last, own[seen]]) + length, -1)
        gone = np.cumsum(change[:-1], out=change[:-1]) > 0
        kept, removed, spans = [], [], []
        for start, end in zip(shard.starts, shard.ends):
            mask = gone[start:end]
            removed.append(int(mask.sum()))
            spans.append(int(np.count_nonzero(mask[1:] & ~mask[:-1]) + mask[:1].sum()))
            left = shard.data[start:end][~mask].tobytes()
            kept.append(left.decode(errors="ignore") if as_text else left)
        return pa.table({"row": shard.docs["row"], "n_bytes": shard.ends - shard.starts, "n_removed": pa.array(removed, pa.int64()),
                         "n_spans": pa.array(spans, pa.int64()),
                         "kept": pa.array(kept, pa.string() if as_text else pa.binary())})

    shards = frame.groupBy("shard")
    sampled = answered(shards.applyInArrow(suffixes, BLOCKS), 3, _sorted_tuples)
    single = answered(shards.cogroup(sampled.groupBy("shard")).applyInArrow(induced, BLOCKS), 3, _sorted_tuples)
    out = T.StructType([frame.schema["row"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add(
        "kept", "string" if as_text else "binary")
    return shards.cogroup(sampled.union(single).groupBy("shard")).applyInArrow(cut, out)
