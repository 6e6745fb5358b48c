"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

Distinct fingerprints are dealt into tiles by the population counts of their four quarters.  Two
fingerprints within the radius lie in tiles whose counts differ by no more than the radius in all,
so only such tiles meet; inside them, exclusive-or and bit counts compare every pair exactly.  Large
tiles are cut into blocks, and each pair of blocks is a task's work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
import xxhash
from pyspark.sql import Column, DataFrame

from blockframe.llm.components import components
from blockframe.llm.shared import stored
from blockframe.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_QUARTERS = 4
_MOST_IN_BLOCK = 1 << 17
_ROWS, _COLUMNS = 512, 1 << 14


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, shingles)), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, id: str = "doc_id", text: str = "text",
                     shingle_words: int = SHINGLE_WORDS, keep_rows: bool = False) -> DataFrame:
    """``id`` and ``fingerprint`` (long) of each text, and with ``keep_rows`` the row as a struct.

    A bit is 1 if set in over half of the XXH64 hashes of the text's word shingles, repeats included
    (A-Z in lower case).  Shorter texts are one shingle; texts without words, null ones too, get 0.
    """
    frame = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"),
                        *([F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if keep_rows else []))
    kept = [c for c in frame.columns if keep_rows and c == "row" or c == "id"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array((_fingerprint(x.as_py(), shingle_words) for x in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), prints], [*kept, "fingerprint"])

    ship_package(docs.sparkSession)
    return frame.mapInArrow(add, frame.select(*kept, F.lit(0).cast("long").alias("fingerprint")).schema)


def _tile(quarters: list[Column]) -> Column:
    return sum((q * 32**i for i, q in enumerate(quarters)), F.lit(0))


def _links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Enough pairs ``a``, ``b`` within the distance to connect all that such pairs connect."""
    steps = [s for s in product(range(-max_distance, max_distance + 1), repeat=_QUARTERS)
             if sum(map(abs, s)) <= max_distance and s >= (0,) * _QUARTERS]
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(65535))) + max_distance
                for i in range(_QUARTERS)]
    tiles = F.array(*[F.struct(_tile([q + d for q, d in zip(quarters, s)]).alias("tile"), F.lit(not any(s)).alias("own"))
                      for s in steps])

    def compare(cell: pa.Table) -> pa.Table:
        own, left = cell["own"].to_numpy(), cell["left"].to_numpy()
        prints = cell["fingerprint"].to_numpy().view(np.uint64)[np.lexsort((~own, ~left))]
        own_left, all_left = int((own & left).sum()), int(left.sum())
        n, own_right = len(prints), all_left + int((own & ~left).sum())
        # guests meet each other in the tile that one of them is at home in
        ranges = [(0, own_left, all_left, n), (own_left, all_left, all_left, own_right)] if all_left < n else [(0, own_left, 0, n)]
        root = list(range(n))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        found = []
        for first, last, start, stop in ranges:
            for i in range(first, last, _ROWS):
                rows = prints[i:min(i + _ROWS, last), None]
                for j in range(max(i, start), stop, _COLUMNS):
                    near = np.bitwise_count(rows ^ prints[None, j:min(j + _COLUMNS, stop)]) <= max_distance
                    for a, b in zip(*np.nonzero(near)):
                        if (x := find(i + a)) != (y := find(j + b)):
                            root[y] = x
                            found.append((i + a, j + b))
        a, b = np.array(found, int).reshape(-1, 2).T
        return pa.table({"a": prints[a].view(np.int64), "b": prints[b].view(np.int64)})

    tiled = prints.select("fingerprint", F.inline(tiles))
    # population counts of four quarters give at most 21**4 tiles, however many fingerprints there are
    blocks = tiled.groupBy("tile").agg(F.ceil(F.count("*") / _MOST_IN_BLOCK).alias("blocks"), F.max("own").alias("met"))
    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    cells = tiled.join(F.broadcast(blocks.filter("met")), "tile").select(
        "tile", "fingerprint", "own", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return cells.select("fingerprint", "own", "tile", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"),
                        (F.col("block") <= F.col("other")).alias("left")).groupBy("tile", "row", "column").applyInArrow(compare, "a long, b long")


def groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint``, ``component`` (a fingerprint that names it) and ``component_id``.

    ``prints`` has ``id`` and ``fingerprint``; ``component_id`` is the least id that links reach,
    null if all of the component's ids are.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "simhash_distinct")
    roots = components(_links(distinct.select("fingerprint"), max_distance))
    named = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "id", F.coalesce("root", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return named.drop("id").join(least, "component")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``."""
    prints = stored(with_fingerprint(docs, id, text, shingle_words), "simhash")
    return prints.join(groups(prints, max_distance), "fingerprint").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
             max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that of the least id.

    Null ids come last, and of repeated rows with that id exactly one stays.
    """
    rows = stored(with_fingerprint(docs, id, text, shingle_words, keep_rows=True)
                  .withColumn("place", F.monotonically_increasing_id()), "simhash_rows")
    best = rows.join(groups(rows, max_distance), "fingerprint").groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "place")).alias("best")).select("best.place")
    return rows.join(best, "place", "left_semi").select("row.*")
