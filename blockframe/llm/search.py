"""Ranked search for a set of query texts, which scores equal bags of words once.

Only words of the queries can add to a score.  Restricted to these, many documents have the same counts of
words, and with the same length norm also the same score for every query.  Such documents form a class, found by
the hash of their counts and then by the counts themselves.  Each class is scored once, and its members
follow each other by id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window
from pyspark.sql.types import Row

from blockframe.llm.shared import stored
from blockframe.session import ship_package

#: Query texts are taken in blocks of about this many bytes and texts at most, as every task holds a table of their words.
BLOCK_BYTES, BLOCK_TEXTS = 1 << 17, 512
#: Length norm of a document: NORM - SLOPE percent, and SLOPE percent of its length by the average one.
NORM, SLOPE = 100, 75
_DENSE = 1 << 22
#: Everything that ends a word becomes a space, and A to Z become small letters; bytes of other scripts stay.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_ENTRY = np.dtype([("word", "<u4"), ("count", "<u4")])
_BEST = "item int, id long, score long"


def words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII, in UTF-8."""
    return (text or b"").translate(_LETTERS).split()


def _bags(vocabulary: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The number of words of each text, and how often it has each word of the vocabulary."""
    def bag(found: list[bytes]) -> bytes:
        known = sorted(Counter(filter(None, map(vocabulary.get, found))).items())
        return np.array(known, _ENTRY).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, bags = [], []
            for text in batch["text"]:
                found = words(text.as_py())
                lengths.append(len(found))
                bags.append(bag(found))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())], ["id", "n", "bag"])
    return run


def _holders(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """In how many bags each word is, summed over a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["bag"].to_pylist()), _ENTRY)["word"], minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["word", "held"])
    return run


def _best(found: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` highest scores of each item, equal ones by ascending id."""
    found = found[np.lexsort((found["id"], -found["score"], found["item"]))]
    starts = np.searchsorted(found["item"], found["item"])
    return found[np.arange(len(found)) - starts < top]


def _scorer(weights: np.ndarray, cells: np.ndarray, items: int, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best members of classes for each item; ``cells`` holds words, items and how often the item has the word."""
    # doubles hold these sums exactly unless a query has very many words
    highest = int(cells[2].sum()) * int(weights.max(initial=0)) * 10**6
    kind, rows = np.float64 if highest < 1 << 53 else np.int64, max(1, _DENSE // len(weights))

    def scored(part: pa.RecordBatch, wanted: np.ndarray) -> np.ndarray:
        bags = part["bag"].to_pylist()
        entries = np.frombuffer(b"".join(bags), _ENTRY)
        row = np.repeat(np.arange(len(bags)), [len(b) // _ENTRY.itemsize for b in bags])
        count, norm = entries["count"].astype(np.int64), part["norm"].to_numpy()[row]
        dense = np.zeros((len(bags), len(weights)), kind)
        dense[row, entries["word"]] = weights[entries["word"]] * (10**9 * count // (1000 * count + 8 * norm))
        scores = (dense @ wanted).astype(np.int64)
        least = np.partition(scores, -top, 0)[-top] if len(scores) > top else np.zeros(scores.shape[1], np.int64)
        at, item = np.nonzero((scores >= least) & (scores > 0))
        members = part["ids"]
        starts, ids = members.offsets.to_numpy(), members.values.to_numpy()
        sizes = np.diff(starts)[at]
        each = np.repeat(starts[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        found = np.empty(len(each), [("item", "i4"), ("id", "i8"), ("score", "i8")])
        found["item"], found["id"], found["score"] = np.repeat(item, sizes), ids[each], np.repeat(scores[at, item], sizes)
        return _best(found, top)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, wanted = None, np.zeros((len(weights), items), kind)
        wanted[cells[0], cells[1]] = cells[2]
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                found = scored(batch.slice(i, rows), wanted)
                best = found if best is None else _best(np.concatenate([best, found]), top)
        if best is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(best[c])) for c in ("item", "id", "score")], ["item", "id", "score"])
    return run


def _search_block(texts: DataFrame, items: list[Row], top: int) -> DataFrame:
    """``item`` (its place in ``items``), ``id``, ``score`` and ``rank`` for query texts whose words fit into memory."""
    spark = texts.sparkSession
    counts = [Counter(words(item["text"])) for item in items]
    # numbers start at 1, so that no word's number counts as missing
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*counts)), 1)}
    size, nothing = len(vocabulary) + 1, spark.createDataFrame([], f"{_BEST}, rank int")
    if not vocabulary:
        return nothing
    bags = stored(texts.mapInArrow(_bags(vocabulary), "id long, n long, bag binary"), "bags").where("n > 0")
    n_documents, n_words = bags.agg(F.count("*"), F.sum("n")).first()
    if not n_documents:
        return nothing
    held = dict(bags.select("bag").mapInArrow(_holders(size), "word int, held long").groupBy("word").agg(F.sum("held")).collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(size)], np.int64)
    cells = np.array([(vocabulary[word], i, n) for i, count in enumerate(counts) for word, n in count.items()], np.int64).T

    norm = F.expr(f"{NORM - SLOPE} + ({SLOPE} * n * {n_documents}L) div {n_words}L")
    alike = ["hash", "norm", "bag"]
    # each class needs only as many members as a query can return, whatever its size
    members = bags.where((F.octet_length("bag") > 0) & F.col("id").isNotNull()).select("id", F.xxhash64("bag").alias("hash"), norm.alias("norm"), "bag").withColumn(
        "place", F.row_number().over(Window.partitionBy(*alike).orderBy("id"))).where(F.col("place") <= top)
    classes = members.groupBy(*alike).agg(F.collect_list("id").alias("ids"))
    best = classes.select("norm", "bag", "ids").mapInArrow(_scorer(weights, cells, len(items), top), _BEST)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = 10, id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents for each query text: ``item_id``, ``rank`` (from 1), ``id`` and ``score`` (above 0).

    A word's weight falls with the number of documents that have it, and what its repeats add levels off, sooner in
    short documents.  All arithmetic is on whole numbers, so ranks don't depend on how rows are dealt out.  Equal
    scores rank by ascending id.

    Ids of documents are whole numbers.  Documents without an id count as part of the corpus but can't be found.
    Each row of a repeated document is found by itself; repeated query rows count once.  Null texts have no words, and a query
    without any finds nothing.
    """
    ship_package(docs.sparkSession)
    named = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    texts = docs.select(F.col(f"`{id}`").cast("long").alias("id"), named.alias("text"))
    queries = items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").cast("binary").alias("text")).distinct()
    size, number = queries.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0)), F.count("*")).first()
    blocks, found = 1 + max(size // BLOCK_BYTES, number // BLOCK_TEXTS), []
    names_type = f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}"
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame([(i, q["item_id"]) for i, q in enumerate(own)], names_type)
        found.append(_search_block(texts, own, top).join(names, "item").select("item_id", "rank", "id", "score"))
    return reduce(DataFrame.unionAll, found)
