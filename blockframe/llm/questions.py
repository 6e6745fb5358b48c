"""Look up facts about the whole corpus for one shard of documents at a time.

Each shard of documents sends its distinct keys, sorted and packed into one block of bytes per
key range; the task that owns a range sees what all shards sent and answers each block with a block
of the same order.  A shard thus learns what it needs about the corpus without ever holding the
corpus's own table, a frequent key costs one entry per shard, and no row is made per key.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from blockframe.llm.shared import partitions

BLOCKS = "shard int, range int, level int, data binary"
_ARROW = pa.schema([("shard", pa.int32()), ("range", pa.int32()), ("level", pa.int32()), ("data", pa.binary())])


#: Shards per piece of a shuffle; smaller shards need less memory in a task and even out its work.
_FINER = 4


#: Bytes of text that a shard has on average at least.  Blocks are as many as shards times key ranges, so
#: little text dealt into many pieces would make more blocks than they hold keys.
LEAST_BYTES = 1 << 20


def with_shard(df: DataFrame, key: Column, text: str = "text") -> tuple[DataFrame, int]:
    """``df`` with the column ``shard``, which rows of equal ``key`` share, and the number of key ranges to use.

    Reads ``text`` once to learn its size.
    """
    n, size = partitions(df.sparkSession), df.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    most = 1 + size // LEAST_BYTES
    return df.withColumn("shard", F.pmod(F.xxhash64(key), F.lit(min(_FINER * n, most))).cast("int")), min(n, most)


def _packed(keys: np.ndarray, facts: list[np.ndarray]) -> bytes:
    """Steps between keys, and facts, with bytes of equal weight side by side, which compresses well."""
    return np.stack([np.diff(keys, prepend=np.zeros(1, np.uint64)), *facts]).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    numbers = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).reshape(columns, -1)
    np.cumsum(numbers[0], out=numbers[0])
    return numbers


def ask(shard: int, ranges: int, level: int, keys: np.ndarray, *facts: np.ndarray) -> pa.Table:
    """Blocks of sorted 64-bit ``keys`` with 64-bit ``facts`` about each, one block per key range."""
    cuts = np.searchsorted(keys, np.array([(i << 64) // ranges for i in range(ranges)], np.uint64))
    pieces = list(zip(cuts, [*cuts[1:], len(keys)]))
    full = [i for i, (a, b) in enumerate(pieces) if a < b]
    data = [_packed(keys[a:b], [x[a:b] for x in facts]) for a, b in pieces if a < b]
    return pa.table([pa.array([shard] * len(full), pa.int32()), pa.array(full, pa.int32()),
                     pa.array([level] * len(full), pa.int32()), pa.array(data, pa.binary())],
                    schema=_ARROW)


def asked(blocks: pa.Table, columns: int) -> list[np.ndarray]:
    """The keys and facts of each block."""
    return [_unpacked(x.as_py(), columns) for x in blocks["data"]]


def answered(questions: DataFrame, columns: int, answer: Callable[..., np.ndarray]) -> DataFrame:
    """Answer all blocks: ``answer`` gets ``columns`` 64-bit arrays of one range and returns one array."""

    def reply(blocks: pa.Table) -> pa.Table:
        parts = asked(blocks, columns)
        said = answer(*np.concatenate(parts, axis=1))
        ends = np.cumsum([x.shape[1] for x in parts])
        data = [x.tobytes() for x in np.split(said, ends[:-1])]
        return blocks.set_column(3, "data", pa.array(data, pa.binary())).cast(_ARROW)

    return questions.groupBy("range").applyInArrow(reply, BLOCKS)


def heard(answers: pa.Table, level: int, kind: type) -> np.ndarray:
    """The answers of one level in the order of the keys that the shard sent."""
    rows = sorted((r["range"], r["data"]) for r in answers.to_pylist() if r["level"] == level)
    return np.frombuffer(b"".join(x for _, x in rows), kind)
