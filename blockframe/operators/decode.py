"""Turn event layouts into one projection over a whole log table.

The input is a table of *prepared logs* (see ``logs.prepare``): position,
emitter, transaction, ``topic0``..``topic3`` and ``data``, all lower case.
Each layout becomes one filter and projection of built-in expressions, so a
log table of any size is decoded in narrow stages with no Python code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from blockframe.functions import words as W
from blockframe.operators.layouts import Layout

KEY_COLUMNS = ("height", "block_index", "contract", "tx_hash")


def _source(source: str) -> tuple[Column, Column]:
    """(hex word, present) for a field source such as ``t1`` or ``w3``."""
    if source.startswith("t"):
        topic = F.col(f"topic{int(source[1:])}")
        return W.topic_word(topic), topic.isNotNull()
    index = int(source[1:])
    return W.word(F.col("data"), index), W.has_word(F.col("data"), index)


def _kind(kind: str, h: Column) -> tuple[Column, Column]:
    """(valid, value) of one field kind applied to a hex word."""
    if kind == "address":
        return W.address_ok(h), W.address(h)
    if kind == "u32":
        return W.uint_ok(h, 32), W.uint_to_long(h, 32)
    if kind == "u63":
        return W.uint63_ok(h), W.uint_to_long(h, 63)
    if kind == "u128":
        return W.uint_ok(h, 128), W.uint_to_double(h)
    if kind == "u256":
        return W.is_word(h), W.uint_to_double(h)
    if kind == "i128":
        return W.int_ok(h, 128), W.int_to_double(h)
    if kind == "-i128":
        return W.int_ok(h, 128), W.negate(W.int_to_double(h))
    if kind == "i32":
        return W.int_ok(h, 32), W.int_to_int(h)
    if kind == "x96":
        return W.is_word(h), W.x96_to_double(h)
    if kind == "e18s":
        return W.is_word(h), W.fixed18(W.int_to_double(h))
    if kind == "e18u":
        return W.is_word(h), W.fixed18(W.uint_to_double(h))
    if kind == "zero_in":
        first = W.topic_word(F.col("topic1"))
        return W.uint_ok(h, 128), F.when(W.address(first) == F.lit(W.ZERO_ADDRESS), W.uint_to_double(h))
    if kind == "zero_out":
        second = W.topic_word(F.col("topic2"))
        return W.uint_ok(h, 128), F.when(W.address(second) == F.lit(W.ZERO_ADDRESS), W.uint_to_double(h))
    raise ValueError(f"unknown field kind {kind!r}")


@lru_cache(maxsize=None)
def _field(source: str, kind: str) -> tuple[Column, Column]:
    """(valid, value) of a field; kept, as layouts share fields and long expressions take long to build."""
    h, present = _source(source)
    ok, value = _kind(kind, h)
    return present & ok, value


def layout_ok(layout: Layout) -> Column:
    """True when every topic and word the layout reads is present and valid."""
    ok = F.lit(True)
    for _, source, kind in layout.fields:
        ok = ok & _field(source, kind)[0]
    for source, kind in layout.checks:
        ok = ok & _field(source, kind)[0]
    return ok


def _case(layouts: Sequence[Layout], per_layout: dict[str, Column]) -> Column:
    expr = None
    topic0 = F.col("topic0")
    for layout in layouts:
        if layout.action not in per_layout:
            continue
        value = per_layout[layout.action]
        expr = F.when(topic0 == F.lit(layout.topic0), value) if expr is None else \
            expr.when(topic0 == F.lit(layout.topic0), value)
    return expr


def known(layouts: Sequence[Layout]) -> Column:
    """True when topic 0 names one of the layouts."""
    return F.col("topic0").isin([layout.topic0 for layout in layouts])


def decodable(layouts: Sequence[Layout]) -> Column:
    """True when the log's layout decodes; false for unknown topics."""
    expr = _case(layouts, {layout.action: layout_ok(layout) for layout in layouts})
    return F.coalesce(expr, F.lit(False))


def decode_events(logs: DataFrame, layouts: Sequence[Layout],
                  columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Decode the logs whose topic names a layout and which decode cleanly.

    Each layout is a small filter and projection of its own; the branches
    are unioned.  The branches share the upstream shuffle (Spark reuses the
    exchange), and each stays well inside whole-stage codegen limits.
    """
    parts = []
    for layout in layouts:
        fields = {column: (source, kind) for column, source, kind in layout.fields}
        out = [F.col(c) for c in KEY_COLUMNS]
        for name, dtype in columns:
            if name == "action":
                expr = F.lit(layout.action)
            elif name in fields:
                expr = _field(*fields[name])[1]
            else:
                expr = F.lit(None)
            out.append(expr.cast(dtype).alias(name))
        rows = logs.where((F.col("topic0") == F.lit(layout.topic0)) & layout_ok(layout))
        parts.append(rows.select(*out))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
