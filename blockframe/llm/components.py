"""Connected components of a graph given as pairs of 64-bit nodes, as repeated joins."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from blockframe.llm.shared import stored


def _linked_to_least(pairs: DataFrame) -> DataFrame:
    """For each node and its neighbours, link the neighbours to the least of them all."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    joined = pairs.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component), for each node of columns ``a``, ``b``.

    Alternates between linking larger and smaller neighbours to the least one until only stars are
    left, which takes about as many rounds as the longest chain has binary digits.  Every round is
    stored, so no round repeats an earlier one.
    """
    larger = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    edges, before = stored(larger(pairs).distinct(), "component_edges"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = larger(_linked_to_least(both)).distinct()
        small = _linked_to_least(large).union(large.groupBy("a").agg(F.min("b").alias("b")))
        edges = stored(larger(small).distinct(), "component_edges")
