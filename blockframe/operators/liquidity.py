"""Liquidity of concentrated pools: over time, and over the price range."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from blockframe.operators import scan


def pool_block_state(events: DataFrame, segment_size: int = scan.DEFAULT_SEGMENT) -> DataFrame:
    """One state row per (pool, height) with any event.

    ``events`` are decoded pool events with ``depth``, the active liquidity that a swap leaves.  ``sqrt_price`` and
    ``tick`` are those of the last swap or initialization.  An initialization sets ``liquidity`` to 0 and a swap to its
    depth; between them, mints and burns count if their range holds the current tick.  All three are null before
    the first of these events.  ``amount0_in`` and ``amount1_in`` are the height's net flows; tokens count as
    withdrawn when liquidity is burned, not when they are collected.

    A running count of swaps and initializations tells which of them an event follows.  Liquidity is then a running sum
    per such stretch, and both are split by height segment, so that neither a busy pool nor a long stretch
    sits in one task.
    """
    sets = F.col("action").isin("Swap", "Initialize")
    moves = F.col("action").isin("Mint", "Burn")
    segment = scan.segment_of(F.col("height"), segment_size).alias("segment")
    rows = events.select(
        "contract", "height", F.coalesce("block_index", F.lit(-1)).alias("block_index"), segment, sets.cast("int").alias("reset"),
        F.when(sets, F.struct(F.col("price").alias("sqrt_price"), F.col("tick_lower").alias("tick"))).alias("set_price"),
        F.when(F.col("action") == "Initialize", 0.0).when(sets, F.col("depth")).alias("set_depth"),
        F.when(moves, F.struct("tick_lower", "tick_upper", "value")).alias("range"),
        *[F.when(sets | moves, F.col(c)).alias(c) for c in ("amount0", "amount1")])
    placed = scan.running(rows, ["contract"], ["height", "block_index"], [("stretch", "sum", "reset"), ("now", "last", "set_price")])
    held = (F.col("range.tick_lower") <= F.col("now.tick")) & (F.col("now.tick") < F.col("range.tick_upper"))
    change = F.when(F.col("stretch") > 0, F.coalesce("set_depth", F.when(held, F.col("range.value")), F.lit(0.0)))
    parts = placed.groupBy("contract", "stretch", "height", "segment").agg(
        F.sum(change).alias("change"), F.max_by("now", "block_index").alias("now"),
        *[F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in ("amount0", "amount1")])
    summed = scan.running(parts, ["contract", "stretch"], ["height"], [("liquidity", "sum", "change")])
    return summed.groupBy("contract", "height").agg(
        F.max_by("now", "stretch").alias("now"), F.max_by("liquidity", "stretch").alias("liquidity"),
        F.sum("amount0").alias("amount0_in"), F.sum("amount1").alias("amount1_in")).select(
        "contract", "height", "now.sqrt_price", "now.tick", "liquidity", "amount0_in", "amount1_in")


def liquidity_profile(events: DataFrame) -> DataFrame:
    """Each pool's liquidity between neighbouring range boundaries at the end of history.

    A range adds its liquidity at its lower tick and takes it away at its upper one, so a running sum over a pool's
    boundaries gives all segments without joining ranges to them.  Events are summed per boundary first, of which a pool
    has no more than there are ticks.  Segments that nothing covers any more stay.  ``is_current`` marks the segment
    that holds the tick of the pool's last swap or initialization.
    """
    ranges = events.where(F.col("action").isin("Mint", "Burn") & (F.col("tick_lower") < F.col("tick_upper")))
    edge = lambda tick, value: F.struct(F.col(tick).alias("tick"), value.alias("change"))
    changes = ranges.select("contract", F.inline(F.array(edge("tick_lower", F.col("value")), edge("tick_upper", -F.col("value")))))
    by_tick = Window.partitionBy("contract").orderBy("tick")
    segments = changes.groupBy("contract", "tick").agg(F.sum("change").alias("change")).select(
        "contract", F.col("tick").alias("segment_lower"), F.lead("tick").over(by_tick).alias("segment_upper"),
        F.sum("change").over(by_tick.rowsBetween(Window.unboundedPreceding, 0)).alias("liquidity")).where("segment_upper is not null")
    last = events.where(F.col("action").isin("Swap", "Initialize")).groupBy("contract").agg(
        F.max_by("tick_lower", F.struct("height", "block_index")).alias("tick"))
    current = (F.col("segment_lower") <= F.col("tick")) & (F.col("tick") < F.col("segment_upper"))
    return segments.join(last, "contract", "left").select(
        "contract", "segment_lower", "segment_upper", "liquidity", F.coalesce(current, F.lit(False)).alias("is_current"))
