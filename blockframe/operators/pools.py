"""Pool state and time series derived from decoded pool events.

All running values go through ``scan.running``, which splits every pool's
history into height segments, so the busiest pool never lands on one task.
"""

from __future__ import annotations

import math

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from blockframe.operators import scan
from blockframe.operators.chain import with_block_time

SECONDS_PER_YEAR = 31_536_000
WEEK = 604_800
TICK_BASE = 1.05


def _nz(c: str):
    return F.coalesce(F.col(c), F.lit(0.0))


def _safe_div(a, b):
    return F.when(b.isNotNull() & (b != 0), a / b)


def pair_block_state(events: DataFrame, segment_size: int = scan.DEFAULT_SEGMENT) -> DataFrame:
    """One state row per (pair, height) with any event.

    Net flows are ``sum(in - out)`` with nulls as 0 (the LP flow keeps the
    ``value_in`` name), reserves are the last Sync at or before the height,
    carried forward, and ``value`` is the running LP supply.
    """
    sync_pos = F.when(F.col("action") == "Sync", F.col("block_index"))
    per_height = events.groupBy("contract", "height").agg(
        F.sum(_nz("value_in") - _nz("value_out")).alias("value_in"),
        F.sum(_nz("amount0_in") - _nz("amount0_out")).alias("amount0_in"),
        F.sum(_nz("amount1_in") - _nz("amount1_out")).alias("amount1_in"),
        F.max_by(F.col("reserve0"), sync_pos).alias("_r0"),
        F.max_by(F.col("reserve1"), sync_pos).alias("_r1"),
    ).withColumn("segment", scan.segment_of(F.col("height"), segment_size))
    state = scan.running(per_height, ["contract"], ["height"], [
        ("reserve0", "last", "_r0"), ("reserve1", "last", "_r1"), ("value", "sum", "value_in"),
    ])
    return state.select("contract", "height", "value_in", "amount0_in", "amount1_in",
                        "reserve0", "reserve1", "value")


def price(r0, r1):
    return _safe_div(r0, r1)


def fee_index(r0, r1, value):
    product = r0 * r1
    return F.when(product >= 0, _safe_div(F.sqrt(product), value))


def pair_price_index(state: DataFrame, times: DataFrame) -> DataFrame:
    """Raw price ``reserve0 / reserve1`` and fee index ``sqrt(r0 r1) / value``
    for every state row with a block."""
    joined = with_block_time(state, times, "inner")
    r0, r1, v = F.col("reserve0"), F.col("reserve1"), F.col("value")
    return joined.select("contract", "height", "timestamp", "reserve0", "reserve1", "value",
                         price(r0, r1).alias("price"), fee_index(r0, r1, v).alias("fee_index"))


def v3_price_series(events: DataFrame, c: float = 1e5) -> DataFrame:
    """Stored square-root prices as token0 per token1: ``(price / c) ** -2``."""
    p = F.col("price")
    return events.where(p.isNotNull()).select(
        "contract", "height", "block_index", "action", "price",
        F.col("tick_lower").alias("tick"),
        F.when(p != 0, F.pow(p / F.lit(c), F.lit(-2.0))).alias("adjusted_price"))


def v3_liquidity_width(events: DataFrame, segment_size: int = scan.DEFAULT_SEGMENT) -> DataFrame:
    """Running sum of ``value * (tick_upper - tick_lower)`` over mints and burns."""
    product = F.when(F.col("action").isin("Mint", "Burn"),
                     F.col("value") * (F.col("tick_upper") - F.col("tick_lower")).cast("double"))
    rows = (events.select("contract", "height", "block_index", "action", product.alias("product"))
            .withColumn("segment", scan.segment_of(F.col("height"), segment_size)))
    out = scan.running(rows, ["contract"], ["height", "block_index"], [("_cum", "sum", "product")])
    return out.select("contract", "height", "block_index", "action", "product",
                      F.when(F.col("product").isNotNull(), F.col("_cum")).alias("width_cumsum"))


def v3_collected_fees(events: DataFrame, segment_size: int = scan.DEFAULT_SEGMENT) -> DataFrame:
    """Collected token1 fees net of flash fees: minus the running sum of ``fee1``."""
    rows = (events.select("contract", "height", "block_index", "action", "fee1")
            .withColumn("segment", scan.segment_of(F.col("height"), segment_size)))
    out = scan.running(rows, ["contract"], ["height", "block_index"], [("_cum", "sum", "fee1")])
    return out.select("contract", "height", "block_index", "action", "fee1",
                      (F.lit(0.0) - F.col("_cum")).alias("fees_cumsum"))


def rolling_price_variance(series: DataFrame, n: int = 40_000,
                           segment_size: int = scan.DEFAULT_SEGMENT) -> DataFrame:
    """Sample variance of ``price`` over each row and the ``n - 1`` rows before.

    Rows are numbered per pair and cut into chunks of ``n`` rows, so every
    window spans at most two chunks.  Sums are taken relative to the first
    price of each chunk (which keeps cancellation local) and the part of the
    window in the previous chunk comes from the row ``n`` places earlier,
    found by an equi-join on the row number.  Null until ``n`` rows exist or
    when the window holds a null price.
    """
    base = series.select("contract", "height", "price").withColumn(
        "segment", scan.segment_of(F.col("height"), segment_size))
    numbered = scan.running(base, ["contract"], ["height"], [("idx", "count", "price")]).drop("segment")
    numbered = numbered.withColumn("chunk", F.floor((F.col("idx") - 1) / F.lit(n)).cast("bigint"))
    in_chunk = Window.partitionBy("contract", "chunk").orderBy("idx")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("contract", "chunk").orderBy("idx").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    k = F.coalesce(F.first("price", ignorenulls=True).over(whole), F.lit(0.0))
    z = F.col("price") - F.col("k")
    local = (numbered.withColumn("k", k)
             .withColumn("c1", F.sum(F.coalesce(z, F.lit(0.0))).over(upto))
             .withColumn("c2", F.sum(F.coalesce(z * z, F.lit(0.0))).over(upto))
             .withColumn("cn", F.sum(F.when(F.col("price").isNull(), 1).otherwise(0)).over(upto)))
    totals = local.groupBy("contract", "chunk").agg(
        F.max_by("c1", "idx").alias("t1"), F.max_by("c2", "idx").alias("t2"),
        F.max_by("cn", "idx").alias("tn"), F.first("k").alias("kp"))
    earlier = local.select("contract", (F.col("idx") + F.lit(n)).alias("idx"),
                           F.col("c1").alias("e1"), F.col("c2").alias("e2"), F.col("cn").alias("en"))
    prev = totals.select("contract", (F.col("chunk") + 1).alias("chunk"), "t1", "t2", "tn", "kp")
    j = local.join(earlier, ["contract", "idx"], "left").join(prev, ["contract", "chunk"], "left")
    offset = F.col("idx") - 1 - F.col("chunk") * F.lit(n)
    nb = F.lit(n - 1) - offset
    has_b = F.col("chunk") > 0
    s1b = F.when(has_b, F.col("t1") - F.col("e1")).otherwise(F.lit(0.0))
    s2b = F.when(has_b, F.col("t2") - F.col("e2")).otherwise(F.lit(0.0))
    nnb = F.when(has_b, F.col("tn") - F.col("en")).otherwise(F.lit(0))
    d = F.when(has_b, F.col("k") - F.col("kp")).otherwise(F.lit(0.0))
    s1 = F.col("c1") + s1b - nb * d
    s2 = F.col("c2") + s2b - F.lit(2.0) * d * s1b + nb * d * d
    nulls = F.col("cn") + nnb
    var = (s2 - s1 * s1 / F.lit(float(n))) / F.lit(float(n - 1))
    sigma = F.when((F.col("idx") >= n) & (nulls == 0) & F.lit(n > 1), F.greatest(var, F.lit(0.0)))
    return j.select("contract", "height", "price", sigma.alias("sigma"))


def trailing_fee_apy(series: DataFrame, lookback: int = WEEK,
                     segment_seconds: int = 8_640_000) -> DataFrame:
    """Per-second rate and APY of the fee index against the row one lookback earlier.

    The match is the pair's last row with ``timestamp`` strictly before
    ``t - lookback`` (ties by height), else the pair's first row.  It is an
    as-of join done as one ordered pass: each row also emits a probe at
    ``t - lookback`` that sorts before data rows of the same time, and a
    running "last data row" read at the probe gives the match.
    """
    rows = series.select("contract", "height", "timestamp", "fee_index")
    data = rows.select(
        "contract", F.col("timestamp").alias("_t"), F.lit(1).alias("_kind"), F.col("height").alias("_h"),
        F.struct(F.col("timestamp").alias("ts"), F.col("fee_index").alias("fi")).alias("_val"),
        F.lit(None).cast("bigint").alias("height"), F.lit(None).cast("bigint").alias("timestamp"),
        F.lit(None).cast("double").alias("fee_index"))
    probes = rows.select(
        "contract", (F.col("timestamp") - F.lit(lookback)).alias("_t"), F.lit(0).alias("_kind"),
        F.col("height").alias("_h"),
        F.lit(None).cast("struct<ts:bigint,fi:double>").alias("_val"),
        "height", "timestamp", "fee_index")
    both = data.unionByName(probes).withColumn(
        "segment", F.floor(F.col("_t") / F.lit(segment_seconds)).cast("bigint"))
    scanned = scan.running(both, ["contract"], ["_t", "_kind", "_h"],
                           [("_match", "last", "_val"), ("_first", "first", "_val")])
    out = scanned.where(F.col("_kind") == 0)
    m = F.coalesce(F.col("_match"), F.col("_first"))
    out = out.select("contract", "height", "timestamp", "fee_index",
                     m["ts"].alias("matched_timestamp"), m["fi"].alias("_mfi"))
    dt = F.col("timestamp") - F.col("matched_timestamp")
    base = F.lit(1.0) + F.col("fee_index") - F.col("_mfi")
    rate = (F.when(F.col("fee_index").isNull() | F.col("_mfi").isNull(), F.lit(None))
            .when(dt == 0, F.lit(0.0))
            .when(base <= 0, F.lit(None))
            .otherwise(F.pow(base, F.lit(1.0) / dt.cast("double")) - F.lit(1.0)))
    out = out.withColumn("rate", rate)
    apy = F.when(F.col("rate").isNotNull(), F.pow(F.lit(1.0) + F.col("rate"), F.lit(float(SECONDS_PER_YEAR))) - 1.0)
    return out.select("contract", "height", "timestamp", "fee_index", "matched_timestamp",
                      "rate", apy.alias("apy"))


def entry_tick(series: DataFrame, start: int = 1_710_000_000, span: int = WEEK) -> DataFrame:
    """Mean price over ``start - span < timestamp < start`` and its tick
    ``floor(log_1.05(mean))``."""
    t = F.col("timestamp")
    window = series.where((t > F.lit(start - span)) & (t < F.lit(start)) & F.col("price").isNotNull())
    means = window.groupBy("contract").agg(F.avg("price").alias("mean_price"))
    tick = F.when(F.col("mean_price") > 0,
                  F.floor(F.log(F.col("mean_price")) / F.lit(math.log(TICK_BASE))).cast("int"))
    return means.select("contract", "mean_price", tick.alias("tick"))
