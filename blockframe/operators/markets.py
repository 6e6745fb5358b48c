"""Yield markets: metadata, APY bands, names, calibration and implied rates."""

from __future__ import annotations

import math

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from blockframe.operators.chain import with_block_time

LN9 = math.log(9.0)
DAY = 86_400


def _div(a, b):
    return F.when(b.isNotNull() & (b != 0), a / b)


def _pow(base, exponent):
    return F.when(base >= 0, F.pow(base, exponent))


def enrich_markets(created: DataFrame, metadata: DataFrame) -> DataFrame:
    """Attach looked-up metadata to market creations (left join, case ignored).

    The metadata table has one row per market; the join lets adaptive
    execution broadcast it when small.  ``pt_address`` stays the log's.
    """
    meta = metadata.select(
        F.lower(F.col("market_address")).alias("market_address"),
        "expiry", "reward_tokens", "tt_address", "rt_address", "pt_name", "st_address")
    return created.join(meta, "market_address", "left").select(
        "height", "block_index", "contract", "tx_hash", "pt_address", "market_address",
        "scalar", "anchor", "fee_rate", "expiry", "reward_tokens", "tt_address", "rt_address",
        "pt_name", "st_address")


def market_band(markets: DataFrame, times: DataFrame) -> DataFrame:
    """Markets with creation time, days to expiry and the APY band they imply.

    ``d`` days to expiry, ``s = scalar * 365 / d``; the rate band is
    ``anchor -/+ ln 9 / s`` and each APY factor is a rate to the ``365 / d``.
    """
    m = with_block_time(markets, times, "inner")
    d = (F.col("expiry") - F.col("timestamp")).cast("double") / F.lit(float(DAY))
    m = m.withColumn("_d", F.when(F.col("expiry").isNotNull() & (d > 0), d))
    s = F.col("scalar") * F.lit(365.0) / F.col("_d")
    m = m.withColumn("_s", F.when(s != 0, s))
    half = F.lit(LN9) / F.col("_s")
    m = (m.withColumn("min_rate", F.col("anchor") - half)
         .withColumn("max_rate", F.col("anchor") + half))
    e = F.lit(365.0) / F.col("_d")
    return (m.withColumn("min_apy", _pow(F.col("min_rate"), e))
            .withColumn("expected_apy", F.when(F.col("_s").isNotNull(), _pow(F.col("anchor"), e)))
            .withColumn("max_apy", _pow(F.col("max_rate"), e)))


def market_apy_band(markets: DataFrame, times: DataFrame) -> DataFrame:
    return market_band(markets, times).select(
        "market_address", "height", "block_index", "timestamp", "pt_name", "expiry", "fee_rate",
        "min_rate", "max_rate", "min_apy", "expected_apy", "max_apy")


def market_names(band: DataFrame) -> DataFrame:
    """``token_yyyyMMdd_min_max_fee`` per market; null when any part is null.

    ``token`` is the PT symbol without its first and last dash-separated
    parts; ``min``, ``max`` are the APY ends in tenths of a percent and
    ``fee`` the fee rate in basis points, rounded half away from zero.
    """
    parts = F.split(F.col("pt_name"), "-")
    n = F.size(parts)
    token = F.when(F.col("pt_name").isNull(), F.lit(None)).when(n < 3, F.lit("")).otherwise(
        F.array_join(F.slice(parts, F.lit(2), F.greatest(n - 2, F.lit(1))), "-"))
    day = F.date_format(F.date_from_unix_date(F.floor(F.col("expiry") / F.lit(DAY)).cast("int")), "yyyyMMdd")
    # markets created close to expiry have APYs beyond any integer type; past 38 digits the name is null
    whole = lambda x: F.round(x).try_cast("decimal(38,0)").cast("string")
    lo = whole((F.col("min_apy") - F.lit(1.0)) * F.lit(1000.0))
    hi = whole((F.col("max_apy") - F.lit(1.0)) * F.lit(1000.0))
    fee = F.round(F.col("fee_rate") * F.lit(10000.0)).cast("bigint").cast("string")
    name = F.concat(token, F.lit("_"), day, F.lit("_"), lo, F.lit("_"), hi, F.lit("_"), fee)
    return band.withColumn("name", F.replace(name, F.lit("+"), F.lit("p")))


def discover_yield_markets(band: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Named markets that no watchlist entry tracks yet (any factory)."""
    named = market_names(band).where(F.col("name").isNotNull())
    tracked = watchlist.select("name").distinct()
    return named.join(tracked, "name", "left_anti").select(
        "name", F.col("market_address").alias("contract"), F.col("height").alias("created"))


def calibrate_markets(quotes: DataFrame, band: DataFrame) -> DataFrame:
    """Curve parameters implied by quoted APY ranges, as ratios to on-chain ones.

    Each quote joins once (left) to the markets of equal ``pt_name``.
    """
    markets = band.select("pt_name", "market_address", "expiry", "timestamp", "scalar", "anchor")
    j = quotes.join(markets, "pt_name", "left")
    lo = F.lit(1.0) + F.col("min_apy") / F.lit(100.0)
    hi = F.lit(1.0) + F.col("max_apy") / F.lit(100.0)
    delta = (F.col("expiry") - F.col("timestamp")).cast("double") / F.lit(float(DAY))
    j = j.withColumn("delta", delta)
    j = (j.withColumn("min_rate", _pow(lo, F.col("delta") / F.lit(365.0)))
         .withColumn("max_rate", _pow(hi, F.col("delta") / F.lit(365.0))))
    j = j.withColumn("expected_rate", (F.col("min_rate") + F.col("max_rate")) / F.lit(2.0))
    j = j.withColumn("scalar0", _div(F.lit(LN9), (F.col("max_rate") - F.col("min_rate")) / F.lit(2.0)))
    spread = F.greatest(F.col("max_rate") - F.col("expected_rate"), F.col("expected_rate") - F.lit(1.0))
    j = j.withColumn("scalar1", _div(F.lit(LN9), spread))
    j = (j.withColumn("scalar0_apy", F.col("scalar0") / F.lit(365.0) * F.col("delta"))
         .withColumn("scalar1_apy", F.col("scalar1") / F.lit(365.0) * F.col("delta")))
    j = (j.withColumn("test_a", _div(F.col("anchor") - F.lit(1.0), F.col("expected_rate") - F.lit(1.0)))
         .withColumn("test_c0", _div(F.col("scalar0_apy"), F.col("scalar")))
         .withColumn("test_c1", _div(F.col("scalar1_apy"), F.col("scalar"))))
    return j.select("pt_name", "min_apy", "max_apy", "market_address", "delta", "min_rate", "max_rate",
                    "expected_rate", "scalar0", "scalar1", "scalar0_apy", "scalar1_apy",
                    "test_a", "test_c0", "test_c1")


def market_implied_apy_series(events: DataFrame, times: DataFrame) -> DataFrame:
    """Implied APY ``exp(ln_rate) - 1`` at every implied-rate update."""
    rates = with_block_time(events.where(F.col("action") == "Rate"), times, "inner")
    ln_rate = F.col("ln_fee_rate") * F.lit(1e-18)
    return rates.select("contract", "height", "block_index", "timestamp",
                        ln_rate.alias("ln_implied_rate"), (F.exp(ln_rate) - F.lit(1.0)).alias("implied_apy"))


def find_markets_by_name(markets: DataFrame, pattern: str = "xUSD") -> DataFrame:
    """Markets whose PT symbol matches a regular expression anywhere."""
    return markets.where(F.col("pt_name").isNotNull() & F.col("pt_name").rlike(pattern)).select(
        "market_address", "pt_name", "expiry", "scalar", "anchor", "fee_rate", "height", "block_index")
