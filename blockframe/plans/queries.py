"""Every job of the library as a function of ``(spark, root)``.

``root`` is a folder holding the raw tables (``chain_logs.parquet`` and so
on).  Jobs that store results write into a fresh folder under the cluster's
shared checkpoint folder and return the stored table read back.
"""

from __future__ import annotations

import os
from functools import reduce

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blockframe.functions.checksum import export_hash, to_checksum
from blockframe.operators import chain, liquidity, markets, pools
from blockframe.plans import ingest
from blockframe.plans.chaindata import ChainData
from blockframe.session import run_dir
from blockframe.sources import storage

DEFAULT_START = 1_710_000_000


def _cd(spark: SparkSession, root: str) -> ChainData:
    return ChainData(spark, root)


# Logs and decoding -----------------------------------------------------------

def normalize_logs(spark, root):
    from blockframe.operators.logs import normalize_logs as normalize
    return normalize(_cd(spark, root).raw_logs)


def log_rejects(spark, root):
    return _cd(spark, root).rejects


def v2_factory_ingest(spark, root):
    cd = _cd(spark, root)
    return ingest.decode_job(cd, run_dir(spark, "v2_factory_ingest"), "v2_factory", cd.v2_pairs)


def v2_pair_ingest(spark, root):
    cd = _cd(spark, root)
    return ingest.decode_job(cd, run_dir(spark, "v2_pair_ingest"), "v2_pair_events", cd.v2_events)


def v3_factory_ingest(spark, root):
    cd = _cd(spark, root)
    return ingest.decode_job(cd, run_dir(spark, "v3_factory_ingest"), "v3_factory", cd.v3_pools)


def v3_pool_ingest(spark, root):
    cd = _cd(spark, root)
    return ingest.decode_job(cd, run_dir(spark, "v3_pool_ingest"), "v3_pool_events", cd.v3_events)


def yield_market_ingest(spark, root):
    cd = _cd(spark, root)
    out = run_dir(spark, "yield_market_ingest")
    ingest.store_rejects(cd, out)
    path = os.path.join(out, "yield_markets")
    cd.markets.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def yield_market_event_ingest(spark, root):
    cd = _cd(spark, root)
    return ingest.decode_job(cd, run_dir(spark, "yield_market_event_ingest"), "yield_market_events",
                             cd.market_events)


def export_identifiers(spark, root):
    ev = _cd(spark, root).v2_events
    return ev.select("height", "block_index", to_checksum(F.col("contract")).alias("contract"),
                     export_hash(F.col("tx_hash")).alias("tx_hash"), "action",
                     to_checksum(F.col("sender")).alias("sender"), to_checksum(F.col("to")).alias("to"))


# Blocks, transactions and the warehouse -----------------------------------------

def block_metrics_ingest(spark, root):
    return ingest.block_metrics_job(_cd(spark, root), run_dir(spark, "block_metrics_ingest"))


def block_range_summary(spark, root, cut: int = storage.DEFAULT_CUT):
    return chain.block_range_summary(_cd(spark, root).block_metrics, cut)


def completeness_check(spark, root, cut: int = storage.DEFAULT_CUT):
    return chain.completeness_check(_cd(spark, root).raw_blocks, cut)


def column_means(spark, root):
    return chain.column_means(_cd(spark, root).block_metrics)


def _transactions(cd: ChainData, with_time: bool = False):
    return chain.flatten_transactions(cd.raw_blocks, cd.raw_receipts, with_time)


def ingest_progress(spark, root):
    rows, _ = _transactions(_cd(spark, root))
    return chain.ingest_progress(rows)


def event_hex_view(spark, root):
    return chain.event_hex_view(chain.flatten_events(_cd(spark, root).raw_receipts))


_EXTRACT_SCHEMAS = {
    "pair_created": ["token0", "token1", "pair", "length"],
    "mints": ["sender", "amount0", "amount1"],
    "burns": ["sender", "amount0", "amount1", "to"],
    "swaps": ["sender", "amount0In", "amount1In", "amount0Out", "amount1Out", "to"],
}

_EXTRACTORS = {
    "pair_created": chain.extract_pair_created,
    "mints": chain.extract_mints,
    "burns": chain.extract_burns,
    "swaps": chain.extract_swaps,
}


def _extract(spark, root, kind: str) -> DataFrame:
    view = chain.event_hex_view(chain.flatten_events(_cd(spark, root).raw_receipts))
    rows = _EXTRACTORS[kind](view)
    out = run_dir(spark, f"extract_{kind}")
    cols = ["tx_idx", "tx_hash", "contract", *_EXTRACT_SCHEMAS[kind]]
    storage.write_csv(rows, out, ["tx_idx", "id"], cols)
    schema = StructType([StructField("tx_idx", LongType())]
                        + [StructField(c, StringType()) for c in cols[1:]])
    return storage.read_csv(spark, out, schema)


def extract_pair_created(spark, root):
    return _extract(spark, root, "pair_created")


def extract_mints(spark, root):
    return _extract(spark, root, "mints")


def extract_burns(spark, root):
    return _extract(spark, root, "burns")


def extract_swaps(spark, root):
    return _extract(spark, root, "swaps")


def dataset_catalog(spark, root):
    """Catalog of a store that holds block metrics in height ranges plus the raw tables."""
    cd = _cd(spark, root)
    out = run_dir(spark, "dataset_catalog")
    ingest.block_metrics_job(cd, out, cut=10_000)
    return storage.dataset_catalog(spark, out)


def market_watchlist_ingest(spark, root):
    """Events of each tracked yield market from its own checkpoint on."""
    return ingest.market_watchlist_job(_cd(spark, root), run_dir(spark, "market_watchlist_ingest"))


def reorg_log_ingest(spark, root):
    """Replayed logs of blocks that are still in the chain, normalized."""
    return ingest.replay_job(_cd(spark, root), run_dir(spark, "reorg_log_ingest"))


# Counts and lookups -----------------------------------------------------------


def find_markets_by_name(spark, root, pattern: str = "xUSD"):
    return markets.find_markets_by_name(_cd(spark, root).markets, pattern)


# Markets ---------------------------------------------------------------------

def market_apy_band(spark, root):
    cd = _cd(spark, root)
    return markets.market_apy_band(cd.markets, cd.times)


def discover_yield_markets(spark, root):
    cd = _cd(spark, root)
    return markets.discover_yield_markets(markets.market_band(cd.markets, cd.times), cd.table("watchlist"))


def calibrate_markets(spark, root):
    cd = _cd(spark, root)
    return markets.calibrate_markets(cd.table("apy_quotes"), markets.market_band(cd.markets, cd.times))


def market_implied_apy_series(spark, root):
    cd = _cd(spark, root)
    return markets.market_implied_apy_series(cd.market_events, cd.times)


# Pools and series -----------------------------------------------------------------

def pair_block_state(spark, root):
    return ingest.pair_state_job(_cd(spark, root), run_dir(spark, "pair_block_state"))


def v3_pool_block_state(spark, root):
    """One state row per V3 pool and height: closing price, tick and active liquidity, and net token flows."""
    return ingest.pool_state_job(_cd(spark, root), run_dir(spark, "v3_pool_block_state"))


def v3_liquidity_profile(spark, root):
    """Each V3 pool's liquidity over its price range at the end of history."""
    return liquidity.liquidity_profile(_cd(spark, root).v3_events)


def pair_price_index(spark, root):
    return _cd(spark, root).price_index


def v3_price_series(spark, root, c: float = 1e5):
    return pools.v3_price_series(_cd(spark, root).v3_events, c)


def v3_liquidity_width(spark, root):
    return pools.v3_liquidity_width(_cd(spark, root).v3_events)


def v3_collected_fees(spark, root):
    return pools.v3_collected_fees(_cd(spark, root).v3_events)


def rolling_price_variance(spark, root, n: int = 40_000):
    return pools.rolling_price_variance(_cd(spark, root).stored_price_index, n)


def trailing_fee_apy(spark, root, lookback: int = pools.WEEK):
    return pools.trailing_fee_apy(_cd(spark, root).stored_price_index, lookback)


def entry_tick(spark, root, start: int = DEFAULT_START):
    return pools.entry_tick(_cd(spark, root).stored_price_index, start)


# Backtests -----------------------------------------------------------------------


# Streams and tracked contracts ------------------------------------------------------

def v2_pair_stream_ingest(spark, root, max_files_per_trigger: int | None = None):
    """Stream the raw logs to the decoded V2 pair table until caught up."""
    from blockframe.streaming.ingest import V2PairStream, table_stream
    _cd(spark, root)
    job = V2PairStream(run_dir(spark, "v2_pair_stream_ingest"))
    job.start(table_stream(spark, root, "chain_logs", max_files_per_trigger)).awaitTermination()
    return job.result(spark)


def block_metrics_stream(spark, root, max_files_per_trigger: int | None = None):
    """Stream the raw blocks into block metrics by height range until caught up."""
    from blockframe.streaming.ingest import BlockMetricsStream, table_stream
    _cd(spark, root)
    job = BlockMetricsStream(run_dir(spark, "block_metrics_stream"))
    job.start(table_stream(spark, root, "chain_blocks", max_files_per_trigger)).awaitTermination()
    return job.result(spark)


def watchlist_ingest(spark, root, cut: int = storage.DEFAULT_CUT):
    return ingest.watchlist_job(_cd(spark, root), run_dir(spark, "watchlist_ingest"), cut)
