"""The shared logical plans over one folder of raw chain tables.

``ChainData`` builds each derived table once per instance as a DataFrame (no
caching, no collection): every query composes the pieces it needs and
Catalyst prunes the rest.  The valid logs, which every decoder reads, are
written once per instance (see ``valid``).

Jobs that read the price index many times over (rolling statistics and the
backtests, whose running scans reference their input several times) use
``stored_price_index`` instead: the pair state and the price index are written
once into this run's folder under the shared checkpoint folder,
so their plans start from Parquet rather than repeating the decoding lineage,
and a lost executor costs a re-read instead of a re-decode.
"""

from __future__ import annotations

import os
from functools import cached_property

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from blockframe.operators import chain, logs, pools
from blockframe.operators import layouts as L
from blockframe.operators.markets import enrich_markets
from blockframe.session import read_table, run_dir, ship_package
from blockframe.sources import storage


class ChainData:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        ship_package(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # Raw tables
    @cached_property
    def raw_logs(self) -> DataFrame:
        return self.table("chain_logs")

    @cached_property
    def raw_blocks(self) -> DataFrame:
        return self.table("chain_blocks")

    @cached_property
    def raw_receipts(self) -> DataFrame:
        return self.table("chain_receipts")

    # Logs and decoded tables
    @cached_property
    def valid(self) -> DataFrame:
        """Valid logs, written once per run and read back.

        Every event decoder reads this table with its own topic filter and columns;
        from stored Parquet each of those is a pruned scan with the topic
        pushed down, where the lazy plan would repeat the raw scan and the
        deduplicating shuffle once per event layout.
        """
        path = os.path.join(run_dir(self.spark, "valid_logs"), "valid_logs")
        logs.valid_logs(self.raw_logs).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _creations(self, decode, topic: str) -> DataFrame:
        """One kind of creation event, written once: it is small, and event decoders join it many times."""
        path = os.path.join(run_dir(self.spark, "creations"), "created")
        decode(logs.valid_logs_of(self.raw_logs, topic)).write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def v2_pairs(self) -> DataFrame:
        return self._creations(logs.v2_pairs_created, L.PAIR_CREATED)

    @cached_property
    def v3_pools(self) -> DataFrame:
        return self._creations(logs.v3_pools_created, L.POOL_CREATED)

    @cached_property
    def markets_created(self) -> DataFrame:
        return self._creations(logs.yield_markets_created, L.CREATE_NEW_MARKET)

    @cached_property
    def markets(self) -> DataFrame:
        return enrich_markets(self.markets_created, self.table("market_info"))

    @cached_property
    def v2_events(self) -> DataFrame:
        return logs.v2_pair_events(self.valid, self.v2_pairs)

    @cached_property
    def v3_events(self) -> DataFrame:
        return logs.v3_pool_events(self.valid, self.v3_pools)

    @cached_property
    def market_events(self) -> DataFrame:
        return logs.yield_market_events(self.valid, self.markets_created)

    @cached_property
    def rejects(self) -> DataFrame:
        return logs.log_rejects(self.raw_logs, self.valid)

    @cached_property
    def stored_rejects(self) -> DataFrame:
        """Rejects with the hash of their raw log, as range tables keep them."""
        return logs.log_rejects(self.raw_logs, self.valid, with_log=True)

    # Blocks
    @cached_property
    def block_metrics(self) -> DataFrame:
        return chain.block_metrics(self.raw_blocks)

    @cached_property
    def times(self) -> DataFrame:
        return chain.block_times(self.raw_blocks)

    def timed(self, events: DataFrame) -> DataFrame:
        """``events`` with the time of their block, as epoch seconds and as a moment; null without a block."""
        return chain.with_block_time(events, self.times, "left").select(
            *events.columns, "timestamp", F.timestamp_seconds("timestamp").alias("datetime"))

    # Pools
    @cached_property
    def pair_state(self) -> DataFrame:
        return pools.pair_block_state(self.v2_events)

    @cached_property
    def price_index(self) -> DataFrame:
        return pools.pair_price_index(self.pair_state, self.times)

    @cached_property
    def stored_price_index(self) -> DataFrame:
        out = run_dir(self.spark, "price_index")
        state_path = os.path.join(out, "pair_block_state")
        self.pair_state.write.parquet(state_path)
        state = self.spark.read.parquet(state_path)
        index_path = os.path.join(out, "pair_price_index")
        pools.pair_price_index(state, self.times).write.mode("overwrite").parquet(index_path)
        return self.spark.read.parquet(index_path)
