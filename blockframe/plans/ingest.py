"""Ingest jobs: decode, quarantine rejects, store by height range, checkpoint.

Every job can run again into the same folder, over the same logs or with more of them: new
rows are merged into the stored ranges, a larger transaction hash takes over a chain position, and
logs that arrive late, at stored heights too, are never skipped.  The checkpoint (the next height to
fetch from a node) is saved after the rows; it tells a node source where to go on and never filters logs
that are already here.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from blockframe.operators import chain, liquidity, logs, provenance, tracking
from blockframe.plans.chaindata import ChainData
from blockframe.sources import storage

EVENT_KEY = ("height", "block_index")
REJECT_KEY = ("height", "log")


def store_rejects(cd: ChainData, out: str, cut: int = storage.DEFAULT_CUT) -> str:
    """Merge the rejects table (reason per rejected log) into ``out``.

    Logs of this run are judged anew, so a reject that an earlier run stored goes when its log is
    accepted now.  Pending logs have no height; their range index is null, which Spark keeps in its own
    default partition.
    """
    path = storage.range_path(out, "log_rejects", cut)
    judged = cd.raw_logs.select(logs.raw_log(cd.raw_logs).alias("log"))
    storage.merge_ranges(cd.stored_rejects, path, REJECT_KEY, cut, covered=_covered(cd.raw_logs, cut),
                         keep_old=lambda old: old.join(judged, "log", "left_anti"))
    return path


def _covered(raw: DataFrame, cut: int) -> DataFrame:
    """The height ranges that a run has logs of, decoded or not."""
    return raw.select(storage.range_index(F.col("block_number"), cut)).distinct()


def _not_replaced(raw: DataFrame, judged: bool) -> Callable[[DataFrame], DataFrame]:
    """A filter for stored events: those whose position no log of this run takes over.

    ``judged`` says that the run has decided anew about every log it has, so that only its own rows count for them.
    """
    winners = logs.live_logs(raw).groupBy(F.col("block_number").alias("height"), F.col("log_index").alias("block_index")).agg(
        F.max(F.coalesce("transaction_hash", F.lit(""))).alias("_hash"))
    own = F.coalesce("tx_hash", F.lit(""))
    stays = (F.col("_hash") < own) if judged else (F.col("_hash") <= own)
    return lambda old: old.join(winners, ["height", "block_index"], "left").where(F.col("_hash").isNull() | stays).drop("_hash")


def _stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, or an empty one like ``like`` if nothing was ever written."""
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(path)  # a write of no rows leaves no file to take it from


def ingest_events(cd: ChainData, decoded: DataFrame, out: str, dataset: str, cut: int = storage.DEFAULT_CUT) -> DataFrame:
    """Store a decoded event table by height range and save its checkpoint."""
    path = storage.range_path(out, dataset, cut)
    storage.merge_ranges(decoded, path, EVENT_KEY, cut, prefer=[F.col("tx_hash").desc_nulls_last()],
                         keep_old=_not_replaced(cd.raw_logs, True), covered=_covered(cd.raw_logs, cut))
    stored = _stored(cd.spark, path, decoded)
    top = stored.agg(F.max("height")).first()[0]
    if top is not None:
        storage.save_checkpoint(cd.spark, os.path.join(out, f"_checkpoint_{dataset}"), int(top) + 1)
    return stored.drop("cut_idx")


def decode_job(cd: ChainData, out: str, dataset: str, decoded: DataFrame,
               cut: int = storage.DEFAULT_CUT) -> DataFrame:
    store_rejects(cd, out, cut)
    return ingest_events(cd, decoded, out, dataset, cut)


def block_metrics_job(cd: ChainData, out: str, cut: int = storage.DEFAULT_CUT) -> DataFrame:
    """Block metrics by height range, the largest hash winning per height also
    across runs, with a completeness report per range saved beside them."""
    spark = cd.spark
    path = storage.range_path(out, "block_metrics", cut)
    checkpoint_path = os.path.join(out, "_checkpoint_block_metrics")
    metrics = chain.block_metrics(cd.raw_blocks, keep_hash=True)
    storage.merge_ranges(metrics, path, ["height"], cut, prefer=[F.col("hash").desc()])
    stored = _stored(spark, path, metrics)
    completeness = chain.completeness_check(stored.select(F.col("height").alias("number")), cut)
    completeness.write.mode("overwrite").parquet(os.path.join(out, "block_metrics_completeness"))
    top = stored.agg(F.max("height")).collect()[0][0]
    if top is not None:
        storage.save_checkpoint(spark, checkpoint_path, int(top) + 1)
    return stored.drop("cut_idx", "hash")


def pair_state_job(cd: ChainData, out: str) -> DataFrame:
    """Per-pair block state, replacing only the pairs recomputed."""
    path = os.path.join(out, "pair_block_state")
    storage.write_per_key(cd.pair_state, path, "contract")
    return _stored(cd.spark, path, cd.pair_state).select(
        "contract", "height", "value_in", "amount0_in", "amount1_in", "reserve0", "reserve1", "value")


def pool_state_job(cd: ChainData, out: str) -> DataFrame:
    """Per-pool block state of V3 pools, replacing only the pools recomputed."""
    state = liquidity.pool_block_state(logs.v3_depth_events(cd.valid, cd.v3_pools))
    path = os.path.join(out, "v3_pool_block_state")
    storage.write_per_key(state, path, "contract")
    return _stored(cd.spark, path, state).select(*state.columns)


def replay_job(cd: ChainData, out: str, cut: int = storage.DEFAULT_CUT) -> DataFrame:
    """Store the replayed logs whose block is still in the chain, and quarantine the others with a reason.

    A later run judges its logs anew, and stored ones of blocks that have been replaced since are dropped, so
    that copies may arrive in any order.
    """
    path, spark = os.path.join(out, "judged_replays"), cd.spark
    raw, log = cd.table("replayed_logs"), logs.raw_log(cd.table("replayed_logs")).alias("log")
    provenance.judged_replays(raw, cd.raw_blocks).select("*", log).write.mode("overwrite").parquet(path)
    judged, covered = spark.read.parquet(path), _covered(raw, cut)
    dropped = judged.where("reason is not null").withColumnRenamed("block_number", "height")
    storage.merge_ranges(dropped, storage.range_path(out, "replay_rejects", cut), ["log"], cut, covered=covered,
                         keep_old=lambda old: old.join(judged.select("log"), "log", "left_anti"))
    kept, in_chain = provenance.kept_replays(judged.drop("log")), provenance.chain_hashes(cd.raw_blocks).toDF("height", "block_hash")
    path = storage.range_path(out, "replayed_logs", cut)
    storage.merge_ranges(kept, path, EVENT_KEY, cut, prefer=[F.col("tx_hash").desc_nulls_last()], covered=covered,
                         keep_old=lambda old: old.join(in_chain, ["height", "block_hash"], "left_semi"))
    return _stored(spark, path, kept).select(*kept.columns)


def _tracked_job(cd: ChainData, out: str, entries: DataFrame, rows: DataFrame) -> DataFrame:
    """Store ``rows`` in one folder per (dataset, name), merged with what is there, and then each entry's next checkpoint."""
    path = os.path.join(out, "tracked")
    storage.merge_partitions(rows, path, ["dataset", "name", "height", "block_index"], ["dataset", "name"],
                             prefer=[F.col("tx_hash").desc_nulls_last()], keep_old=_not_replaced(cd.raw_logs, False), covered=entries)
    stored = _stored(cd.spark, path, rows)
    tracking.next_checkpoints(entries, stored).write.mode("overwrite").parquet(os.path.join(out, "_watchlist_checkpoints"))
    return stored.select(*rows.columns)


def watchlist_job(cd: ChainData, out: str, cut: int = storage.DEFAULT_CUT) -> DataFrame:
    """Ingest every tracked pair and pool from its own checkpoint."""
    entries = tracking.watchlist_entries(cd.table("watchlist"), cut)
    return _tracked_job(cd, out, entries, tracking.tracked_events(entries, cd.v2_events, cd.v3_events))


def market_watchlist_job(cd: ChainData, out: str, cut: int = storage.DEFAULT_CUT) -> DataFrame:
    """Ingest every tracked yield market from its own checkpoint."""
    markets = cd.table("market_watchlist").withColumn("dataset", F.lit("yield_markets"))
    entries = tracking.watchlist_entries(markets, cut)
    return _tracked_job(cd, out, entries, tracking.events_of(entries, cd.market_events)).drop("dataset")
