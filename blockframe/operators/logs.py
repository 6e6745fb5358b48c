"""Raw logs: normalization, validation, the decoding jobs and the rejects table.

Raw logs arrive as a node returns them: possibly repeated, orphaned
(``removed``), late, with mixed-case emitters and truncated data.  Every
decoding job starts from the same *valid logs*: a log with a height, not
removed, and one row per chain position (the largest transaction hash wins,
which also collapses exact repeats).
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window

from blockframe.functions import words as W
from blockframe.operators import decode as D
from blockframe.operators import layouts as L

PREPARED_COLUMNS = ("height", "block_index", "contract", "tx_hash",
                    "topic0", "topic1", "topic2", "topic3", "n_topics", "data", "well_formed")


def normalize_logs(raw: DataFrame, *also: str) -> DataFrame:
    """Raw logs → the normalized log table, one row per input row, with the columns ``also`` as they are.

    Missing position or hash become zero, ``topic0`` falls back to the zero
    hash and the data is cut into whole 64-digit words.
    """
    topics = F.col("topics")
    return raw.select(
        F.coalesce(F.col("block_number"), F.lit(0)).cast("bigint").alias("height"),
        F.coalesce(F.col("log_index"), F.lit(0)).cast("bigint").alias("block_index"),
        F.lower(F.col("address")).alias("contract"),
        F.coalesce(F.col("transaction_hash"), F.lit(W.ZERO_HASH)).alias("tx_hash"),
        F.coalesce(F.get(topics, 0), F.lit(W.ZERO_HASH)).alias("topic0"),
        F.get(topics, 1).alias("topic1"),
        F.get(topics, 2).alias("topic2"),
        F.get(topics, 3).alias("topic3"),
        F.regexp_extract_all(F.lower(F.expr("substring(data, 3)")), F.lit("(.{64})"), 1)
        .alias("words"),
        F.col("removed"),
        *also,
    )


def prepare(raw: DataFrame) -> DataFrame:
    """Project raw logs into the lower-case shape the decoders read."""
    topics = F.col("topics")
    data = F.lower(F.col("data"))
    return raw.select(
        F.col("block_number").alias("height"),
        F.col("log_index").alias("block_index"),
        F.lower(F.col("address")).alias("contract"),
        F.col("transaction_hash").alias("tx_hash"),
        F.lower(F.coalesce(F.get(topics, 0), F.lit(W.ZERO_HASH))).alias("topic0"),
        F.lower(F.get(topics, 1)).alias("topic1"),
        F.lower(F.get(topics, 2)).alias("topic2"),
        F.lower(F.get(topics, 3)).alias("topic3"),
        F.size(topics).alias("n_topics"),
        data.alias("data"),
        data.rlike("^0x([0-9a-f]{64})*$").alias("well_formed"),
    )


def live_logs(raw: DataFrame) -> DataFrame:
    """Logs with a height that are not flagged removed (a null flag is kept)."""
    return raw.where(F.col("block_number").isNotNull() & ~F.col("removed").eqNullSafe(True))


def one_per_position(raw: DataFrame) -> DataFrame:
    """One raw log per (block_number, log_index): the largest transaction hash.

    Ties between rows that differ elsewhere break on the remaining columns, so
    the choice is deterministic.  Spark runs the top-1 partially before the
    shuffle, so repeated rows are dropped map-side.
    """
    order = Window.partitionBy("block_number", "log_index").orderBy(
        F.col("transaction_hash").desc_nulls_last(), F.col("address").desc_nulls_last(),
        F.col("data").desc_nulls_last(), F.col("topics").desc_nulls_last(),
        F.col("removed").desc_nulls_last())
    return (raw.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).drop("_rank"))


def valid_logs(raw: DataFrame) -> DataFrame:
    """Prepared logs that a decoding job may read (data still to be checked)."""
    return prepare(one_per_position(live_logs(raw)))


def valid_logs_of(raw: DataFrame, topic: str) -> DataFrame:
    """Valid logs of one event, without shuffling the others.

    Only that event's logs are read whole.  A log loses its chain position to a
    live one of larger hash, which a scan of positions and hashes finds.
    """
    live = live_logs(raw)
    own = one_per_position(live.where(F.lower(F.get(F.col("topics"), 0)) == topic))
    rival = live.select(F.col("block_number").alias("_height"), F.col("log_index").alias("_index"),
                        F.col("transaction_hash").alias("_hash"))
    beaten = (F.col("block_number") == F.col("_height")) & (F.col("log_index") == F.col("_index")) & (
        F.coalesce("_hash", F.lit("")) > F.coalesce("transaction_hash", F.lit("")))
    return prepare(own.join(rival, beaten, "left_anti"))


def accepted(valid: DataFrame) -> DataFrame:
    """Valid logs whose data is whole words."""
    return valid.where(F.col("well_formed"))


# Factory tables -----------------------------------------------------------

def v2_pairs_created(valid: DataFrame) -> DataFrame:
    """Constant-product pair creations from any emitter."""
    logs = accepted(valid).where(F.col("topic0") == L.PAIR_CREATED)
    return D.decode_events(logs, L.V2_FACTORY, L.V2_FACTORY_COLUMNS)


def v3_pools_created(valid: DataFrame) -> DataFrame:
    """Concentrated-liquidity pool creations with fee tier and tick spacing."""
    logs = accepted(valid).where(F.col("topic0") == L.POOL_CREATED)
    return D.decode_events(logs, L.V3_FACTORY, L.V3_FACTORY_COLUMNS)


def yield_markets_created(valid: DataFrame) -> DataFrame:
    """Yield-market creations with curve parameters (scaled by 1e-18)."""
    logs = accepted(valid).where(F.col("topic0") == L.CREATE_NEW_MARKET)
    return D.decode_events(logs, L.MARKET_FACTORY, L.MARKET_FACTORY_COLUMNS)


# Emitter tables -----------------------------------------------------------

def _emitted_by(valid: DataFrame, created: DataFrame, column: str) -> DataFrame:
    """Valid logs emitted by an address in ``created[column]``.

    The created side is a small dimension (one row per pool); adaptive
    execution broadcasts it when its measured size allows and otherwise
    keeps a sort-merge join, splitting the hot pair's partition if skewed.
    """
    emitters = created.select(F.col(column).alias("contract")).distinct()
    return accepted(valid).join(emitters, "contract", "left_semi")


def v2_pair_events(valid: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Sync, Swap, Transfer, Mint, Approval and Burn of every V2 pair."""
    pairs = v2_pairs_created(valid) if pairs is None else pairs
    return D.decode_events(_emitted_by(valid, pairs, "pair"), L.V2_PAIR, L.V2_PAIR_COLUMNS)


def v3_pool_events(valid: DataFrame, pools: DataFrame | None = None) -> DataFrame:
    """Initialize, Flash, Collect, Swap, Mint and Burn of every V3 pool."""
    pools = v3_pools_created(valid) if pools is None else pools
    return D.decode_events(_emitted_by(valid, pools, "pair"), L.V3_POOL, L.V3_POOL_COLUMNS)


def v3_depth_events(valid: DataFrame, pools: DataFrame) -> DataFrame:
    """V3 pool events with ``depth``, the active liquidity that each swap leaves."""
    return D.decode_events(_emitted_by(valid, pools, "pair"), L.V3_POOL_DEPTH, (*L.V3_POOL_COLUMNS, ("depth", "double")))


def yield_market_events(valid: DataFrame, markets: DataFrame | None = None) -> DataFrame:
    """Mint, Swap, Rate, Burn, Rewards, Transfer and Approval of every market."""
    markets = yield_markets_created(valid) if markets is None else markets
    return D.decode_events(_emitted_by(valid, markets, "market_address"), L.MARKET, L.MARKET_COLUMNS)


# Rejects ------------------------------------------------------------------

KINDS = {"v2": L.V2_PAIR, "v3": L.V3_POOL, "market": L.MARKET}


def raw_log(raw: DataFrame) -> Column:
    """A hash over all columns of a raw log."""
    return F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in sorted(raw.columns)])


def emitter_kinds(valid: DataFrame) -> DataFrame:
    """(contract, kind) for every pair, pool and market a creation names."""
    v2 = v2_pairs_created(valid).select(F.col("pair").alias("contract"), F.lit(1).alias("_p"))
    v3 = v3_pools_created(valid).select(F.col("pair").alias("contract"), F.lit(2).alias("_p"))
    mk = yield_markets_created(valid).select(F.col("market_address").alias("contract"),
                                             F.lit(3).alias("_p"))
    names = F.element_at(F.array(F.lit("v2"), F.lit("v3"), F.lit("market")), F.col("_p"))
    return (v2.unionByName(v3).unionByName(mk)
            .groupBy("contract").agg(F.min("_p").alias("_p"))
            .select("contract", names.alias("kind")))


def log_rejects(raw: DataFrame, valid: DataFrame | None = None,
                kinds: DataFrame | None = None, with_log: bool = False) -> DataFrame:
    """Every distinct raw log that no decoding job accepts, with its reason.

    Reasons, first match wins: ``pending``, ``removed``, ``malformed``,
    ``untracked``, ``unknown_topic``, ``undecodable``.  ``kinds`` (contract,
    kind) may be given when the tracked emitters are known from elsewhere,
    as in incremental runs that see only part of the logs.  ``with_log`` adds
    ``log``, a hash of the whole raw log, which tells apart rejects that are
    alike in all columns shown.
    """
    valid = valid_logs(raw) if valid is None else valid
    kinds = emitter_kinds(valid) if kinds is None else kinds
    distinct = raw.distinct()
    topics = F.col("topics")
    data = F.lower(F.col("data"))
    rows = distinct.select(
        F.col("block_number").alias("height"),
        F.col("log_index").alias("block_index"),
        F.lower(F.col("address")).alias("contract"),
        F.col("transaction_hash").alias("tx_hash"),
        F.lower(F.coalesce(F.get(topics, 0), F.lit(W.ZERO_HASH))).alias("topic0"),
        F.lower(F.get(topics, 1)).alias("topic1"),
        F.lower(F.get(topics, 2)).alias("topic2"),
        F.lower(F.get(topics, 3)).alias("topic3"),
        data.alias("data"),
        data.rlike("^0x([0-9a-f]{64})*$").alias("well_formed"),
        F.col("removed"),
        raw_log(raw).alias("log"),
    )
    rows = rows.join(kinds, "contract", "left")
    topic0 = F.col("topic0")
    factory = {L.PAIR_CREATED: L.V2_FACTORY, L.POOL_CREATED: L.V3_FACTORY,
               L.CREATE_NEW_MARKET: L.MARKET_FACTORY}
    creation = topic0.isin(list(factory))

    def first_checks():
        return (F.when(F.col("height").isNull(), "pending")
                .when(F.col("removed").eqNullSafe(True), "removed")
                .when(~F.col("well_formed"), "malformed"))

    # Mutually exclusive branches, each with only its own layouts' checks, so
    # every projection stays small enough for whole-stage codegen.
    branches = []
    reason = first_checks()
    for topic, layouts in factory.items():
        reason = reason.when((topic0 == topic) & ~D.decodable(layouts), "undecodable")
    branches.append((creation, reason))
    branches.append((~creation & F.col("kind").isNull(), first_checks().otherwise("untracked")))
    for kind, layouts in KINDS.items():
        reason = (first_checks().when(~D.known(layouts), "unknown_topic")
                  .when(~D.decodable(layouts), "undecodable"))
        branches.append((~creation & (F.col("kind") == kind), reason))
    out = None
    for cond, reason in branches:
        part = rows.where(cond).select("height", "block_index", "contract", "tx_hash", "topic0",
                                       reason.alias("reason"), *(["log"] if with_log else []))
        out = part if out is None else out.unionByName(part)
    return (out
            .where(F.col("reason").isNotNull()))
