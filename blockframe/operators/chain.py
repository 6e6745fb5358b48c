"""Blocks, transactions and receipts: metrics, flattening and warehouse views.

Raw blocks nest their transactions.  Per-block reductions run on the nested
array inside the scan stage, so only a handful of scalars per block ever
reach a shuffle.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from blockframe.functions.bigint import hex_to_decimal_text
from blockframe.operators.scan import segment_of

ZERO_TOPIC_HEX = "0x" + "0" * 64
DEFAULT_CUT = 1_000_000
GENESIS_TIMESTAMP = 1438269973
SECONDS_PER_BLOCK = 15


def _wei(x):
    return x.cast("decimal(38,0)")


def one_block_per_height(blocks: DataFrame, columns: list) -> DataFrame:
    """One row per block number: the row with the largest hash (copies collapse).

    ``columns`` are computed before the shuffle, so only they cross it.
    """
    picked = blocks.select(F.col("number"), F.struct(F.col("hash").alias("_hash"), *columns).alias("_b"))
    best = picked.groupBy("number").agg(F.max("_b").alias("_b"))
    return best.select("number", "_b.*")


def block_metrics(blocks: DataFrame, keep_hash: bool = False) -> DataFrame:
    """One fee and volume row per distinct height.

    ``total_fee`` (gwei) and ``fee_per_gas`` (wei) price each transaction at
    its gas limit, as the chain reports it; a null gas price counts as zero.
    With ``keep_hash`` the chosen block's hash is kept, so later merges can
    apply the same largest-hash rule.
    """
    txs = F.col("transactions")
    wei = F.aggregate(txs, F.lit(0).cast("decimal(38,0)"),
                      lambda acc, t: (acc + _wei(F.coalesce(t["gas_price"], F.lit(0)) * t["gas"]))
                      .cast("decimal(38,0)"))
    eth = F.aggregate(txs, F.lit(0.0),
                      lambda acc, t: acc + F.coalesce(t["value"], F.lit(0)).cast("double") / F.lit(1e18))
    cols = [
        F.col("timestamp").alias("timestamp"),
        F.size(txs).cast("bigint").alias("tx_count"),
        eth.alias("total_eth"),
        wei.alias("_wei"),
        F.col("gas_used").alias("gas_used"),
    ]
    one = one_block_per_height(blocks, cols)
    return one.select(
        F.col("number").alias("height"),
        F.col("timestamp"),
        F.col("tx_count"),
        F.col("total_eth"),
        F.expr("_wei div 1000000000").cast("bigint").alias("total_fee"),
        F.col("gas_used"),
        F.expr("_wei div greatest(coalesce(gas_used, 0), 1)").cast("bigint").alias("fee_per_gas"),
        *([F.col("_hash").alias("hash")] if keep_hash else []),
    )


def block_times(blocks: DataFrame) -> DataFrame:
    """The height → block time lookup: (height, timestamp), one row per height."""
    return one_block_per_height(blocks, [F.col("timestamp")]).select(
        F.col("number").alias("height"), "timestamp")


def with_block_time(df: DataFrame, times: DataFrame, how: str = "inner",
                    fallback: bool = False) -> DataFrame:
    """Attach ``timestamp`` by height.  With ``fallback`` a missing block gets
    ``height * 15 + 1438269973``.  No broadcast hint: the block table is big,
    adaptive execution decides from measured sizes."""
    out = df.join(times, "height", how)
    if fallback:
        est = F.col("height") * F.lit(SECONDS_PER_BLOCK) + F.lit(GENESIS_TIMESTAMP)
        out = out.withColumn("timestamp", F.coalesce(F.col("timestamp"), est))
    return out


def cut_index(height, cut: int = DEFAULT_CUT):
    return segment_of(height, cut)


def block_range_summary(metrics: DataFrame, cut: int = DEFAULT_CUT) -> DataFrame:
    """Per stored height range: top height, first time, sums and mean fee per gas."""
    return (metrics.withColumn("cut_idx", cut_index(F.col("height"), cut))
            .groupBy("cut_idx")
            .agg(F.max("height").alias("max_height"),
                 F.min("timestamp").alias("min_timestamp"),
                 F.sum("tx_count").cast("bigint").alias("tx_count"),
                 F.sum("total_eth").alias("total_eth"),
                 F.sum("total_fee").cast("bigint").alias("total_fee"),
                 F.sum("gas_used").cast("bigint").alias("gas_used"),
                 F.avg("fee_per_gas").alias("mean_fee_per_gas")))


def completeness_check(blocks: DataFrame, cut: int = DEFAULT_CUT) -> DataFrame:
    """Per height range: are all heights of the covered span there exactly once?"""
    per_height = (blocks.select(F.col("number"))
                  .groupBy("number").agg(F.count(F.lit(1)).alias("_n")))
    per_range = (per_height.withColumn("cut_idx", cut_index(F.col("number"), cut))
                 .groupBy("cut_idx")
                 .agg(F.min("number").alias("first_height"),
                      F.max("number").alias("last_height"),
                      F.sum("_n").cast("bigint").alias("rows"),
                      F.count(F.lit(1)).cast("bigint").alias("heights")))
    expected = F.col("last_height") - F.col("first_height") + F.lit(1)
    return per_range.select(
        "cut_idx", "first_height", "last_height", "rows", "heights",
        expected.alias("expected"),
        (expected - F.col("heights")).alias("missing"),
        (F.col("rows") - F.col("heights")).alias("repeated"),
        ((expected - F.col("heights") == 0) & (F.col("rows") - F.col("heights") == 0)).alias("complete"),
    )


def column_means(metrics: DataFrame) -> DataFrame:
    """Arithmetic mean of every block-metric column."""
    cols = ["height", "timestamp", "tx_count", "total_eth", "total_fee", "gas_used", "fee_per_gas"]
    return metrics.agg(*[F.avg(c).alias(f"{c}_mean") for c in cols])


def next_base_fee(base, gas_limit, gas_used):
    """EIP-1559 base fee of the next block (0 without a base fee)."""
    target = F.expr(f"{gas_limit} div 2")
    delta = F.expr(f"(({base} * abs({gas_used} - ({gas_limit} div 2))) div nullif({gas_limit} div 2, 0)) div 8")
    b = F.col(base)
    up = b + F.greatest(delta, F.lit(1))
    down = b - delta
    value = (F.when(b.isNull(), F.lit(0))
             .when(target == 0, b)
             .when(F.col(gas_used) > target, up)
             .when(F.col(gas_used) < target, down)
             .otherwise(b))
    return value.cast("decimal(38,0)")


def flatten_blocks(blocks: DataFrame) -> DataFrame:
    """Raw block headers → the warehouse block table (one row per number)."""
    z = F.lit(0)
    cols = [
        F.col("parent_hash").alias("parent"),
        F.conv(F.regexp_replace(F.lower(F.col("nonce")), "^0x", ""), 16, 10).cast("decimal(20,0)").alias("nonce"),
        F.col("state_root"), F.col("transactions_root"), F.col("receipts_root"),
        F.lower(F.col("miner")).alias("miner"),
        F.coalesce(F.col("gas_limit"), z).alias("gas_limit"),
        F.coalesce(F.col("gas_used"), z).alias("gas_used"),
        F.col("base_fee_per_gas"),
        F.coalesce(F.col("timestamp"), z).alias("timestamp"),
        F.col("mix_hash"),
        F.coalesce(F.col("difficulty"), _wei(z)).alias("difficulty"),
        F.coalesce(F.col("total_difficulty"), _wei(z)).alias("total_difficulty"),
        F.size(F.col("uncles")).cast("bigint").alias("ommer_count"),
        F.col("uncles_hash").alias("ommer_hash"),
        F.size(F.col("transactions")).cast("bigint").alias("transaction_count"),
    ]
    one = one_block_per_height(blocks, cols)
    return one.select(
        F.coalesce(F.col("number"), z).cast("bigint").alias("number"),
        F.col("_hash").alias("hash"),
        "parent", F.coalesce(F.col("nonce"), F.lit(0).cast("decimal(20,0)")).alias("nonce"),
        "state_root", "transactions_root", "receipts_root", "miner",
        "gas_limit", "gas_used",
        F.coalesce(F.col("base_fee_per_gas"), _wei(z)).alias("base_fee_per_gas"),
        next_base_fee("base_fee_per_gas", "gas_limit", "gas_used").alias("next_base_fee_per_gas"),
        "timestamp", "mix_hash", "difficulty", "total_difficulty",
        "ommer_count", "ommer_hash", "transaction_count",
    )


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """Whole raw blocks, one per number (largest hash).  Used where the
    nested transactions themselves are needed."""
    w = Window.partitionBy("number").orderBy(F.col("hash").desc())
    return blocks.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """One receipt per (block_number, transaction_index)."""
    w = Window.partitionBy("block_number", "transaction_index").orderBy(
        F.col("gas_used").desc_nulls_last(), F.col("status").desc_nulls_last(),
        F.col("effective_gas_price").desc_nulls_last(), F.col("contract_address").desc_nulls_last())
    return receipts.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def block_transactions(blocks: DataFrame) -> DataFrame:
    """One row per transaction of the distinct blocks, with block number and time."""
    return (distinct_blocks(blocks)
            .select(F.col("number").alias("block_number"), F.col("timestamp").alias("block_timestamp"),
                    F.explode("transactions").alias("t"))
            .select("block_number", "block_timestamp", "t.*"))


def _hex_body(x):
    return F.regexp_replace(F.lower(x), "^0x", "")


def flatten_transactions(blocks: DataFrame, receipts: DataFrame,
                         with_time: bool = False) -> tuple[DataFrame, DataFrame]:
    """Transactions joined to their receipts → the warehouse transaction table.

    Returns ``(rows, missing)``: ``missing`` lists transactions without a
    receipt, which are dropped from ``rows``.
    """
    txs = block_transactions(blocks)
    rec = distinct_receipts(receipts).select(
        "block_number", "transaction_index",
        F.col("gas_used").alias("r_gas_used"), F.col("effective_gas_price").alias("r_fee"),
        F.col("status").alias("r_status"), F.col("contract_address").alias("r_contract"),
        F.size("logs").cast("bigint").alias("r_logs"), F.lit(True).alias("_has_receipt"))
    joined = txs.join(rec, ["block_number", "transaction_index"], "left")
    missing = (joined.where(F.col("_has_receipt").isNull())
               .select("block_number", F.col("transaction_index").alias("idx_in_block"), "hash"))
    body = _hex_body(F.col("input"))
    n_digits = F.length(body)
    success = F.when(F.col("r_status").isNotNull(), F.col("r_status") != 0).otherwise(
        ~(F.col("r_gas_used").eqNullSafe(F.col("gas"))))
    cols = [
        F.col("block_number"),
        F.col("transaction_index").alias("idx_in_block"),
        F.col("hash"),
        F.lower(F.col("from")).alias("from"),
        F.lower(F.coalesce(F.col("to"), F.col("r_contract"))).alias("to"),
        F.col("nonce"),
        F.col("gas").alias("gas_limit"),
        F.col("r_gas_used").alias("gas_used"),
        F.coalesce(F.col("max_priority_fee_per_gas"), _wei(F.lit(0))).alias("gas_tip"),
        F.coalesce(F.col("max_fee_per_gas"), F.col("gas_price"), _wei(F.lit(0))).alias("gas_fee"),
        F.lit(None).cast("decimal(38,0)").alias("effective_tip"),
        F.col("r_fee").alias("effective_fee"),
        F.col("value"),
        F.floor(n_digits / 2).cast("bigint").alias("input_len"),
        F.concat(F.lit("0x"), F.rpad(F.substring(body, 1, 8), 8, "0")).alias("input_first_4bytes"),
        F.concat(F.lit("0x"), F.lpad(F.substring(body, -64, 64), 64, "0")).alias("input_last_32bytes"),
        F.col("to").isNull().alias("is_create"),
        success.alias("success"),
        F.col("r_logs").alias("logs_count"),
        F.pmod(F.col("v"), F.lit(256)).cast("int").alias("v"),
        F.col("r"), F.col("s"),
        F.col("access_list").isNotNull().alias("has_access_list"),
    ]
    if with_time:
        cols.append(F.col("block_timestamp"))
    rows = joined.where(F.col("_has_receipt")).select(*cols)
    return rows, missing


def ingest_progress(transactions: DataFrame) -> DataFrame:
    """Transactions held and the highest block reached."""
    return transactions.agg(F.count(F.lit(1)).cast("bigint").alias("tx_count"),
                            F.max("block_number").cast("bigint").alias("max_block"))


def flatten_events(receipts: DataFrame) -> DataFrame:
    """Receipt logs → the warehouse event table, numbered from 0 across a block."""
    rec = distinct_receipts(receipts)
    logs = rec.select("block_number", "transaction_index",
                      F.posexplode("logs").alias("pos", "log"))
    order = Window.partitionBy("block_number").orderBy("transaction_index", "pos")
    body = _hex_body(F.col("log.data"))
    topics = F.col("log.topics")

    def topic(i):
        return F.lower(F.coalesce(F.get(topics, i), F.lit(ZERO_TOPIC_HEX)))

    return logs.select(
        F.col("block_number"),
        (F.row_number().over(order) - 1).cast("bigint").alias("idx_in_block"),
        F.col("log.transaction_hash").alias("transaction"),
        F.lower(F.col("log.address")).alias("account"),
        F.floor(F.length(body) / 2).cast("bigint").alias("data_len"),
        hex_to_decimal_text(F.rpad(F.substring(body, 1, 64), 64, "0")).alias("data_prefix_u256"),
        F.concat(F.lit("0x"), F.substring(body, 1, 256)).alias("data_prefix_128bytes"),
        F.size(topics).cast("int").alias("topic_num"),
        topic(0).alias("topic0"), topic(1).alias("topic1"), topic(2).alias("topic2"),
        topic(3).alias("topic3"), topic(4).alias("topic4"),
    )


def event_hex_view(events: DataFrame) -> DataFrame:
    """The flat event table in plain hex (no ``0x``) with a chain-order id.

    ``id = block_number * 2^32 + idx_in_block``; ``tx_idx`` is the smallest id
    of the transaction's events, which keeps chain order.
    """
    ident = F.col("block_number") * F.lit(1 << 32) + F.col("idx_in_block")
    per_tx = Window.partitionBy("transaction")

    def strip(c):
        return F.regexp_replace(F.lower(F.col(c)), "^0x", "")

    prefix = strip("data_prefix_128bytes")
    return events.select(
        ident.alias("id"),
        F.min(ident).over(per_tx).alias("tx_idx"),
        strip("transaction").alias("tx_message_hash"),
        strip("account").alias("address"),
        F.col("data_len"),
        F.substring(prefix, 1, 64).alias("data_prefix32"),
        prefix.alias("data_prefix128"),
        F.col("topic_num"),
        *[strip(f"topic{i}").alias(f"topic{i}") for i in range(5)],
    )


# Warehouse extracts --------------------------------------------------------

PAIR_CREATED_HEX = "0d3648bd0f6ba80134a33ba9275ac585d9d315f0ad8355cddefde31afa28d0e9"
MINT_HEX = "4c209b5fc8ad50758f13e2e1088ba56a560dff690a1c6fef26394f4c03821c4f"
BURN_HEX = "dccd412f0b1252819cb1fd330b93224ca42612892bb3f4f789976e6d81936496"
SWAP_HEX = "d78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822"


def _event_shape(view: DataFrame, topic0: str, data_len: int, topic_num: int) -> DataFrame:
    return view.where((F.lower(F.col("topic0")) == topic0) & (F.col("data_len") == data_len)
                      & (F.col("topic_num") == topic_num))


def _last40(c):
    return F.substring(F.lower(c), -40, 40)


def _data_word(i):
    return F.substring(F.col("data_prefix128"), 1 + 64 * i, 64)


def _amount(i):
    return hex_to_decimal_text(_data_word(i))


def _extract_head():
    return [F.col("id"), F.col("tx_idx"), F.col("tx_message_hash").alias("tx_hash"),
            F.col("address").alias("contract")]


def extract_pair_created(view: DataFrame) -> DataFrame:
    return _event_shape(view, PAIR_CREATED_HEX, 64, 3).select(
        *_extract_head(), _last40(F.col("topic1")).alias("token0"),
        _last40(F.col("topic2")).alias("token1"), _last40(_data_word(0)).alias("pair"),
        _amount(1).alias("length"))


def extract_mints(view: DataFrame) -> DataFrame:
    return _event_shape(view, MINT_HEX, 64, 2).select(
        *_extract_head(), _last40(F.col("topic1")).alias("sender"),
        _amount(0).alias("amount0"), _amount(1).alias("amount1"))


def extract_burns(view: DataFrame) -> DataFrame:
    return _event_shape(view, BURN_HEX, 64, 3).select(
        *_extract_head(), _last40(F.col("topic1")).alias("sender"),
        _amount(0).alias("amount0"), _amount(1).alias("amount1"),
        _last40(F.col("topic2")).alias("to"))


def extract_swaps(view: DataFrame) -> DataFrame:
    return _event_shape(view, SWAP_HEX, 128, 3).select(
        *_extract_head(), _last40(F.col("topic1")).alias("sender"),
        _amount(0).alias("amount0In"), _amount(1).alias("amount1In"),
        _amount(2).alias("amount0Out"), _amount(3).alias("amount1Out"),
        _last40(F.col("topic2")).alias("to"))
