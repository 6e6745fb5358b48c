"""Declared schemas of the raw chain tables and the small hand-kept inputs.

Raw tables are always read with these schemas, so a file written with extra
or differently typed columns fails loudly instead of silently changing a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

WEI = DecimalType(38, 0)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CHAIN_LOGS = _s(
    ("block_number", LongType()),
    ("log_index", LongType()),
    ("address", StringType()),
    ("transaction_hash", StringType()),
    ("topics", ArrayType(StringType())),
    ("data", StringType()),
    ("removed", BooleanType()),
)

ACCESS_ITEM = _s(("address", StringType()), ("storage_keys", ArrayType(StringType())))

TRANSACTION = _s(
    ("transaction_index", LongType()),
    ("hash", StringType()),
    ("from", StringType()),
    ("to", StringType()),
    ("nonce", LongType()),
    ("gas", LongType()),
    ("gas_price", WEI),
    ("max_fee_per_gas", WEI),
    ("max_priority_fee_per_gas", WEI),
    ("value", WEI),
    ("input", StringType()),
    ("v", LongType()),
    ("r", StringType()),
    ("s", StringType()),
    ("access_list", ArrayType(ACCESS_ITEM)),
)

CHAIN_BLOCKS = _s(
    ("number", LongType()),
    ("hash", StringType()),
    ("parent_hash", StringType()),
    ("nonce", StringType()),
    ("state_root", StringType()),
    ("transactions_root", StringType()),
    ("receipts_root", StringType()),
    ("miner", StringType()),
    ("gas_limit", LongType()),
    ("gas_used", LongType()),
    ("base_fee_per_gas", WEI),
    ("timestamp", LongType()),
    ("mix_hash", StringType()),
    ("difficulty", WEI),
    ("total_difficulty", WEI),
    ("uncles", ArrayType(StringType())),
    ("uncles_hash", StringType()),
    ("transactions", ArrayType(TRANSACTION)),
)

RECEIPT_LOG = _s(
    ("address", StringType()),
    ("topics", ArrayType(StringType())),
    ("data", StringType()),
    ("transaction_hash", StringType()),
)

CHAIN_RECEIPTS = _s(
    ("block_number", LongType()),
    ("transaction_index", LongType()),
    ("gas_used", LongType()),
    ("effective_gas_price", WEI),
    ("status", LongType()),
    ("contract_address", StringType()),
    ("logs", ArrayType(RECEIPT_LOG)),
)

MARKET_INFO = _s(
    ("market_address", StringType()),
    ("expiry", LongType()),
    ("reward_tokens", ArrayType(StringType())),
    ("tt_address", StringType()),
    ("rt_address", StringType()),
    ("pt_name", StringType()),
    ("st_address", StringType()),
)

TOKENS = _s(("rank", IntegerType()), ("name", StringType()), ("address", StringType()))

WATCHLIST = _s(
    ("dataset", StringType()),
    ("name", StringType()),
    ("contract", StringType()),
    ("created", LongType()),
    ("checkpoint", LongType()),
)

MARKET_WATCHLIST = _s(
    ("name", StringType()),
    ("contract", StringType()),
    ("created", LongType()),
    ("checkpoint", LongType()),
)

REPLAYED_LOGS = _s(
    ("block_hash", StringType()),
    ("block_number", LongType()),
    ("log_index", LongType()),
    ("address", StringType()),
    ("transaction_hash", StringType()),
    ("topics", ArrayType(StringType())),
    ("data", StringType()),
)

APY_QUOTES = _s(("pt_name", StringType()), ("min_apy", DoubleType()), ("max_apy", DoubleType()))

SCENARIOS = _s(
    ("scenario", StringType()),
    ("model", StringType()),
    ("x0", DoubleType()),
    ("y0", DoubleType()),
    ("fee_rate", DoubleType()),
    ("tick", IntegerType()),
    ("term_seconds", LongType()),
    ("lower_apy", DoubleType()),
    ("upper_apy", DoubleType()),
    ("expected_apy", DoubleType()),
)

TABLES: dict[str, StructType] = {
    "chain_logs": CHAIN_LOGS,
    "chain_blocks": CHAIN_BLOCKS,
    "chain_receipts": CHAIN_RECEIPTS,
    "market_info": MARKET_INFO,
    "tokens": TOKENS,
    "watchlist": WATCHLIST,
    "market_watchlist": MARKET_WATCHLIST,
    "replayed_logs": REPLAYED_LOGS,
    "apy_quotes": APY_QUOTES,
    "scenarios": SCENARIOS,
}

# Decoded tables.  KEY columns lead every event table.
KEY = [("height", LongType()), ("block_index", LongType()), ("contract", StringType()), ("tx_hash", StringType())]

BLOCK_METRICS = _s(
    ("height", LongType()),
    ("timestamp", LongType()),
    ("tx_count", LongType()),
    ("total_eth", DoubleType()),
    ("total_fee", LongType()),
    ("gas_used", LongType()),
    ("fee_per_gas", LongType()),
)
