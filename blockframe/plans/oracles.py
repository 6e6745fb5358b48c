"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the raw tables registered as views under their names
and decodes hex with DuckDB's own 128-bit integer casts, so it shares no
decoding code with the Spark jobs.  Tests run both and compare.
"""

from __future__ import annotations

_ZERO = "'0x' || repeat('0', 64)"

# Valid logs: live, one row per position (largest hash), whole-word data.
VALID_LOGS = f"""
valid AS (
  SELECT block_number AS height, log_index AS block_index, lower(address) AS contract,
         transaction_hash AS tx_hash,
         lower(coalesce(topics[1], {_ZERO})) AS t0,
         lower(topics[2]) AS t1, lower(topics[3]) AS t2, lower(topics[4]) AS t3,
         lower(data) AS data
  FROM (
    SELECT *, row_number() OVER (PARTITION BY block_number, log_index
                                 ORDER BY transaction_hash DESC, address DESC, data DESC) AS rn
    FROM chain_logs
    WHERE block_number IS NOT NULL AND removed IS DISTINCT FROM true
  ) WHERE rn = 1 AND regexp_full_match(lower(data), '0x([0-9a-f]{{64}})*')
)"""


def _w(i: int) -> str:
    return f"substr(data, {3 + 64 * i}, 64)"


def _has(i: int) -> str:
    return f"length(data) >= {2 + 64 * (i + 1)}"


def _topic(n: int) -> str:
    return f"substr(t{n}, 3, 64)"


def _addr_ok(h: str) -> str:
    return f"(length({h}) = 64 AND substr({h}, 1, 24) = repeat('0', 24))"


def _addr(h: str) -> str:
    return f"('0x' || substr({h}, 25, 40))"


def _u128_ok(h: str) -> str:
    return f"(substr({h}, 1, 32) = repeat('0', 32))"


def _u128(h: str) -> str:
    return f"CAST(('0x' || substr({h}, 33, 32))::UHUGEINT AS DOUBLE)"


V2_FACTORY = f"""
WITH {VALID_LOGS}
SELECT height, block_index, contract, tx_hash,
       {_addr(_topic(1))} AS token0, {_addr(_topic(2))} AS token1, {_addr(_w(0))} AS pair,
       CAST(('0x' || substr({_w(1)}, 49, 16))::UBIGINT AS BIGINT) AS all_pair_count
FROM valid
WHERE t0 = '0x0d3648bd0f6ba80134a33ba9275ac585d9d315f0ad8355cddefde31afa28d0e9'
  AND t1 IS NOT NULL AND t2 IS NOT NULL AND {_has(1)}
  AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))} AND {_addr_ok(_w(0))}
  AND substr({_w(1)}, 1, 48) = repeat('0', 48) AND substr({_w(1)}, 49, 1) < '8'
"""

_V2_ACTION = """
CASE t0
  WHEN '0x1c411e9a96e071241c2f21f7726b17ae89e3cab4c78be50e062b03a9fffbbad1' THEN 'Sync'
  WHEN '0xd78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822' THEN 'Swap'
  WHEN '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef' THEN 'Transfer'
  WHEN '0x4c209b5fc8ad50758f13e2e1088ba56a560dff690a1c6fef26394f4c03821c4f' THEN 'Mint'
  WHEN '0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925' THEN 'Approval'
  WHEN '0xdccd412f0b1252819cb1fd330b93224ca42612892bb3f4f789976e6d81936496' THEN 'Burn'
END"""

_V2_OK = f"""
CASE action
  WHEN 'Sync' THEN {_has(1)} AND {_u128_ok(_w(0))} AND {_u128_ok(_w(1))}
  WHEN 'Swap' THEN t1 IS NOT NULL AND t2 IS NOT NULL AND {_has(3)}
       AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))}
       AND {_u128_ok(_w(0))} AND {_u128_ok(_w(1))} AND {_u128_ok(_w(2))} AND {_u128_ok(_w(3))}
  WHEN 'Transfer' THEN t1 IS NOT NULL AND t2 IS NOT NULL AND {_has(0)}
       AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))} AND {_u128_ok(_w(0))}
  WHEN 'Mint' THEN t1 IS NOT NULL AND {_has(1)} AND {_addr_ok(_topic(1))}
       AND {_u128_ok(_w(0))} AND {_u128_ok(_w(1))}
  WHEN 'Approval' THEN t1 IS NOT NULL AND t2 IS NOT NULL
       AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))}
  WHEN 'Burn' THEN t1 IS NOT NULL AND t2 IS NOT NULL AND {_has(1)}
       AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))}
       AND {_u128_ok(_w(0))} AND {_u128_ok(_w(1))}
END"""

_V2_EVENTS_BODY = f"""
pairs AS (
  SELECT DISTINCT {_addr(_w(0))} AS pair FROM valid
  WHERE t0 = '0x0d3648bd0f6ba80134a33ba9275ac585d9d315f0ad8355cddefde31afa28d0e9'
    AND t1 IS NOT NULL AND t2 IS NOT NULL AND {_has(1)}
    AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))} AND {_addr_ok(_w(0))}
    AND substr({_w(1)}, 1, 48) = repeat('0', 48) AND substr({_w(1)}, 49, 1) < '8'
),
ev AS (SELECT v.* FROM valid v JOIN pairs p ON v.contract = p.pair),
typed AS (
  SELECT *,
    {_V2_ACTION} AS action
  FROM ev
),
checked AS (
  SELECT *,
    {_V2_OK} AS ok
  FROM typed WHERE action IS NOT NULL
),
v2_events AS (
  SELECT height, block_index, contract, tx_hash, action,
    CASE WHEN action IN ('Swap', 'Mint', 'Approval', 'Burn') THEN {_addr(_topic(1))} END AS sender,
    CASE WHEN action IN ('Swap', 'Approval', 'Burn') THEN {_addr(_topic(2))} END AS "to",
    CASE WHEN action = 'Transfer' AND {_addr(_topic(1))} = '0x' || repeat('0', 40) THEN {_u128(_w(0))} END AS value_in,
    CASE WHEN action = 'Transfer' AND {_addr(_topic(2))} = '0x' || repeat('0', 40) THEN {_u128(_w(0))} END AS value_out,
    CASE WHEN action IN ('Swap', 'Mint') THEN {_u128(_w(0))} END AS amount0_in,
    CASE WHEN action IN ('Swap', 'Mint') THEN {_u128(_w(1))} END AS amount1_in,
    CASE WHEN action = 'Swap' THEN {_u128(_w(2))} WHEN action = 'Burn' THEN {_u128(_w(0))} END AS amount0_out,
    CASE WHEN action = 'Swap' THEN {_u128(_w(3))} WHEN action = 'Burn' THEN {_u128(_w(1))} END AS amount1_out,
    CASE WHEN action = 'Sync' THEN {_u128(_w(0))} END AS reserve0,
    CASE WHEN action = 'Sync' THEN {_u128(_w(1))} END AS reserve1
  FROM checked WHERE ok
)"""

V2_PAIR_EVENTS = f"""
WITH {VALID_LOGS},
{_V2_EVENTS_BODY}
SELECT * FROM v2_events
"""

_PAIR_STATE_BODY = """
per_height AS (
  SELECT contract, height,
    sum(coalesce(value_in, 0) - coalesce(value_out, 0)) AS value_in,
    sum(coalesce(amount0_in, 0) - coalesce(amount0_out, 0)) AS amount0_in,
    sum(coalesce(amount1_in, 0) - coalesce(amount1_out, 0)) AS amount1_in,
    arg_max(reserve0, CASE WHEN action = 'Sync' THEN block_index END) AS r0,
    arg_max(reserve1, CASE WHEN action = 'Sync' THEN block_index END) AS r1
  FROM v2_events GROUP BY contract, height
),
pair_state AS (
  SELECT contract, height, value_in, amount0_in, amount1_in,
    last_value(r0 IGNORE NULLS) OVER w AS reserve0,
    last_value(r1 IGNORE NULLS) OVER w AS reserve1,
    sum(value_in) OVER w AS value
  FROM per_height
  WINDOW w AS (PARTITION BY contract ORDER BY height ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

PAIR_BLOCK_STATE = f"""
WITH {VALID_LOGS},
{_V2_EVENTS_BODY},
{_PAIR_STATE_BODY}
SELECT * FROM pair_state
"""

BLOCK_METRICS = """
WITH one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY number ORDER BY hash DESC) AS rn FROM chain_blocks
  ) WHERE rn = 1
),
tx AS (
  SELECT number,
    sum(CAST(coalesce(t.gas_price, 0) AS HUGEINT) * t.gas) AS wei,
    sum(CAST(coalesce(t.value, 0) AS DOUBLE) / 1e18) AS eth,
    count(*) AS n
  FROM (SELECT number, unnest(transactions) AS t FROM one) GROUP BY number
)
SELECT one.number AS height, one.timestamp, coalesce(tx.n, 0) AS tx_count,
  coalesce(tx.eth, 0.0) AS total_eth,
  CAST(coalesce(tx.wei, 0) // 1000000000 AS BIGINT) AS total_fee,
  one.gas_used,
  CAST(coalesce(tx.wei, 0) // greatest(coalesce(one.gas_used, 0), 1) AS BIGINT) AS fee_per_gas
FROM one LEFT JOIN tx ON one.number = tx.number
"""

DAILY_BLOCK_METRICS = f"""
WITH m AS ({BLOCK_METRICS})
SELECT CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS date,
  sum(total_eth) AS total_eth_sum, CAST(sum(tx_count) AS BIGINT) AS tx_count_sum,
  avg(total_fee) AS total_fee_mean, avg(gas_used) AS gas_used_mean,
  avg(fee_per_gas) AS fee_per_gas_mean, CAST(median(fee_per_gas) AS DOUBLE) AS fee_per_gas_median
FROM m WHERE timestamp > 0 GROUP BY 1
"""

TOPIC_COUNTS = f"""
WITH d AS (SELECT DISTINCT * FROM chain_logs
           WHERE block_number IS NOT NULL AND removed IS DISTINCT FROM true)
SELECT lower(coalesce(topics[1], {_ZERO})) AS topic0,
  arg_min_null(transaction_hash, (block_number, log_index, transaction_hash)) AS first_tx_hash,
  count(*) AS count
FROM d GROUP BY 1
"""

COMPLETENESS_CHECK = """
WITH h AS (SELECT number, count(*) AS n FROM chain_blocks GROUP BY number),
r AS (SELECT number // 1000000 AS cut_idx, min(number) AS first_height, max(number) AS last_height,
             sum(n) AS rows, count(*) AS heights FROM h GROUP BY 1)
SELECT cut_idx, first_height, last_height, CAST(rows AS BIGINT) AS rows, heights,
  last_height - first_height + 1 AS expected,
  last_height - first_height + 1 - heights AS missing,
  CAST(rows - heights AS BIGINT) AS repeated,
  (last_height - first_height + 1 - heights = 0 AND rows - heights = 0) AS complete
FROM r
"""

CANDIDATE_TOKEN_PAIRS = """
WITH t AS (SELECT DISTINCT rank, name, lower(address) AS address FROM tokens),
b AS (SELECT DISTINCT rank FROM t ORDER BY rank LIMIT 4)
SELECT DISTINCT a.name AS name0, a.address AS address0, c.name AS name1, c.address AS address1
FROM t a, t c
WHERE a.address <> c.address
  AND (a.rank IN (SELECT rank FROM b) OR c.rank IN (SELECT rank FROM b))
"""

FEE_TIER_COUNTS = f"""
WITH {VALID_LOGS}
SELECT CAST(('0x' || substr({_topic(3)}, 57, 8))::UBIGINT AS BIGINT) AS fee,
       CAST(('0x' || substr({_w(0)}, 57, 8))::UBIGINT AS BIGINT) AS tick_spacing,
       count(*) AS count
FROM valid
WHERE t0 = '0x783cca1c0412dd0d695e784568c96da2e9c22ff989357a2e8b1d9b2b4e6b7118'
  AND t1 IS NOT NULL AND t2 IS NOT NULL AND t3 IS NOT NULL AND {_has(1)}
  AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))} AND {_addr_ok(_w(1))}
  AND substr({_topic(3)}, 1, 56) = repeat('0', 56) AND substr({_w(0)}, 1, 56) = repeat('0', 56)
GROUP BY 1, 2
"""

_UTC_DATE = "CAST(to_timestamp({0}) AT TIME ZONE 'UTC' AS DATE)"

# Swaps of every V2 pair per UTC day of their block.
DAILY_SWAP_VOLUME = f"""
WITH {VALID_LOGS},
{_V2_EVENTS_BODY},
m AS ({BLOCK_METRICS})
SELECT e.contract, {_UTC_DATE.format("m.timestamp")} AS date, count(*) AS swap_count,
  sum(e.amount0_in + e.amount0_out) AS volume0, sum(e.amount1_in + e.amount1_out) AS volume1,
  count(DISTINCT e."to") AS traders
FROM v2_events e JOIN m ON e.height = m.height
WHERE e.action = 'Swap'
GROUP BY 1, 2
"""

# The 20 V2 pairs with most swaps.
TOP_SWAP_POOLS = f"""
WITH {VALID_LOGS},
{_V2_EVENTS_BODY},
c AS (SELECT contract, count(*) AS count FROM v2_events WHERE action = 'Swap' GROUP BY contract),
r AS (SELECT *, row_number() OVER (ORDER BY count DESC, contract ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, contract, count FROM r WHERE rank <= 20
"""

# The first 5 events of every V2 pair in chain order.
EARLIEST_EVENTS = f"""
WITH {VALID_LOGS},
{_V2_EVENTS_BODY},
r AS (SELECT *, row_number() OVER (PARTITION BY contract ORDER BY height NULLS FIRST, block_index NULLS FIRST) AS rank
      FROM v2_events)
SELECT contract, CAST(rank AS INTEGER) AS rank, height, block_index, action, tx_hash
FROM r WHERE rank <= 5
"""

COLUMN_MEANS = f"""
WITH m AS ({BLOCK_METRICS})
SELECT avg(height) AS height_mean, avg(timestamp) AS timestamp_mean, avg(tx_count) AS tx_count_mean,
  avg(total_eth) AS total_eth_mean, avg(total_fee) AS total_fee_mean, avg(gas_used) AS gas_used_mean,
  avg(fee_per_gas) AS fee_per_gas_mean
FROM m
"""

# Block metrics per range of 1,000,000 heights.
BLOCK_RANGE_SUMMARY = f"""
WITH m AS ({BLOCK_METRICS})
SELECT height // 1000000 AS cut_idx, max(height) AS max_height, min(timestamp) AS min_timestamp,
  CAST(sum(tx_count) AS BIGINT) AS tx_count, sum(total_eth) AS total_eth,
  CAST(sum(total_fee) AS BIGINT) AS total_fee, CAST(sum(gas_used) AS BIGINT) AS gas_used,
  avg(fee_per_gas) AS mean_fee_per_gas
FROM m GROUP BY 1
"""

_PRICE_INDEX_WITH = f"""
WITH {VALID_LOGS},
{_V2_EVENTS_BODY},
{_PAIR_STATE_BODY},
m AS ({BLOCK_METRICS}),
price_index AS (
  SELECT s.contract, s.height, m.timestamp, s.reserve0, s.reserve1, s.value,
    CASE WHEN s.reserve1 <> 0 THEN s.reserve0 / s.reserve1 END AS price,
    CASE WHEN s.value <> 0 AND s.reserve0 * s.reserve1 >= 0
         THEN sqrt(s.reserve0 * s.reserve1) / s.value END AS fee_index
  FROM pair_state s JOIN m ON s.height = m.height
)"""

PAIR_PRICE_INDEX = f"""{_PRICE_INDEX_WITH}
SELECT * FROM price_index
"""

# Sample variance of price over each row and the 39,999 rows before it.
ROLLING_PRICE_VARIANCE = f"""{_PRICE_INDEX_WITH}
SELECT contract, height, price,
  CASE WHEN count(*) OVER w = 40000 AND count(price) OVER w = 40000 THEN var_samp(price) OVER w END AS sigma
FROM price_index
WINDOW w AS (PARTITION BY contract ORDER BY height ROWS BETWEEN 39999 PRECEDING AND CURRENT ROW)
"""

# Per-second rate and APY of the fee index against the last row over a week earlier.
TRAILING_FEE_APY = f"""{_PRICE_INDEX_WITH},
firsts AS (
  SELECT contract, arg_min(timestamp, (timestamp, height)) AS first_ts,
    arg_min_null(fee_index, (timestamp, height)) AS first_fee
  FROM price_index GROUP BY contract
),
matched AS (
  SELECT a.contract, a.height, a.timestamp, a.fee_index,
    coalesce(b.timestamp, f.first_ts) AS matched_timestamp,
    CASE WHEN b.timestamp IS NULL THEN f.first_fee ELSE b.fee_index END AS matched_fee
  FROM price_index a
  ASOF LEFT JOIN price_index b ON a.contract = b.contract AND a.timestamp - 604800 > b.timestamp
  JOIN firsts f ON f.contract = a.contract
),
rated AS (
  SELECT *, timestamp - matched_timestamp AS dt, 1 + fee_index - matched_fee AS base FROM matched
),
r AS (
  SELECT contract, height, timestamp, fee_index, matched_timestamp,
    CASE WHEN fee_index IS NULL OR matched_fee IS NULL THEN NULL
         WHEN dt = 0 THEN 0.0
         WHEN base <= 0 THEN NULL
         ELSE pow(base, 1.0 / dt) - 1 END AS rate
  FROM rated
)
SELECT *, pow(1 + rate, 31536000) - 1 AS apy FROM r
"""

# Entry tick from the mean price of the week before 1710000000.
ENTRY_TICK = f"""{_PRICE_INDEX_WITH},
w AS (
  SELECT contract, avg(price) AS mean_price FROM price_index
  WHERE timestamp > 1710000000 - 604800 AND timestamp < 1710000000 AND price IS NOT NULL
  GROUP BY contract
)
SELECT contract, mean_price,
  CASE WHEN mean_price > 0 THEN CAST(floor(ln(mean_price) / ln(1.05)) AS INTEGER) END AS tick
FROM w
"""

# Pair state per UTC day; heights without a block take an estimated time.
DAILY_PAIR_METRICS = f"""
WITH {VALID_LOGS},
{_V2_EVENTS_BODY},
{_PAIR_STATE_BODY},
m AS ({BLOCK_METRICS}),
t AS (
  SELECT s.*, coalesce(m.timestamp, s.height * 15 + 1438269973) AS ts
  FROM pair_state s LEFT JOIN m ON s.height = m.height
),
d AS (
  SELECT contract, {_UTC_DATE.format("ts")} AS date,
    sum(value_in) AS value_in_sum, sum(amount0_in) AS amount0_in_sum, sum(amount1_in) AS amount1_in_sum,
    arg_max(reserve0, height) AS reserve0_last, arg_max(reserve1, height) AS reserve1_last,
    arg_max(value, height) AS value_last
  FROM t WHERE ts > 0 GROUP BY 1, 2
)
SELECT *, CASE WHEN value_last <> 0 THEN sqrt(reserve0_last * reserve1_last) / value_last END AS scale_last
FROM d
"""

# V3 pools created with fee tier 100.
FIND_POOLS_BY_FEE = f"""
WITH {VALID_LOGS}
SELECT {_addr(_w(1))} AS pair, height, block_index
FROM valid
WHERE t0 = '0x783cca1c0412dd0d695e784568c96da2e9c22ff989357a2e8b1d9b2b4e6b7118'
  AND t1 IS NOT NULL AND t2 IS NOT NULL AND t3 IS NOT NULL AND {_has(1)}
  AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))} AND {_addr_ok(_w(1))}
  AND substr({_topic(3)}, 1, 56) = repeat('0', 56) AND substr({_w(0)}, 1, 56) = repeat('0', 56)
  AND CAST(('0x' || substr({_topic(3)}, 57, 8))::UBIGINT AS BIGINT) = 100
"""

def _u256_double(h: str) -> str:
    """A 64-digit hex word as DOUBLE, from four 64-bit limbs."""
    limbs = [f"CAST(('0x' || substr({h}, {1 + 16 * i}, 16))::UBIGINT AS DOUBLE) * pow(2, {64 * (3 - i)})"
             for i in range(4)]
    return "(" + " + ".join(limbs) + ")"


def _i256_double(h: str) -> str:
    """A two's-complement word as DOUBLE; negatives through their complement, so no cancellation."""
    complement = f"translate({h}, '0123456789abcdef', 'fedcba9876543210')"
    return (f"(CASE WHEN substr({h}, 1, 1) >= '8' THEN -({_u256_double(complement)} + 1) "
            f"ELSE {_u256_double(h)} END)")


_V3_FACTORY_BODY = f"""
v3_factory AS (
  SELECT height, block_index, contract, tx_hash,
    {_addr(_topic(1))} AS token0, {_addr(_topic(2))} AS token1, {_addr(_w(1))} AS pair,
    CAST(('0x' || substr({_topic(3)}, 57, 8))::UBIGINT AS BIGINT) AS fee,
    CAST(('0x' || substr({_w(0)}, 57, 8))::UBIGINT AS BIGINT) AS tick_spacing
  FROM valid
  WHERE t0 = '0x783cca1c0412dd0d695e784568c96da2e9c22ff989357a2e8b1d9b2b4e6b7118'
    AND t1 IS NOT NULL AND t2 IS NOT NULL AND t3 IS NOT NULL AND {_has(1)}
    AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))} AND {_addr_ok(_w(1))}
    AND substr({_topic(3)}, 1, 56) = repeat('0', 56) AND substr({_w(0)}, 1, 56) = repeat('0', 56)
)"""

V3_FACTORY = f"""
WITH {VALID_LOGS},
{_V3_FACTORY_BODY}
SELECT * FROM v3_factory
"""

# Yield-market creations with curve parameters, joined to their metadata.
_YIELD_MARKETS_BODY = f"""
created AS (
  SELECT height, block_index, contract, tx_hash,
    {_addr(_topic(2))} AS pt_address, {_addr(_topic(1))} AS market_address,
    {_i256_double(_w(0))} * 1e-18 AS scalar, {_i256_double(_w(1))} * 1e-18 AS anchor,
    {_u256_double(_w(2))} * 1e-18 AS fee_rate
  FROM valid
  WHERE t0 = '0xae811fae25e2770b6bd1dcb1475657e8c3a976f91d1ebf081271db08eef920af'
    AND t1 IS NOT NULL AND t2 IS NOT NULL AND {_has(2)}
    AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))}
),
yield_markets AS (
  SELECT c.*, i.expiry, i.reward_tokens, i.tt_address, i.rt_address, i.pt_name, i.st_address
  FROM created c LEFT JOIN market_info i ON lower(i.market_address) = c.market_address
)"""

YIELD_MARKET_INGEST = f"""
WITH {VALID_LOGS},
{_YIELD_MARKETS_BODY}
SELECT * FROM yield_markets
"""

# Markets whose principal-token name contains 'xUSD' (case-sensitive).
FIND_MARKETS_BY_NAME = f"""
WITH {VALID_LOGS},
{_YIELD_MARKETS_BODY}
SELECT market_address, pt_name, expiry, scalar, anchor, fee_rate, height, block_index
FROM yield_markets WHERE regexp_matches(pt_name, 'xUSD')
"""

def _i128_ok(h: str) -> str:
    return (f"((substr({h}, 1, 32) = repeat('0', 32) AND substr({h}, 33, 1) < '8') OR "
            f"(substr({h}, 1, 32) = repeat('f', 32) AND substr({h}, 33, 1) >= '8'))")


def _i128(h: str) -> str:
    low = f"substr({h}, 33, 32)"
    complement = f"translate({low}, '0123456789abcdef', 'fedcba9876543210')"
    return (f"(CASE WHEN substr({h}, 1, 1) >= '8' "
            f"THEN -CAST(('0x' || {complement})::UHUGEINT + 1 AS DOUBLE) "
            f"ELSE CAST(('0x' || {low})::UHUGEINT AS DOUBLE) END)")


def _i32_ok(h: str) -> str:
    return (f"((substr({h}, 1, 56) = repeat('0', 56) AND substr({h}, 57, 1) < '8') OR "
            f"(substr({h}, 1, 56) = repeat('f', 56) AND substr({h}, 57, 1) >= '8'))")


def _i32(h: str) -> str:
    low = f"substr({h}, 57, 8)"
    complement = f"translate({low}, '0123456789abcdef', 'fedcba9876543210')"
    return (f"CAST(CASE WHEN substr({h}, 1, 1) >= '8' "
            f"THEN -(CAST(('0x' || {complement})::UBIGINT AS BIGINT) + 1) "
            f"ELSE CAST(('0x' || {low})::UBIGINT AS BIGINT) END AS INTEGER)")


def _word_ok(h: str) -> str:
    return f"regexp_full_match({h}, '[0-9a-f]{{64}}')"


def _x96(h: str) -> str:
    return f"({_u256_double(h)} * pow(2, -96))"


_V3_ACTION = """
CASE t0
  WHEN '0x98636036cb66a9c19a37435efc1e90142190214e8abeb821bdba3f2990dd4c95' THEN 'Initialize'
  WHEN '0xbdbdb71d7860376ba52b25a5028beea23581364a40522f6bcfb86bb1f2dca633' THEN 'Flash'
  WHEN '0x70935338e69775456a85ddef226c395fb668b63fa0115f5f20610b388e6ca9c0' THEN 'Collect'
  WHEN '0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67' THEN 'Swap'
  WHEN '0x7a53080ba414158be7ec69b987b5fb7d07dee101fe85488f0853ae16239d0bde' THEN 'Mint'
  WHEN '0x0c396cd989a39f4459b5fa1aed6a9a8dcdbc45908acfd67e028cd568da98982c' THEN 'Burn'
END"""

_V3_OK = f"""
CASE action
  WHEN 'Initialize' THEN {_has(1)} AND {_word_ok(_w(0))} AND {_i32_ok(_w(1))}
  WHEN 'Flash' THEN t1 IS NOT NULL AND t2 IS NOT NULL AND {_has(3)}
       AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))} AND {_i128_ok(_w(2))} AND {_i128_ok(_w(3))}
  WHEN 'Collect' THEN t1 IS NOT NULL AND t2 IS NOT NULL AND t3 IS NOT NULL AND {_has(2)}
       AND {_addr_ok(_topic(1))} AND {_addr_ok(_w(0))} AND {_i32_ok(_topic(2))} AND {_i32_ok(_topic(3))}
       AND {_i128_ok(_w(1))} AND {_i128_ok(_w(2))}
  WHEN 'Swap' THEN t1 IS NOT NULL AND t2 IS NOT NULL AND {_has(4)}
       AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))} AND {_i128_ok(_w(0))} AND {_i128_ok(_w(1))}
       AND {_word_ok(_w(2))} AND {_i32_ok(_w(4))}
  WHEN 'Mint' THEN t1 IS NOT NULL AND t2 IS NOT NULL AND t3 IS NOT NULL AND {_has(3)}
       AND {_addr_ok(_w(0))} AND {_addr_ok(_topic(1))} AND {_i32_ok(_topic(2))} AND {_i32_ok(_topic(3))}
       AND {_i128_ok(_w(1))} AND {_i128_ok(_w(2))} AND {_i128_ok(_w(3))}
  WHEN 'Burn' THEN t1 IS NOT NULL AND t2 IS NOT NULL AND t3 IS NOT NULL AND {_has(2)}
       AND {_addr_ok(_topic(1))} AND {_i32_ok(_topic(2))} AND {_i32_ok(_topic(3))}
       AND {_i128_ok(_w(0))} AND {_i128_ok(_w(1))} AND {_i128_ok(_w(2))}
END"""

# Events of every V3 pool, typed per action with signed amounts.
_V3_EVENTS_BODY = f"""
pools AS (SELECT DISTINCT pair FROM v3_factory),
v3_typed AS (
  SELECT v.*,
    {_V3_ACTION} AS action
  FROM valid v JOIN pools p ON v.contract = p.pair
),
v3_checked AS (
  SELECT *,
    {_V3_OK} AS ok
  FROM v3_typed WHERE action IS NOT NULL
),
v3_events AS (
  SELECT height, block_index, contract, tx_hash, action,
    CASE action WHEN 'Mint' THEN {_addr(_w(0))} WHEN 'Initialize' THEN NULL ELSE {_addr(_topic(1))} END AS sender,
    CASE action WHEN 'Flash' THEN {_addr(_topic(2))} WHEN 'Swap' THEN {_addr(_topic(2))}
                WHEN 'Collect' THEN {_addr(_w(0))} WHEN 'Mint' THEN {_addr(_topic(1))} END AS "to",
    CASE action WHEN 'Initialize' THEN {_i32(_w(1))} WHEN 'Swap' THEN {_i32(_w(4))}
                WHEN 'Collect' THEN {_i32(_topic(2))} WHEN 'Mint' THEN {_i32(_topic(2))}
                WHEN 'Burn' THEN {_i32(_topic(2))} END AS tick_lower,
    CASE WHEN action IN ('Collect', 'Mint', 'Burn') THEN {_i32(_topic(3))} END AS tick_upper,
    CASE action WHEN 'Mint' THEN {_i128(_w(1))} WHEN 'Burn' THEN -{_i128(_w(0))} END AS value,
    CASE action WHEN 'Swap' THEN {_i128(_w(0))} WHEN 'Mint' THEN {_i128(_w(2))}
                WHEN 'Burn' THEN -{_i128(_w(1))} END AS amount0,
    CASE action WHEN 'Swap' THEN {_i128(_w(1))} WHEN 'Mint' THEN {_i128(_w(3))}
                WHEN 'Burn' THEN -{_i128(_w(2))} END AS amount1,
    CASE action WHEN 'Flash' THEN {_i128(_w(2))} WHEN 'Collect' THEN -{_i128(_w(1))} END AS fee0,
    CASE action WHEN 'Flash' THEN {_i128(_w(3))} WHEN 'Collect' THEN -{_i128(_w(2))} END AS fee1,
    CASE action WHEN 'Initialize' THEN {_x96(_w(0))} WHEN 'Swap' THEN {_x96(_w(2))} END AS price
  FROM v3_checked WHERE ok
)"""

V3_POOL_EVENTS = f"""
WITH {VALID_LOGS},
{_V3_FACTORY_BODY},
{_V3_EVENTS_BODY}
SELECT * FROM v3_events
"""

# Decoded events per action of every V2 pair and V3 pool.
ACTION_COUNTS = f"""
WITH {VALID_LOGS},
{_V2_EVENTS_BODY},
{_V3_FACTORY_BODY},
{_V3_EVENTS_BODY}
SELECT 'v2' AS kind, contract, action, count(*) AS count FROM v2_events GROUP BY 2, 3
UNION ALL
SELECT 'v3' AS kind, contract, action, count(*) AS count FROM v3_events GROUP BY 2, 3
"""

_V3_WITH = f"""
WITH {VALID_LOGS},
{_V3_FACTORY_BODY},
{_V3_EVENTS_BODY}"""

_RUNNING = ("OVER (PARTITION BY contract ORDER BY height NULLS FIRST, block_index NULLS FIRST "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")

# Swaps, volumes, closing price and tick, and collected fees per V3 pool and UTC day.
V3_DAILY_POOL_METRICS = f"""{_V3_WITH},
m AS ({BLOCK_METRICS}),
e AS (SELECT v.*, {_UTC_DATE.format("m.timestamp")} AS date FROM v3_events v JOIN m ON v.height = m.height)
SELECT contract, date,
  count(*) FILTER (WHERE action = 'Swap') AS swap_count,
  sum(abs(amount0)) FILTER (WHERE action = 'Swap') AS volume0,
  sum(abs(amount1)) FILTER (WHERE action = 'Swap') AS volume1,
  arg_max(price, (height, block_index)) FILTER (WHERE action = 'Swap') AS close_price,
  arg_max(tick_lower, (height, block_index)) FILTER (WHERE action = 'Swap') AS close_tick,
  coalesce(sum(0 - fee0) FILTER (WHERE action = 'Collect'), 0) AS collected0,
  coalesce(sum(0 - fee1) FILTER (WHERE action = 'Collect'), 0) AS collected1
FROM e GROUP BY 1, 2
"""

# Square-root prices as token0 per token1 with c = 1e5.
V3_PRICE_SERIES = f"""{_V3_WITH}
SELECT contract, height, block_index, action, price, tick_lower AS tick,
  CASE WHEN price <> 0 THEN pow(price / 1e5, -2) END AS adjusted_price
FROM v3_events WHERE price IS NOT NULL
"""

V3_LIQUIDITY_WIDTH = f"""{_V3_WITH},
p AS (
  SELECT contract, height, block_index, action,
    CASE WHEN action IN ('Mint', 'Burn') THEN value * (tick_upper - tick_lower) END AS product
  FROM v3_events
)
SELECT *, CASE WHEN product IS NOT NULL THEN sum(product) {_RUNNING} END AS width_cumsum FROM p
"""

V3_COLLECTED_FEES = f"""{_V3_WITH}
SELECT contract, height, block_index, action, fee1, 0 - sum(fee1) {_RUNNING} AS fees_cumsum
FROM v3_events
"""

# Full-range constant-product backtest, stepping the clamped pool price row by row.
BACKTEST_CONSTANT_PRODUCT = _PRICE_INDEX_WITH.replace("WITH ", "WITH RECURSIVE ", 1) + """,
steps AS (
  SELECT pi.contract, s.scenario, pi.height, pi.timestamp, pi.price AS m, s.x0, s.y0, s.fee_rate AS f,
    row_number() OVER (PARTITION BY pi.contract, s.scenario ORDER BY pi.height) AS rn
  FROM price_index pi CROSS JOIN scenarios s
  WHERE s.model = 'constant_product' AND pi.price IS NOT NULL
),
path AS (
  SELECT contract, scenario, rn, least(greatest(x0 / y0, m / (1 + f)), m * (1 + f)) AS p
  FROM steps WHERE rn = 1
  UNION ALL
  SELECT r.contract, r.scenario, r.rn, least(greatest(path.p, r.m / (1 + r.f)), r.m * (1 + r.f))
  FROM path JOIN steps r ON r.contract = path.contract AND r.scenario = path.scenario AND r.rn = path.rn + 1
),
held AS (
  SELECT r.contract, r.scenario, r.height, r.timestamp, r.m AS price, r.f, r.rn,
    sqrt(r.x0 * r.y0) AS ts_k, path.p AS ts_price,
    sqrt(r.x0 * r.y0) * sqrt(path.p) AS xt, sqrt(r.x0 * r.y0) / sqrt(path.p) AS yt
  FROM steps r JOIN path USING (contract, scenario, rn)
),
fees AS (
  SELECT *,
    CASE WHEN rn = 1 THEN 0.0
         WHEN xt + yt * ts_price <> 0
         THEN abs(xt - lag(xt) OVER (PARTITION BY contract, scenario ORDER BY rn)) * f / (xt + yt * ts_price)
    END AS ts_fee
  FROM held
)
SELECT contract, scenario, height, timestamp, price, xt, yt, ts_k, ts_price, ts_fee,
  product(1 + ts_fee) OVER (PARTITION BY contract, scenario ORDER BY rn
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts_fee_cumsum,
  xt + yt * price AS ts_tv
FROM fees
"""

def _fees_and_value(extra: str = "", where: str = "", columns: str | None = None) -> str:
    """Fees against the previous row, their running product and the value of ``held`` rows."""
    columns = columns or "price, xt, yt, ts_k, ts_price, ts_fee, ts_fee_cumsum, ts_tv"
    return f"""
fees AS (
  SELECT *,
    CASE WHEN rn = 1 THEN 0.0
         WHEN xt + yt * ts_price <> 0
         THEN abs(xt - lag(xt) OVER (PARTITION BY contract, scenario ORDER BY rn)) * f / (xt + yt * ts_price)
    END AS ts_fee
  FROM held
),
valued AS (
  SELECT *,
    product(1 + ts_fee) OVER (PARTITION BY contract, scenario ORDER BY rn
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts_fee_cumsum,
    xt + yt * price AS ts_tv
  FROM fees
)
SELECT contract, scenario, {extra} height, timestamp, {columns} FROM valued {where}
"""


_FEES_AND_VALUE = _fees_and_value()

# Flip backtest: all in token0 above the band, all in token1 below it, else unchanged.
BACKTEST_FIXED_PRICE = _PRICE_INDEX_WITH + """,
steps AS (
  SELECT pi.contract, s.scenario, pi.height, pi.timestamp, pi.price AS m, s.x0, s.y0, s.fee_rate AS f,
    sqrt(pow(1.05, s.tick) * pow(1.05, s.tick + 1)) AS c,
    row_number() OVER (PARTITION BY pi.contract, s.scenario ORDER BY pi.height) AS rn
  FROM price_index pi CROSS JOIN scenarios s
  WHERE s.model = 'fixed_price' AND s.tick IS NOT NULL AND pi.price IS NOT NULL
),
sided AS (
  SELECT *, last_value(CASE WHEN m / (1 + f) > c THEN 1 WHEN m * (1 + f) < c THEN -1 END IGNORE NULLS)
              OVER (PARTITION BY contract, scenario ORDER BY rn
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS side
  FROM steps
),
held AS (
  SELECT contract, scenario, height, timestamp, m AS price, f, rn, x0 + y0 * c AS ts_k, c AS ts_price,
    CASE side WHEN 1 THEN x0 + y0 * c WHEN -1 THEN 0.0 ELSE x0 END AS xt,
    CASE side WHEN 1 THEN 0.0 WHEN -1 THEN (x0 + y0 * c) / c ELSE y0 END AS yt
  FROM sided
),""" + _FEES_AND_VALUE

# Position confined to [1.05^tick, 1.05^(tick+1)], stepping the doubly clamped price row by row.
BACKTEST_CONCENTRATED = _PRICE_INDEX_WITH.replace("WITH ", "WITH RECURSIVE ", 1) + """,
params AS (
  SELECT scenario, x0, y0, fee_rate AS f, pow(1.05, tick) AS l, pow(1.05, tick + 1) AS r,
    1 - sqrt(pow(1.05, tick)) / sqrt(pow(1.05, tick + 1)) AS qa,
    x0 / sqrt(pow(1.05, tick + 1)) + y0 * sqrt(pow(1.05, tick)) AS qb
  FROM scenarios WHERE model = 'concentrated' AND tick IS NOT NULL
),
sized AS (
  SELECT *, (qb + sqrt(qb * qb + 4 * qa * x0 * y0)) / (2 * qa) AS k FROM params
),
steps AS (
  SELECT pi.contract, z.scenario, pi.height, pi.timestamp, pi.price AS m, z.f, z.l, z.r, z.k,
    pow(z.x0 / z.k + sqrt(z.l), 2) AS p0,
    row_number() OVER (PARTITION BY pi.contract, z.scenario ORDER BY pi.height) AS rn
  FROM price_index pi CROSS JOIN sized z WHERE pi.price IS NOT NULL
),
path AS (
  SELECT contract, scenario, rn,
    least(greatest(least(greatest(p0, m / (1 + f)), m * (1 + f)), l), r) AS p
  FROM steps WHERE rn = 1
  UNION ALL
  SELECT s.contract, s.scenario, s.rn,
    least(greatest(least(greatest(path.p, s.m / (1 + s.f)), s.m * (1 + s.f)), s.l), s.r)
  FROM path JOIN steps s ON s.contract = path.contract AND s.scenario = path.scenario AND s.rn = path.rn + 1
),
held AS (
  SELECT s.contract, s.scenario, s.height, s.timestamp, s.m AS price, s.f, s.rn, s.k AS ts_k,
    path.p AS ts_price, s.k * (sqrt(path.p) - sqrt(s.l)) AS xt, s.k * (1 / sqrt(path.p) - 1 / sqrt(s.r)) AS yt
  FROM steps s JOIN path USING (contract, scenario, rn)
),""" + _FEES_AND_VALUE

# Flip backtests at every tick-less fee, entered at each pair's entry tick, for 90 days from 1710000000.
_FEE_SWEEP_WITH = _PRICE_INDEX_WITH + """,
ticks AS (
  SELECT contract, CASE WHEN avg(price) > 0 THEN CAST(floor(ln(avg(price)) / ln(1.05)) AS INTEGER) END AS tick
  FROM price_index
  WHERE timestamp > 1710000000 - 604800 AND timestamp < 1710000000 AND price IS NOT NULL
  GROUP BY contract
),
steps AS (
  SELECT pi.contract, s.scenario, t.tick, pi.height, pi.timestamp, pi.price AS m, s.x0, s.y0, s.fee_rate AS f,
    sqrt(pow(1.05, t.tick) * pow(1.05, t.tick + 1)) AS c,
    row_number() OVER (PARTITION BY pi.contract, s.scenario ORDER BY pi.height) AS rn
  FROM price_index pi JOIN ticks t ON t.contract = pi.contract AND t.tick IS NOT NULL
  CROSS JOIN scenarios s
  WHERE s.model = 'fixed_price' AND s.tick IS NULL AND pi.price IS NOT NULL
    AND pi.timestamp > 1710000000 AND pi.timestamp < 1710000000 + 7776000
),
sided AS (
  SELECT *, last_value(CASE WHEN m / (1 + f) > c THEN 1 WHEN m * (1 + f) < c THEN -1 END IGNORE NULLS)
              OVER (PARTITION BY contract, scenario ORDER BY rn
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS side
  FROM steps
),
held AS (
  SELECT contract, scenario, tick, height, timestamp, m AS price, f, rn, x0 + y0 * c AS ts_k, c AS ts_price,
    CASE side WHEN 1 THEN x0 + y0 * c WHEN -1 THEN 0.0 ELSE x0 END AS xt,
    CASE side WHEN 1 THEN 0.0 WHEN -1 THEN (x0 + y0 * c) / c ELSE y0 END AS yt
  FROM sided
),"""

BACKTEST_FEE_SWEEP = _FEE_SWEEP_WITH + _fees_and_value("tick,")

BACKTEST_TRADES = _FEE_SWEEP_WITH + _fees_and_value(
    "tick,", "WHERE ts_fee > 0", "price, xt, yt, ts_fee, ts_fee_cumsum, ts_tv")

_MARKET_ACTION = """
CASE t0
  WHEN '0xb4c03061fb5b7fed76389d5af8f2e0ddb09f8c70d1333abbb62582835e10accb' THEN 'Mint'
  WHEN '0x829000a5bc6a12d46e30cdcecd7c56b1efd88f6d7d059da6734a04f3764557c4' THEN 'Swap'
  WHEN '0x5c0e21d57bb4cf91d8fe238d6f92e2685a695371b19209afcce6217b478f83e1' THEN 'Rate'
  WHEN '0x4cf25bc1d991c17529c25213d3cc0cda295eeaad5f13f361969b12ea48015f90' THEN 'Burn'
  WHEN '0x78d61a0c27b13f43911095f9f356f14daa3cd8b125eea1aa22421245e90e813d' THEN 'Rewards'
  WHEN '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef' THEN 'Transfer'
  WHEN '0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925' THEN 'Approval'
END"""

_MARKET_OK = f"""
CASE action
  WHEN 'Mint' THEN t1 IS NOT NULL AND {_has(2)} AND {_addr_ok(_topic(1))}
       AND {_i128_ok(_w(0))} AND {_i128_ok(_w(1))} AND {_i128_ok(_w(2))}
  WHEN 'Swap' THEN t1 IS NOT NULL AND t2 IS NOT NULL AND {_has(3)}
       AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))} AND {_i128_ok(_w(0))} AND {_i128_ok(_w(1))}
       AND {_u128_ok(_w(2))} AND {_u128_ok(_w(3))}
  WHEN 'Rate' THEN {_has(0)} AND {_i128_ok(_w(0))}
  WHEN 'Burn' THEN t1 IS NOT NULL AND {_has(2)} AND {_addr_ok(_topic(1))}
       AND {_i128_ok(_w(0))} AND {_i128_ok(_w(1))} AND {_i128_ok(_w(2))}
  WHEN 'Rewards' THEN t1 IS NOT NULL AND {_addr_ok(_topic(1))}
  ELSE t1 IS NOT NULL AND t2 IS NOT NULL AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))}
END"""

# Events of every yield market, typed per action (amounts unscaled).
_MARKET_EVENTS_BODY = f"""
markets AS (SELECT DISTINCT market_address FROM created),
mk_typed AS (
  SELECT v.*,
    {_MARKET_ACTION} AS action
  FROM valid v JOIN markets k ON v.contract = k.market_address
),
mk_checked AS (
  SELECT *,
    {_MARKET_OK} AS ok
  FROM mk_typed WHERE action IS NOT NULL
),
market_events AS (
  SELECT height, block_index, contract, tx_hash, action,
    CASE WHEN action IN ('Swap', 'Transfer', 'Approval') THEN {_addr(_topic(1))} END AS sender,
    CASE WHEN action IN ('Mint', 'Burn', 'Rewards') THEN {_addr(_topic(1))}
         WHEN action IN ('Swap', 'Transfer', 'Approval') THEN {_addr(_topic(2))} END AS "to",
    CASE action WHEN 'Mint' THEN {_i128(_w(0))} WHEN 'Burn' THEN -{_i128(_w(0))} END AS value,
    CASE action WHEN 'Mint' THEN {_i128(_w(2))} WHEN 'Swap' THEN {_i128(_w(0))}
                WHEN 'Burn' THEN -{_i128(_w(2))} END AS pt_value,
    CASE action WHEN 'Mint' THEN {_i128(_w(1))} WHEN 'Swap' THEN {_i128(_w(1))}
                WHEN 'Burn' THEN -{_i128(_w(1))} END AS tt_value,
    CASE WHEN action = 'Swap' THEN {_u128(_w(2))} END AS fee1,
    CASE WHEN action = 'Swap' THEN {_u128(_w(3))} END AS fee2,
    CASE WHEN action = 'Rate' THEN {_i128(_w(0))} END AS ln_fee_rate
  FROM mk_checked WHERE ok
)"""

_MARKET_WITH = f"""
WITH {VALID_LOGS},
{_YIELD_MARKETS_BODY},
{_MARKET_EVENTS_BODY}"""

YIELD_MARKET_EVENTS = f"""{_MARKET_WITH}
SELECT * FROM market_events
"""

# Swaps, PT volume, fees, closing implied rate, mints and burns per market and UTC day.
MARKET_DAILY_METRICS = f"""{_MARKET_WITH},
m AS ({BLOCK_METRICS}),
e AS (SELECT v.*, {_UTC_DATE.format("m.timestamp")} AS date FROM market_events v JOIN m ON v.height = m.height)
SELECT contract, date,
  count(*) FILTER (WHERE action = 'Swap') AS swap_count,
  sum(abs(pt_value)) FILTER (WHERE action = 'Swap') AS pt_volume,
  coalesce(sum(fee1) FILTER (WHERE action = 'Swap'), 0) AS fee_sum,
  arg_max(ln_fee_rate, (height, block_index)) FILTER (WHERE action = 'Rate') * 1e-18 AS close_ln_implied_rate,
  count(*) FILTER (WHERE action = 'Mint') AS mints,
  count(*) FILTER (WHERE action = 'Burn') AS burns
FROM e GROUP BY 1, 2
"""

MARKET_IMPLIED_APY_SERIES = f"""{_MARKET_WITH},
m AS ({BLOCK_METRICS})
SELECT e.contract, e.height, e.block_index, m.timestamp, e.ln_fee_rate * 1e-18 AS ln_implied_rate,
  exp(e.ln_fee_rate * 1e-18) - 1 AS implied_apy
FROM market_events e JOIN m ON e.height = m.height
WHERE e.action = 'Rate'
"""

NORMALIZE_LOGS = f"""
SELECT coalesce(block_number, 0) AS height, coalesce(log_index, 0) AS block_index,
  lower(address) AS contract, coalesce(transaction_hash, {_ZERO}) AS tx_hash,
  coalesce(topics[1], {_ZERO}) AS topic0, topics[2] AS topic1, topics[3] AS topic2, topics[4] AS topic3,
  regexp_extract_all(lower(substr(data, 3)), '.{{64}}') AS words, removed
FROM chain_logs
"""

# Block headers, one per number (largest hash), with the next base fee by the EIP-1559 rule.
FLATTEN_BLOCKS = """
WITH one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY number ORDER BY hash DESC) AS rn FROM chain_blocks
  ) WHERE rn = 1
),
fee AS (
  SELECT *, CAST(base_fee_per_gas AS HUGEINT) AS base, gas_limit // 2 AS target FROM one
)
SELECT coalesce(number, 0) AS number, hash, parent_hash AS parent,
  CAST(('0x' || substr(nonce, 3))::UBIGINT AS DECIMAL(20, 0)) AS nonce,
  state_root, transactions_root, receipts_root, miner, gas_limit, gas_used,
  CAST(coalesce(base, 0) AS DECIMAL(38, 0)) AS base_fee_per_gas,
  CAST(CASE WHEN base IS NULL THEN 0
            WHEN gas_used > target THEN base + greatest(base * (gas_used - target) // target // 8, 1)
            WHEN gas_used < target THEN base - base * (target - gas_used) // target // 8
            ELSE base END AS DECIMAL(38, 0)) AS next_base_fee_per_gas,
  timestamp, mix_hash, difficulty, total_difficulty,
  CAST(len(uncles) AS BIGINT) AS ommer_count, uncles_hash AS ommer_hash,
  CAST(len(transactions) AS BIGINT) AS transaction_count
FROM fee
"""

_CANDIDATES_BODY = """
tk AS (SELECT DISTINCT rank, name, lower(address) AS address FROM tokens),
base_ranks AS (SELECT DISTINCT rank FROM tk ORDER BY rank LIMIT 4),
candidates AS (
  SELECT DISTINCT a.name AS name0, a.address AS address0, c.name AS name1, c.address AS address1
  FROM tk a, tk c
  WHERE a.address <> c.address
    AND (a.rank IN (SELECT rank FROM base_ranks) OR c.rank IN (SELECT rank FROM base_ranks))
)"""

# New pairs of the busiest V2 factory between candidate tokens, not yet on the watchlist.
DISCOVER_V2_PAIRS = f"""
WITH {VALID_LOGS},
{_CANDIDATES_BODY},
v2_factory AS ({V2_FACTORY.replace(f"WITH {VALID_LOGS}", "", 1)}),
factory AS (
  SELECT contract FROM v2_factory GROUP BY contract ORDER BY count(*) DESC, contract ASC LIMIT 1
)
SELECT c.name0 || '_' || c.name1 AS name, f.pair AS contract, f.height AS created
FROM v2_factory f
JOIN factory USING (contract)
JOIN candidates c ON lower(f.token0) = c.address0 AND lower(f.token1) = c.address1
WHERE c.name0 || '_' || c.name1 NOT IN (SELECT name FROM watchlist WHERE dataset = 'v2_pairs')
"""

# New pools of the busiest V3 factory between candidate tokens, named with fee and spacing.
DISCOVER_V3_POOLS = f"""
WITH {VALID_LOGS},
{_CANDIDATES_BODY},
{_V3_FACTORY_BODY},
factory AS (
  SELECT contract FROM v3_factory GROUP BY contract ORDER BY count(*) DESC, contract ASC LIMIT 1
),
named AS (
  SELECT c.name0 || '_' || c.name1 || '_' || CAST(f.fee AS VARCHAR) || '_' || CAST(f.tick_spacing AS VARCHAR)
           AS name, f.pair AS contract, f.height AS created
  FROM v3_factory f
  JOIN factory USING (contract)
  JOIN candidates c ON lower(f.token0) = c.address0 AND lower(f.token1) = c.address1
)
SELECT * FROM named WHERE name NOT IN (SELECT name FROM watchlist WHERE dataset = 'v3_pools')
"""

_APY_BAND_WITH = f"""
WITH {VALID_LOGS},
{_YIELD_MARKETS_BODY},
m AS ({BLOCK_METRICS}),
t AS (
  SELECT y.market_address, y.height, y.block_index, m.timestamp, y.pt_name, y.expiry, y.fee_rate,
    y.scalar, y.anchor, (y.expiry - m.timestamp) / 86400.0 AS d
  FROM yield_markets y JOIN m ON y.height = m.height
),
r AS (
  SELECT *, CASE WHEN expiry IS NOT NULL AND d > 0 AND scalar * 365 / d <> 0 THEN scalar * 365 / d END AS s
  FROM t
),
b AS (
  SELECT *, anchor + ln(9) / s AS max_rate, anchor - ln(9) / s AS min_rate FROM r
),
band AS (
  SELECT *,
    CASE WHEN min_rate >= 0 THEN pow(min_rate, 365 / d) END AS min_apy,
    CASE WHEN s IS NOT NULL AND anchor >= 0 THEN pow(anchor, 365 / d) END AS expected_apy,
    CASE WHEN max_rate >= 0 THEN pow(max_rate, 365 / d) END AS max_apy
  FROM b
)"""

# APY growth factors of each market's curve at creation.
MARKET_APY_BAND = f"""{_APY_BAND_WITH}
SELECT market_address, height, block_index, timestamp, pt_name, expiry, fee_rate, min_rate, max_rate,
  min_apy, expected_apy, max_apy
FROM band
"""

# Quoted APY ranges against the curve parameters of the markets they name.
CALIBRATE_MARKETS = f"""{_APY_BAND_WITH},
q AS (
  SELECT q.pt_name, q.min_apy, q.max_apy, band.market_address, band.scalar, band.anchor,
    (band.expiry - band.timestamp) / 86400.0 AS delta
  FROM apy_quotes q LEFT JOIN band ON q.pt_name = band.pt_name
),
z AS (
  SELECT *, pow(1 + min_apy / 100, delta / 365) AS min_rate, pow(1 + max_apy / 100, delta / 365) AS max_rate
  FROM q
),
e AS (SELECT *, (min_rate + max_rate) / 2 AS expected_rate FROM z),
k AS (
  SELECT *,
    CASE WHEN max_rate - min_rate <> 0 THEN ln(9) / ((max_rate - min_rate) / 2) END AS scalar0,
    CASE WHEN greatest(max_rate - expected_rate, expected_rate - 1) <> 0
         THEN ln(9) / greatest(max_rate - expected_rate, expected_rate - 1) END AS scalar1
  FROM e
),
a AS (SELECT *, scalar0 / 365 * delta AS scalar0_apy, scalar1 / 365 * delta AS scalar1_apy FROM k)
SELECT pt_name, min_apy, max_apy, market_address, delta, min_rate, max_rate, expected_rate,
  scalar0, scalar1, scalar0_apy, scalar1_apy,
  CASE WHEN expected_rate - 1 <> 0 THEN (anchor - 1) / (expected_rate - 1) END AS test_a,
  CASE WHEN scalar <> 0 THEN scalar0_apy / scalar END AS test_c0,
  CASE WHEN scalar <> 0 THEN scalar1_apy / scalar END AS test_c1
FROM a
"""

# Every market named token_yyyyMMdd_min_max_fee, without those already on the watchlist.
DISCOVER_YIELD_MARKETS = f"""{_APY_BAND_WITH},
parts AS (SELECT *, string_split(pt_name, '-') AS p FROM band),
named AS (
  SELECT market_address AS contract, height AS created,
    replace(
      CASE WHEN len(p) < 3 THEN '' ELSE array_to_string(p[2:len(p) - 1], '-') END
      || '_' || strftime(to_timestamp(expiry) AT TIME ZONE 'UTC', '%Y%m%d')
      || '_' || CAST(CAST(round((min_apy - 1) * 1000) AS BIGINT) AS VARCHAR)
      || '_' || CAST(CAST(round((max_apy - 1) * 1000) AS BIGINT) AS VARCHAR)
      || '_' || CAST(CAST(round(fee_rate * 10000) AS BIGINT) AS VARCHAR),
      '+', 'p') AS name
  FROM parts
)
SELECT name, contract, created FROM named
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM watchlist)
"""

_PAIR_CREATED_OK = f"""(t1 IS NOT NULL AND t2 IS NOT NULL AND {_has(1)}
  AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))} AND {_addr_ok(_w(0))}
  AND substr({_w(1)}, 1, 48) = repeat('0', 48) AND substr({_w(1)}, 49, 1) < '8')"""

_POOL_CREATED_OK = f"""(t1 IS NOT NULL AND t2 IS NOT NULL AND t3 IS NOT NULL AND {_has(1)}
  AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))} AND {_addr_ok(_w(1))}
  AND substr({_topic(3)}, 1, 56) = repeat('0', 56) AND substr({_w(0)}, 1, 56) = repeat('0', 56))"""

_MARKET_CREATED_OK = f"""(t1 IS NOT NULL AND t2 IS NOT NULL AND {_has(2)}
  AND {_addr_ok(_topic(1))} AND {_addr_ok(_topic(2))})"""

# Every distinct raw log that no decoder accepts, with the first reason that applies.
LOG_REJECTS = f"""
WITH {VALID_LOGS},
{_V2_EVENTS_BODY},
{_V3_FACTORY_BODY},
{_YIELD_MARKETS_BODY},
kinds AS (
  SELECT contract, CASE min(pr) WHEN 1 THEN 'v2' WHEN 2 THEN 'v3' ELSE 'market' END AS kind
  FROM (SELECT pair AS contract, 1 AS pr FROM pairs
        UNION ALL SELECT pair, 2 FROM v3_factory
        UNION ALL SELECT market_address, 3 FROM created)
  GROUP BY contract
),
rj_rows AS (
  SELECT d.block_number AS height, d.log_index AS block_index, lower(d.address) AS contract,
    d.transaction_hash AS tx_hash, lower(coalesce(d.topics[1], {_ZERO})) AS t0,
    lower(d.topics[2]) AS t1, lower(d.topics[3]) AS t2, lower(d.topics[4]) AS t3,
    lower(d.data) AS data, d.removed, k.kind
  FROM (SELECT DISTINCT * FROM chain_logs) d LEFT JOIN kinds k ON lower(d.address) = k.contract
),
rj_typed AS (
  SELECT *, CASE kind WHEN 'v2' THEN {_V2_ACTION} WHEN 'v3' THEN {_V3_ACTION}
                      WHEN 'market' THEN {_MARKET_ACTION} END AS action
  FROM rj_rows
),
rj_checked AS (
  SELECT *, CASE kind WHEN 'v2' THEN {_V2_OK} WHEN 'v3' THEN {_V3_OK} WHEN 'market' THEN {_MARKET_OK} END AS ok
  FROM rj_typed
),
rj AS (
  SELECT height, block_index, contract, tx_hash, t0 AS topic0,
    CASE WHEN height IS NULL THEN 'pending'
         WHEN removed IS NOT DISTINCT FROM true THEN 'removed'
         WHEN NOT regexp_full_match(data, '0x([0-9a-f]{{64}})*') THEN 'malformed'
         WHEN t0 = '0x0d3648bd0f6ba80134a33ba9275ac585d9d315f0ad8355cddefde31afa28d0e9'
           THEN CASE WHEN NOT {_PAIR_CREATED_OK} THEN 'undecodable' END
         WHEN t0 = '0x783cca1c0412dd0d695e784568c96da2e9c22ff989357a2e8b1d9b2b4e6b7118'
           THEN CASE WHEN NOT {_POOL_CREATED_OK} THEN 'undecodable' END
         WHEN t0 = '0xae811fae25e2770b6bd1dcb1475657e8c3a976f91d1ebf081271db08eef920af'
           THEN CASE WHEN NOT {_MARKET_CREATED_OK} THEN 'undecodable' END
         WHEN kind IS NULL THEN 'untracked'
         WHEN action IS NULL THEN 'unknown_topic'
         WHEN NOT ok THEN 'undecodable'
    END AS reason
  FROM rj_checked
)
SELECT * FROM rj WHERE reason IS NOT NULL
"""

def _last(column: str) -> str:
    """The day's last non-null value of a column by (height, block_index), a null index first."""
    name = column.strip('"')
    return f"arg_max({column}, (height, coalesce(block_index, -9223372036854775807))) AS {name}_last"


# V3 pool events rolled up to UTC days: means of the doubles, last value of every column.
DAILY_INFERRED_METRICS = f"""{_V3_WITH},
m AS ({BLOCK_METRICS}),
e AS (
  SELECT v.*, coalesce(m.timestamp, v.height * 15 + 1438269973) AS timestamp
  FROM v3_events v LEFT JOIN m ON v.height = m.height
)
SELECT {_UTC_DATE.format("timestamp")} AS date,
  avg(value) AS value_mean, avg(amount0) AS amount0_mean, avg(amount1) AS amount1_mean,
  avg(fee0) AS fee0_mean, avg(fee1) AS fee1_mean, avg(price) AS price_mean,
  {", ".join(_last(c) for c in ("height", "block_index", "contract", "tx_hash", "action", "sender",
                                '"to"', "tick_lower", "tick_upper", "value", "amount0", "amount1",
                                "fee0", "fee1", "price", "timestamp"))}
FROM e WHERE timestamp > 0
GROUP BY 1
"""

ORACLES: dict[str, str] = {
    "v2_factory_ingest": V2_FACTORY,
    "v2_pair_ingest": V2_PAIR_EVENTS,
    "pair_block_state": PAIR_BLOCK_STATE,
    "block_metrics_ingest": BLOCK_METRICS,
    "completeness_check": COMPLETENESS_CHECK,
    "column_means": COLUMN_MEANS,
    "block_range_summary": BLOCK_RANGE_SUMMARY,
    "pair_price_index": PAIR_PRICE_INDEX,
    "v3_factory_ingest": V3_FACTORY,
    "yield_market_ingest": YIELD_MARKET_INGEST,
    "find_markets_by_name": FIND_MARKETS_BY_NAME,
    "v3_pool_ingest": V3_POOL_EVENTS,
    "v3_price_series": V3_PRICE_SERIES,
    "v3_liquidity_width": V3_LIQUIDITY_WIDTH,
    "v3_collected_fees": V3_COLLECTED_FEES,
    "rolling_price_variance": ROLLING_PRICE_VARIANCE,
    "trailing_fee_apy": TRAILING_FEE_APY,
    "entry_tick": ENTRY_TICK,
    "yield_market_event_ingest": YIELD_MARKET_EVENTS,
    "market_implied_apy_series": MARKET_IMPLIED_APY_SERIES,
    "normalize_logs": NORMALIZE_LOGS,
    "market_apy_band": MARKET_APY_BAND,
    "calibrate_markets": CALIBRATE_MARKETS,
    "discover_yield_markets": DISCOVER_YIELD_MARKETS,
    "log_rejects": LOG_REJECTS,
    # The streaming jobs end with exactly the rows of their batch counterparts.
    "v2_pair_stream_ingest": V2_PAIR_EVENTS,
    "block_metrics_stream": BLOCK_METRICS,
}
