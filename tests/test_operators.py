"""Hand-worked cases for decoders, chain metrics, pool state and series.

All rows here are made up for the tests; addresses and hashes are synthetic.
"""

import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
import pytest
from pyspark.sql import Window

from blockframe import schemas
from blockframe.functions import words as W
from blockframe.functions.checksum import checksum_addresses, keccak256
from blockframe.operators import chain, layouts as L, logs, markets, pools, scan

ZERO_ADDR_TOPIC = "0x" + "0" * 64
PAIR = "0x" + "ab" * 20
FACTORY = "0x" + "fa" * 20


def word(n: int) -> str:
    return format(n % (1 << 256), "064x")


def addr_topic(a: str) -> str:
    return "0x" + "0" * 24 + a[2:]


def log_row(height, index, address, topics, words_hex, removed=False, tx=None, data=None):
    return (height, index, address, tx or "0x" + format(height * 1000 + index, "064x"), topics,
            data if data is not None else "0x" + "".join(words_hex), removed)


def raw_logs(spark, rows):
    return spark.createDataFrame(rows, schemas.CHAIN_LOGS)


def creation(height=1, index=0):
    # A made-up pair creation so that PAIR counts as a constant-product pair.
    return log_row(height, index, FACTORY,
                   [L.PAIR_CREATED, addr_topic("0x" + "11" * 20), addr_topic("0x" + "22" * 20)],
                   [word(int(PAIR, 16)), word(1)])


def test_word_decoding(spark):
    df = spark.createDataFrame([(word(-200), word(1 << 64), word(1 << 96))], ["a", "b", "c"])
    row = df.select(W.int_to_int(F.col("a")).alias("tick"), W.int_ok(F.col("a"), 32).alias("ok"),
                    W.uint_to_double(F.col("b")).alias("u"), W.x96_to_double(F.col("c")).alias("x")).first()
    assert row.tick == -200 and row.ok
    assert row.u == 18446744073709551616.0
    assert row.x == 1.0


def test_signed_range_checks(spark):
    vals = [(1 << 127) - 1, -(1 << 127), 1 << 127, -(1 << 127) - 1]
    df = spark.createDataFrame([(word(v),) for v in vals], ["h"])
    got = [r.ok for r in df.select(W.int_ok(F.col("h"), 128).alias("ok")).collect()]
    assert got == [True, True, False, False]


def test_transfer_zero_to_zero_and_rejects(spark):
    rows = [
        creation(),
        log_row(2, 0, PAIR, [L.TRANSFER, ZERO_ADDR_TOPIC, ZERO_ADDR_TOPIC], [word(1000)]),
        # Sync with one word only: undecodable.
        log_row(2, 1, PAIR, [L.V2_SYNC], [word(5)]),
        # Approval with an address topic whose top byte is not zero: undecodable.
        log_row(2, 2, PAIR, [L.APPROVAL, "0x01" + "0" * 22 + "11" * 20, addr_topic(PAIR)], [word(1)]),
        # Removed copy.
        log_row(2, 3, PAIR, [L.V2_SYNC], [word(1), word(2)], removed=True),
        # Approval of the largest amount with a null removed flag is kept.
        log_row(2, 4, PAIR, [L.APPROVAL, addr_topic(PAIR), addr_topic(PAIR)], [word(-1)], removed=None),
    ]
    raw = raw_logs(spark, rows)
    valid = logs.valid_logs(raw)
    ev = {r.block_index: r for r in logs.v2_pair_events(valid).collect()}
    t = ev[0]
    assert t.action == "Transfer" and t.value_in == 1000.0 and t.value_out == 1000.0
    assert t.sender is None and t.to is None
    assert 4 in ev and ev[4].action == "Approval"
    reasons = {r.block_index: r.reason for r in logs.log_rejects(raw, valid).collect()}
    assert reasons == {1: "undecodable", 2: "undecodable", 3: "removed"}


def test_v3_burn_negates(spark):
    pool = "0x" + "cd" * 20
    rows = [
        log_row(1, 0, FACTORY, [L.POOL_CREATED, addr_topic("0x" + "11" * 20), addr_topic("0x" + "22" * 20),
                                "0x" + word(3000)], [word(60), word(int(pool, 16))]),
        log_row(2, 0, pool, [L.V3_BURN, addr_topic(PAIR), "0x" + word(-10), "0x" + word(10)],
                [word(5), word(7), word(9)]),
    ]
    valid = logs.valid_logs(raw_logs(spark, rows))
    pools_df = logs.v3_pools_created(valid).first()
    assert pools_df.fee == 3000 and pools_df.tick_spacing == 60 and pools_df.pair == pool
    burn = logs.v3_pool_events(valid).first()
    assert (burn.value, burn.amount0, burn.amount1) == (-5.0, -7.0, -9.0)
    assert (burn.tick_lower, burn.tick_upper) == (-10, 10)


def test_repeats_and_orphans_collapse(spark):
    sync = [L.V2_SYNC]
    rows = [creation(),
            log_row(3, 0, PAIR, sync, [word(1), word(2)], tx="0x" + "aa" * 32),
            log_row(3, 0, PAIR, sync, [word(1), word(2)], tx="0x" + "aa" * 32),
            log_row(3, 0, PAIR, sync, [word(8), word(9)], tx="0x" + "ff" * 32, removed=True),
            log_row(3, 0, PAIR.upper().replace("0X", "0x"), sync, [word(1), word(2)], tx="0x" + "aa" * 32,
                    removed=None)]
    ev = logs.v2_pair_events(logs.valid_logs(raw_logs(spark, rows))).collect()
    assert len(ev) == 1 and ev[0].reserve0 == 1.0


def _block(number, txs, gas_used, base=None, gas_limit=30_000_000):
    return (number, "0x" + format(number, "064x"), None, "0x0000000000000042", None, None, None, "0xminer",
            gas_limit, gas_used, base, 1_700_000_000 + number, None, Decimal(0), Decimal(0), [], None, txs)


def _tx(i, value, price, gas):
    return (i, "0x" + format(i, "064x"), "0xa", "0xb", 0, gas, price, None, None, value, "0x", 27, "0x1",
            "0x2", None)


def test_block_metrics_example(spark):
    txs = [_tx(0, Decimal(10**18), Decimal(20 * 10**9), 21_000),
           _tx(1, Decimal(5 * 10**17), Decimal(30 * 10**9), 50_000)]
    blocks = spark.createDataFrame([_block(1, txs, 60_000), _block(2, [], 0), _block(2, [], 0)],
                                   schemas.CHAIN_BLOCKS)
    m = {r.height: r for r in chain.block_metrics(blocks).collect()}
    assert m[1].total_eth == 1.5 and m[1].total_fee == 1_920_000 and m[1].fee_per_gas == 32_000_000_000
    assert (m[2].tx_count, m[2].total_eth, m[2].total_fee, m[2].fee_per_gas) == (0, 0.0, 0, 0)


def test_next_base_fee(spark):
    blocks = spark.createDataFrame([_block(1, [], 200, Decimal(1000), 200), _block(2, [], 100, Decimal(1000), 200),
                                    _block(3, [], 0, Decimal(1000), 200), _block(4, [], 0, None, 200)],
                                   schemas.CHAIN_BLOCKS)
    got = {r.number: int(r.next_base_fee_per_gas) for r in chain.flatten_blocks(blocks).collect()}
    assert got == {1: 1125, 2: 1000, 3: 875, 4: 0}


def test_pair_state_and_price_example(spark):
    rows = [creation(),
            log_row(1, 1, PAIR, [L.TRANSFER, ZERO_ADDR_TOPIC, addr_topic(PAIR)], [word(100)]),
            log_row(1, 2, PAIR, [L.V2_SYNC], [word(400), word(100)]),
            log_row(2, 0, PAIR, [L.APPROVAL, addr_topic(PAIR), addr_topic(PAIR)], [word(1)])]
    ev = logs.v2_pair_events(logs.valid_logs(raw_logs(spark, rows)))
    state = pools.pair_block_state(ev)
    times = spark.createDataFrame([(1, 100), (2, 200)], "height long, timestamp long")
    out = {r.height: r for r in pools.pair_price_index(state, times).collect()}
    for h in (1, 2):
        assert (out[h].reserve0, out[h].reserve1, out[h].value) == (400.0, 100.0, 100.0)
        assert out[h].price == 4.0 and out[h].fee_index == 2.0


def test_segmented_running_matches_plain_window(spark):
    rng = random.Random(7)
    rows = []
    for c in ("a", "b"):
        for h in range(200):
            rows.append((c, h, None if rng.random() < 0.3 else rng.uniform(-5, 5)))
    df = spark.createDataFrame(rows, "contract string, height long, x double")
    seg = df.withColumn("segment", F.floor(F.col("height") / 17).cast("long"))
    got = scan.running(seg, ["contract"], ["height"], [
        ("s", "sum", "x"), ("l", "last", "x"), ("n", "count", "x"), ("f", "first", "x"), ("p", "prev", "x")])
    w = Window.partitionBy("contract").orderBy("height").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("contract", "height",
                     F.sum("x").over(w).alias("s"), F.last("x", True).over(w).alias("l"),
                     F.count(F.lit(1)).over(w).alias("n"),
                     F.first("x", True).over(Window.partitionBy("contract")).alias("f"),
                     F.lag("x").over(Window.partitionBy("contract").orderBy("height")).alias("p"))
    a = {(r.contract, r.height): r for r in got.collect()}
    for r in want.collect():
        g = a[(r.contract, r.height)]
        for k in ("l", "n", "f", "p"):
            assert g[k] == r[k]
        assert (g.s is None and r.s is None) or math.isclose(g.s, r.s, rel_tol=1e-9, abs_tol=1e-9)


def test_liquidity_width_and_collected_fees(spark):
    ev = spark.createDataFrame([
        ("p", 1, 0, "Mint", 5.0, 0, 2, None), ("p", 2, 0, "Swap", None, None, None, -5.0),
        ("p", 3, 0, "Burn", -2.0, 0, 2, None), ("p", 4, 0, "Collect", None, 0, 2, 2.0)],
        "contract string, height long, block_index long, action string, value double, tick_lower int, "
        "tick_upper int, fee1 double")
    width = {r.height: r.width_cumsum for r in pools.v3_liquidity_width(ev, 2).collect()}
    assert width == {1: 10.0, 2: None, 3: 6.0, 4: None}
    fees = {r.height: r.fees_cumsum for r in pools.v3_collected_fees(ev, 2).collect()}
    assert fees == {1: None, 2: 5.0, 3: 5.0, 4: 3.0}


def test_rolling_variance_example(spark):
    series = spark.createDataFrame([("p", h, p) for h, p in enumerate([1.0, 2.0, 3.0, 5.0, 4.0, 4.0, 9.0])],
                                   "contract string, height long, price double")
    got = {r.height: r.sigma for r in pools.rolling_price_variance(series, 3, segment_size=2).collect()}
    prices = [1.0, 2.0, 3.0, 5.0, 4.0, 4.0, 9.0]
    for h in range(7):
        if h < 2:
            assert got[h] is None
        else:
            want = pd.Series(prices[h - 2:h + 1]).var()
            assert math.isclose(got[h], want, rel_tol=1e-9)


def test_trailing_match_example(spark):
    series = spark.createDataFrame([("p", i, t, 1.0 + i * 0.01) for i, t in enumerate([0, 10, 20, 21])],
                                   "contract string, height long, timestamp long, fee_index double")
    got = {r.timestamp: r for r in pools.trailing_fee_apy(series, lookback=10, segment_seconds=7).collect()}
    assert [got[t].matched_timestamp for t in (0, 10, 20, 21)] == [0, 0, 0, 10]
    assert got[0].rate == 0.0
    assert math.isclose(got[21].rate, (1 + 0.02) ** (1 / 11) - 1, rel_tol=1e-12)


def test_market_name_example(spark):
    band = spark.createDataFrame([("PT-sUSDE-26SEP2024", 1727308800, 1.086, 1.718, 0.001, "0xm", 1)],
                                 "pt_name string, expiry long, min_apy double, max_apy double, fee_rate double, "
                                 "market_address string, height long")
    assert markets.market_names(band).first().name == "sUSDE_20240926_86_718_10"


def test_keccak_and_checksum_vectors():
    assert keccak256([b""])[0].hex() == "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    got = checksum_addresses(pd.Series(["0x5c69bee701ef814a2b6a3edd4b1652cb9cc5aa6f",
                                        "0x0000000000000000000000000000000000000001", None]))
    assert got[0] == "0x5C69bEe701ef814a2B6a3EDD4B1652CB9cc5aA6f"
    assert got[1] == "0x0000000000000000000000000000000000000001"
    assert got[2] is None or (isinstance(got[2], float) and math.isnan(got[2]))


@pytest.mark.parametrize("value", [0, 1, (1 << 53) + 1, 10**38, (1 << 128) - 1, (1 << 256) - 1])
def test_exact_decimal_text(spark, value):
    from blockframe.functions.bigint import hex_to_decimal_text
    df = spark.createDataFrame([(word(value),)], ["h"])
    assert df.select(hex_to_decimal_text(F.col("h")).alias("d")).first().d == str(value)
