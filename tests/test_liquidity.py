"""Liquidity of pools against row-by-row replays, on events made up for the test."""

import random

import pytest

from blockframe.operators import liquidity

SCHEMA = ("contract string, height long, block_index long, action string, tick_lower int, tick_upper int, value double, "
          "amount0 double, amount1 double, price double, depth double")


def event(contract, height, index, action, lower=None, upper=None, value=None, a0=None, a1=None, price=None, depth=None):
    return (contract, height, index, action, lower, upper, value, a0, a1, price, depth)


def replay(events):
    """State after each height, one event at a time."""
    out, pools = {}, {}
    for contract, height, _, action, lower, upper, value, a0, a1, price, depth in sorted(events, key=lambda e: e[:3]):
        pool = pools.setdefault(contract, [None, None, None])
        flows = out.setdefault((contract, height), [None, None, None, 0.0, 0.0])
        if action in ("Swap", "Initialize"):
            pool[:] = [price, lower, depth if action == "Swap" else 0.0]
        elif action in ("Mint", "Burn") and pool[2] is not None and lower <= pool[1] < upper:
            pool[2] += value
        if action in ("Swap", "Mint", "Burn"):
            flows[3] += a0
            flows[4] += a1
        flows[:3] = pool
    return {(*key, *row) for key, row in out.items()}


def history(rng, contract, n):
    rows = []
    for i in range(n):
        lower = rng.randrange(-5, 5)
        place = (contract, rng.randrange(100), i)
        kind = rng.choice(["Swap", "Mint", "Mint", "Mint", "Burn", "Collect", "Flash", "Initialize" if rng.random() < 0.2 else "Mint"])
        if kind == "Swap":
            rows.append(event(*place, kind, lower, None, None, rng.randrange(9), -rng.randrange(9), rng.random(), rng.randrange(1000)))
        elif kind == "Initialize":
            rows.append(event(*place, kind, lower, price=rng.random()))
        else:
            rows.append(event(*place, kind, lower, lower + rng.randrange(5), rng.randrange(100) * (-1 if kind == "Burn" else 1),
                              rng.randrange(9), rng.randrange(9)))
    return [tuple(float(x) if k > 5 and x is not None else x for k, x in enumerate(row)) for row in rows]


@pytest.fixture(scope="module")
def events():
    rng = random.Random(6)
    still = [event("no swaps", 5, 0, "Mint", 0, 4, 3.0, 1.0, 1.0), event("no swaps", 25, 0, "Collect", 0, 4)]
    return [row for c, n in (("a", 300), ("b", 40), ("c", 3)) for row in history(rng, c, n)] + still


@pytest.mark.parametrize("segment", [7, 1000])
def test_state_equals_replay(spark, events, segment):
    df = spark.createDataFrame(events, SCHEMA).repartition(4)
    assert {tuple(r) for r in liquidity.pool_block_state(df, segment).collect()} == replay(events)
    assert liquidity.pool_block_state(df.limit(0), segment).count() == 0


def test_mints_count_where_the_price_is(spark):
    rows = [event("p", 1, 0, "Swap", 5, None, None, 1.0, -1.0, 2.0, 100.0), event("p", 1, 1, "Mint", 0, 10, 10.0, 0.0, 0.0),
            event("p", 1, 2, "Mint", 6, 10, 7.0, 3.0, 0.0)]
    assert [tuple(r) for r in liquidity.pool_block_state(spark.createDataFrame(rows, SCHEMA)).collect()] == [("p", 1, 2.0, 5, 110.0, 4.0, -1.0)]


def test_profile_equals_counting(spark, events):
    want = set()
    for pool in {e[0] for e in events}:
        own = sorted((e for e in events if e[0] == pool), key=lambda e: e[1:3])
        ranges = [(e[4], e[5], e[6]) for e in own if e[3] in ("Mint", "Burn") and e[4] < e[5]]
        ticks = [e[4] for e in own if e[3] in ("Swap", "Initialize")]
        edges = sorted({t for r in ranges for t in r[:2]})
        want |= {(pool, a, b, sum(v for lo, hi, v in ranges if lo <= a and hi >= b), bool(ticks) and a <= ticks[-1] < b)
                 for a, b in zip(edges, edges[1:])}
    df = spark.createDataFrame(events, SCHEMA).repartition(4)
    assert {tuple(r) for r in liquidity.liquidity_profile(df).collect()} == want
