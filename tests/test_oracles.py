"""Jobs against reference SQL run by DuckDB over the same tables."""

import duckdb
import pytest

from blockframe.plans import queries as q
from blockframe.plans.oracles import ORACLES
from compare import assert_same
from compare import data_dir

TABLES = ["chain_logs", "chain_blocks", "chain_receipts", "market_info", "tokens", "watchlist",
          "apy_quotes", "scenarios"]


def _duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, name, scale):
    root = data_dir(scale)
    con = _duck(root)
    cur = con.execute(ORACLES[name])
    cols = [d[0] for d in cur.description]
    duck_rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    result = getattr(q, name)(spark, root)
    assert_same(result, duck_rows, cols)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_variance_short_window(spark, scale):
    """With n = 3 the variance is defined on most rows, so the values are compared too."""
    root = data_dir(scale)
    sql = ORACLES["rolling_price_variance"].replace("40000", "3").replace("39999", "2")
    cur = _duck(root).execute(sql)
    cols = [d[0] for d in cur.description]
    duck_rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    assert any(r["sigma"] is not None for r in duck_rows)
    assert_same(q.rolling_price_variance(spark, root, n=3), duck_rows, cols)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trailing_fee_apy_one_day(spark, scale):
    root = data_dir(scale)
    sql = ORACLES["trailing_fee_apy"].replace("604800", "86400")
    cur = _duck(root).execute(sql)
    cols = [d[0] for d in cur.description]
    duck_rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    assert_same(q.trailing_fee_apy(spark, root, lookback=86400), duck_rows, cols)
