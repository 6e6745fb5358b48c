"""Jobs that run again over more logs, and values that real chains produce; all rows are made up for the test."""

import math
import os
import tempfile

import pyspark.sql.functions as F
import pytest

from blockframe.functions.checksum import to_checksum
from blockframe.operators import  markets
from blockframe.operators import layouts as L
from blockframe.plans import ingest
from blockframe.plans.chaindata import ChainData
from blockframe.schemas import TABLES
from blockframe.streaming.ingest import V2PairStream

FACTORY, PAIR, OTHER = ("0x" + c * 40 for c in "fab")
SYNC = "0x1c411e9a96e071241c2f21f7726b17ae89e3cab4c78be50e062b03a9fffbbad1"


def word(x):
    return f"{int(str(x), 16) if isinstance(x, str) else x:064x}"


def created(height, index, tx, pair=PAIR):
    topics = [L.PAIR_CREATED, "0x" + word("0x1"), "0x" + word("0x2")]
    return (height, index, FACTORY, tx, topics, "0x" + word(pair) + word(1), None)


def sync(height, index, tx, a, b, pair=PAIR):
    return (height, index, pair, tx, [SYNC], "0x" + word(a) + word(b), None)


FIRST = [created(10, 0, "0x05"), sync(11, 0, "0x06", 5, 6), sync(20, 0, "0x07", 7, 8), (30, 0, OTHER, "0x08", [SYNC], "0x12", None)]
LATER = [sync(12, 0, "0x01", 9, 9), sync(20, 1, "0x07", 1, 2), sync(11, 0, "0x99", 50, 60), (20, 0, OTHER, "0xaa", [SYNC], "0x", None),
         (30, 0, OTHER, "0x08", [SYNC], "0x34", None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, TABLES["chain_logs"])


def data(spark, rows):
    root = tempfile.mkdtemp(prefix="logs-")
    frame(spark, rows).write.parquet(os.path.join(root, "chain_logs.parquet"))
    return ChainData(spark, root)


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("second", [FIRST + LATER, FIRST])
def test_second_run_equals_one_full_run(spark, second):
    folders = [tempfile.mkdtemp(prefix="out-") for _ in range(2)]
    for out, runs in zip(folders, ([FIRST, second], [second])):
        for rows in runs:
            cd = data(spark, rows)
            events = ingest.decode_job(cd, out, "v2_pair_events", cd.v2_events, cut=10)
    twice, once = (spark.read.parquet(f"{out}/v2_pair_events_10") for out in folders)
    assert as_set(twice) == as_set(once) and once.count() == (4 if second != FIRST else 2) - (second != FIRST)
    twice, once = (spark.read.parquet(f"{out}/log_rejects_10").select("height", "reason", "log") for out in folders)
    assert as_set(twice) == as_set(once)
    assert once.where("height = 30").count() == (2 if second != FIRST else 1)
    assert events.columns[:2] == ["height", "block_index"]


ELSEWHERE = (11, 0, OTHER, "0x99", [SYNC], "0x", None)


@pytest.mark.parametrize("first, second", [
    (FIRST, [*FIRST, ELSEWHERE]),  # replaced by a log that no job decodes, the only one of its range
    ([sync(11, 0, "0x06", 5, 6)], [sync(11, 0, "0x06", 5, 6), created(25, 0, "0x05")]),  # a creation that arrives late
    (FIRST, [(10, 0, OTHER, "0x99", [SYNC], "0x", None), *FIRST[1:]]),  # a creation that is replaced
], ids=["replaced log", "late creation", "replaced creation"])
def test_ranges_without_new_rows_are_judged_anew(spark, first, second):
    folders = [tempfile.mkdtemp(prefix="out-") for _ in range(2)]
    for out, runs in zip(folders, ([first, second], [second])):
        for rows in runs:
            cd = data(spark, rows)
            ingest.decode_job(cd, out, "v2_pair_events", cd.v2_events, cut=10)
    for table in ("v2_pair_events", "log_rejects"):
        twice, once = (spark.read.schema(spark.read.parquet(f"{folders[0]}/{table}_10").schema).parquet(f"{out}/{table}_10") if os.path.exists(
            f"{out}/{table}_10") else spark.range(0) for out in folders)
        assert as_set(twice) == as_set(once)


def test_watchlist_reruns(spark):
    out, listed = tempfile.mkdtemp(prefix="out-"), [("v2_pairs", "a/b", PAIR, 10, None), ("v2_pairs", "later", PAIR, 10, 20)]
    first, second = [created(10, 0, "0x05"), sync(11, 0, "0x06", 5, 6)], [created(10, 0, "0x05"), ELSEWHERE, sync(30, 1, "0x09", 1, 1)]
    for rows, heights in ((first, {("a/b", 11)}), (second[:2], set()), (second, {("a/b", 30), ("later", 30)})):
        cd = data(spark, rows)
        spark.createDataFrame(listed, TABLES["watchlist"]).write.parquet(os.path.join(cd.root, "watchlist.parquet"))
        for _ in range(2):
            got = ingest.watchlist_job(cd, out, cut=10)
            assert {(r["name"], r["height"]) for r in got.collect()} == heights


def test_nothing_to_ingest(spark):
    cd = data(spark, [])
    assert ingest.decode_job(cd, tempfile.mkdtemp(prefix="out-"), "v2_pair_events", cd.v2_events).count() == 0
    assert ingest.pair_state_job(cd, tempfile.mkdtemp(prefix="out-")).count() == 0


def test_stream_without_creation_first_and_with_a_replaced_one(spark):
    job = V2PairStream(tempfile.mkdtemp(prefix="stream-"), cut=10)
    assert job.result(spark).count() == 0
    batches = [[sync(11, 0, "0x06", 5, 6)], [created(25, 0, "0x05")], [(25, 0, OTHER, "0x77", [SYNC], "0x", None)]]
    for k, (rows, events) in enumerate(zip(batches, [0, 1, 0])):
        for _ in range(2):  # a batch may be repeated after a failure
            job.process(frame(spark, rows), k)
            assert job.result(spark).count() == events
    assert job.pairs(spark).count() == 0


def test_checksum_of_batches_without_addresses(spark):
    df = spark.createDataFrame([(None,), (None,)], "sender string").select(to_checksum(F.col("sender")).alias("x"))
    assert [r["x"] for r in df.collect()] == [None, None]


def test_huge_yield_keeps_other_markets(spark):
    band = spark.createDataFrame([("PT-a-X", 86400, "m1", 1, 1.05, 1e30, 0.001), ("PT-b-X", 86400, "m2", 1, 1.05, 1.1, 0.001),
                                  ("PT-c-X", 86400, "m3", 1, 1.05, 1e300, 0.001)],
                                 "pt_name string, expiry long, market_address string, height long, min_apy double, max_apy double, fee_rate double")
    names = {r["market_address"]: r["name"] for r in markets.market_names(band).collect()}
    assert names["m2"] == "a_19700102_50_100_10".replace("a_", "b_") and names["m3"] is None and names["m1"].startswith("a_19700102_50_1")


SCENARIO = ("scenario string, model string, x0 double, y0 double, fee_rate double, tick int, term_seconds long, "
            "lower_apy double, upper_apy double, expected_apy double")


def rates(spark, values):
    rows = [("p", i * 70_000, 1000 + 100 * i, r) for i, r in enumerate(values)]
    return spark.createDataFrame(rows, "contract string, height long, timestamp long, rate double")


RATES = [1e-6, 3e-6, 2e-6, 2e-6]
TERM = 100_000
