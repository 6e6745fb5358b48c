"""Stored datasets by name and in the catalog, on rows made up for the test."""

import os

import pytest

from blockframe.operators import layouts as L
from blockframe.sources import datasets, storage

PAIR = "0x" + "Ab" * 20


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Two ranges in an older layout, beside a dataset whose name begins alike."""
    root = str(tmp_path_factory.mktemp("store"))
    for cut, height in ((0, 5), (1, 15)):
        spark.sql(f"select cast({height} as decimal(20,0)) height, cast(null as decimal(20,0)) block_index, '{PAIR}' contract, '0xt' tx_hash, "
                  f"'Sync' action, cast(null as string) sender, 1.5D reserve0").write.parquet(f"{root}/events_10.{cut}.parquet")
    spark.range(3).write.parquet(f"{root}/events_old_10.0.parquet")
    return root


def test_all_names_read_the_same(spark, store):
    files = ["events_10.0.parquet", "events_10.1.parquet"]
    for what in ("events", "events_10", "events_10.*", files):
        got = datasets.read_events(spark, store, what, L.V2_PAIR, L.V2_PAIR_COLUMNS)
        assert got.dtypes[:4] == list(datasets._KEY) and [tuple(x) for x in got.dtypes[4:]] == list(L.V2_PAIR_COLUMNS)
        assert sorted(map(tuple, got.select("height", "block_index", "contract", "sender", "reserve0", "reserve1").collect())) == [
            (5, None, PAIR.lower(), None, 1.5, None), (15, None, PAIR.lower(), None, 1.5, None)]


def test_unknown_and_ambiguous_names(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        datasets.dataset_paths(spark, store, "event")
    for cut in (10, 20):
        spark.range(1).write.parquet(f"{tmp_path}/events_{cut}")
    with pytest.raises(ValueError):
        datasets.dataset_paths(spark, str(tmp_path), "events")
    assert datasets.dataset_paths(spark, str(tmp_path), "events_20") == [f"{tmp_path}/events_20"]


def test_catalog_lists_datasets_and_not_their_folders(spark, tmp_path):
    rows = spark.createDataFrame([(5, "a/b", "0x1"), (25, "a/b", "0x2"), (None, "c", "0x2")], "height long, name string, contract string")
    storage.merge_ranges(rows, storage.range_path(str(tmp_path), "rejects", 10), ["height"], 10)
    storage.write_per_key(rows, f"{tmp_path}/state")
    storage.merge_partitions(rows, f"{tmp_path}/tracked", ["height"], ["contract", "name"])
    spark.range(1).write.parquet(f"{tmp_path}/plain.parquet")
    got = {r["name"]: (r["prefix"], r["cut"], r["max"], r["count"], len(r["paths"])) for r in storage.dataset_catalog(spark, str(tmp_path)).collect()}
    assert set(got) == {"rejects_10", "state", "tracked", "plain"}
    assert got["rejects_10"] == ("rejects", 10, 2, 2, 3) and got["state"][:4] == ("state", None, None, 0)
