"""Replayed logs and the audit of fetched ones, on rows made up for the test."""

import os
import random
import tempfile
from blockframe.plans import ingest
from blockframe.plans.chaindata import ChainData
from blockframe.schemas import TABLES

WORD = "ab" * 32


def blocks(spark, chain):
    rows = [{"number": n, "hash": h} for n, h in chain]
    return spark.createDataFrame([tuple(r.get(f.name) for f in TABLES["chain_blocks"]) for r in rows], TABLES["chain_blocks"])


def replayed(block_hash, height, index, tx, address="0xAB"):
    return (block_hash, height, index, address, tx, ["0x01"], f"0x{WORD}12")


def test_replays_follow_the_chain(spark):
    first = [replayed("0xold", 10, 0, "0xt1"), replayed("0xold", 10, 1, "0xt2"), replayed("0xnone", 12, 0, "0xt3"), replayed(None, None, None, None)]
    second = [replayed("0xnew", 10, 4, "0xt1"), replayed("0xnew", 10, 4, "0xt1"), replayed("0xnew", 10, 4, "0xt0"), replayed("0xb", 11, 0, "0xt4")]
    runs = [([(10, "0xold")], first), ([(10, "0xold"), (10, "0xnew"), (11, "0xb")], first + second)]
    random.Random(2).shuffle(runs[1][1])
    results = []
    for steps in (runs, runs[1:]):
        out = tempfile.mkdtemp(prefix="out-")
        for chain, rows in steps:
            root = tempfile.mkdtemp(prefix="raw-")
            # the largest hash is the chain's
            blocks(spark, [(n, h) for n, h in chain if h != "0xold" or len(chain) == 1]).write.parquet(os.path.join(root, "chain_blocks.parquet"))
            spark.createDataFrame(rows, TABLES["replayed_logs"]).write.parquet(os.path.join(root, "replayed_logs.parquet"))
            kept = ingest.replay_job(ChainData(spark, root), out, cut=5)
        rejects = spark.read.parquet(os.path.join(out, "replay_rejects_5"))
        results.append((sorted(map(tuple, kept.select("height", "block_index", "block_hash", "contract", "tx_hash", "words").collect())),
                        sorted(map(tuple, rejects.select("reason", "transaction_hash").collect()), key=repr)))
    assert results[0] == results[1]
    assert results[0][0] == [(10, 4, "0xnew", "0xab", "0xt1", [WORD]), (11, 0, "0xb", "0xab", "0xt4", [WORD])]
    assert results[0][1] == [("pending", None), ("replaced", "0xt1"), ("replaced", "0xt2"), ("unknown block", "0xt3")]
