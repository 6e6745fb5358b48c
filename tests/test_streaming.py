"""Streams equal the batch jobs, across batches, restarts and replays."""

import os
import tempfile

import pyspark.sql.functions as F

from blockframe.operators import chain, logs
from blockframe.session import read_table
from blockframe.streaming.ingest import BlockMetricsStream, V2PairStream, table_stream
from compare import assert_same
from compare import data_dir


def _split(df, folder, parts, seed):
    """Write the table as several files in shuffled order (late rows included)."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{p}"))


def _stage(src_dir, dst, names):
    for n in names:
        for f in os.listdir(os.path.join(src_dir, n)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src_dir, n, f), os.path.join(dst, f"{n}-{f}"))


def test_v2_pair_stream_equals_batch_after_restart(spark):
    root = data_dir("sf0.01")
    raw = read_table(spark, root, "chain_logs")
    work = tempfile.mkdtemp(prefix="stream-")
    parts_dir = os.path.join(work, "parts")
    _split(raw, parts_dir, 4, 11)
    src_root = os.path.join(work, "src")
    table = os.path.join(src_root, "chain_logs.parquet")
    os.makedirs(table)
    _stage(parts_dir, table, ["part0", "part1"])
    job = V2PairStream(os.path.join(work, "out"), cut=100)
    job.start(table_stream(spark, src_root, "chain_logs", 1)).awaitTermination()
    _stage(parts_dir, table, ["part2", "part3"])
    job.start(table_stream(spark, src_root, "chain_logs", 1)).awaitTermination()
    expected = logs.v2_pair_events(logs.valid_logs(raw))
    assert_same(job.result(spark), [r.asDict() for r in expected.collect()], expected.columns)


def test_block_metrics_stream_equals_batch(spark):
    root = data_dir("sf0.01")
    blocks = read_table(spark, root, "chain_blocks")
    work = tempfile.mkdtemp(prefix="stream-")
    parts_dir = os.path.join(work, "parts")
    _split(blocks, parts_dir, 3, 5)
    src_root = os.path.join(work, "src")
    table = os.path.join(src_root, "chain_blocks.parquet")
    os.makedirs(table)
    _stage(parts_dir, table, ["part0", "part1", "part2"])
    job = BlockMetricsStream(os.path.join(work, "out"), cut=100)
    job.start(table_stream(spark, src_root, "chain_blocks", 1)).awaitTermination()
    # A replayed batch after a restart must not change the result.
    job.process(read_table(spark, src_root, "chain_blocks").limit(20), 99)
    expected = chain.block_metrics(blocks)
    assert_same(job.result(spark), [r.asDict() for r in expected.collect()], expected.columns)
