"""Structured Streaming ingest of logs and blocks.

Both jobs read a raw table as a file stream and handle each micro-batch with
``foreachBatch``.  Progress lives in the stream's checkpoint; every write of
a batch is idempotent, so a batch replayed after a failure or restart leaves
the same result:

* the V2 pair stream keeps the raw rows of each batch (folder per batch id,
  overwritten on replay) and recomputes the decoded rows of every height
  range the batch touches, plus the ranges holding earlier logs of pairs
  whose creation the batch brings or replaces.  Repeats, orphans and late logs therefore resolve
  exactly as in the batch job, across batch boundaries.
* the block metrics stream merges each batch into its height ranges, the
  largest hash winning per height.
"""

from __future__ import annotations

import os

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blockframe import schemas
from blockframe.operators import chain, logs
from blockframe.operators.layouts import PAIR_CREATED
from blockframe.sources import storage


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream.  ``<root>/<name>.parquet`` may be a folder
    of files (new files are picked up as they land) or a single file."""
    path = os.path.join(root, f"{name}.parquet")
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_file(spark, path):
        return reader.option("basePath", root).parquet(os.path.join(root, f"{name[:-1]}[{name[-1]}].parquet"))
    return reader.parquet(path)


def _cut_idx(height, cut):
    return F.floor(height / F.lit(cut)).cast("bigint")


def _in(col, values):
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


class V2PairStream:
    """Incremental decoding of constant-product pair events."""

    def __init__(self, out: str, cut: int = storage.DEFAULT_CUT):
        self.out, self.cut = out, cut
        self.raw = os.path.join(out, "raw_logs")
        self.factory = os.path.join(out, "v2_factory")
        self.sink = storage.range_path(out, "v2_pair_events", cut)
        self.rejects = storage.range_path(out, "v2_rejects", cut)
        self.checkpoint = os.path.join(out, "_stream_checkpoint")

    def _pairs_before(self, spark: SparkSession, batch_id: float) -> DataFrame | None:
        """The pair creations that the last batch before ``batch_id`` left."""
        earlier = [i for i in storage.partition_values(spark, self.factory, "batch_id") if i < batch_id]
        return spark.read.parquet(os.path.join(self.factory, f"batch_id={max(earlier)}")) if earlier else None

    def pairs(self, spark: SparkSession) -> DataFrame | None:
        """The pair creations so far; none before the first batch."""
        return self._pairs_before(spark, float("inf"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.withColumn("cut_idx", _cut_idx(F.col("block_number"), self.cut)).write.mode("overwrite").partitionBy(
            "cut_idx").parquet(os.path.join(self.raw, f"batch_id={batch_id}"))
        stored = spark.read.schema(StructType([*schemas.TABLES["chain_logs"]]).add("cut_idx", "long").add("batch_id", "long")).parquet(self.raw)
        touched = stored.where(F.col("batch_id") == batch_id).select("cut_idx").distinct()
        # pairs whose creation this batch brings or replaces change ranges that hold their earlier logs
        created = logs.v2_pairs_created(logs.valid_logs_of(stored.drop("batch_id", "cut_idx"), PAIR_CREATED))
        created.write.mode("overwrite").parquet(os.path.join(self.factory, f"batch_id={batch_id}"))
        named = lambda df: df.select(F.lower("pair").alias("contract")).distinct()
        pairs = named(self._pairs_before(spark, batch_id + 1))
        before = self._pairs_before(spark, batch_id)
        before = pairs.limit(0) if before is None else named(before)
        changed = pairs.join(before, "contract", "left_anti").union(before.join(pairs, "contract", "left_anti"))
        emitted = stored.withColumn("contract", F.lower("address")).join(changed, "contract", "left_semi").select("cut_idx")
        ranges = [r[0] for r in touched.union(emitted).distinct().collect()]
        if not ranges:
            return

        in_range = stored.where(_in("cut_idx", ranges)).drop("batch_id", "cut_idx")
        valid = logs.valid_logs(in_range)
        events = logs.v2_pair_events(valid, pairs.withColumnRenamed("contract", "pair"))
        self._replace(events, self.sink, ranges)
        kinds = pairs.withColumn("kind", F.lit("v2"))
        self._replace(logs.log_rejects(in_range, valid, kinds), self.rejects, ranges)

    def _replace(self, rows: DataFrame, path: str, ranges: list[int | None]) -> None:
        """Write ``rows`` in place of all that ``ranges`` held.

        Every range also gets one blank row, so that a range without rows is replaced too.
        """
        spark = rows.sparkSession
        blank = spark.createDataFrame([(r,) for r in ranges], "cut_idx long").withColumn("blank", F.lit(True))
        kept = rows.withColumn("cut_idx", _cut_idx(F.col("height"), self.cut)).withColumn("blank", F.lit(False))
        (kept.unionByName(blank, allowMissingColumns=True)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("cut_idx").parquet(path))

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (source.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def result(self, spark: SparkSession) -> DataFrame:
        """The decoded events so far; without any batch, an empty table."""
        if not storage.path_exists(spark, self.sink):
            return logs.v2_pair_events(logs.valid_logs(spark.createDataFrame([], schemas.TABLES["chain_logs"])))
        return spark.read.parquet(self.sink).where(~F.col("blank")).drop("cut_idx", "blank")


class BlockMetricsStream:
    """Block metrics kept current from a stream of raw blocks."""

    def __init__(self, out: str, cut: int = storage.DEFAULT_CUT):
        self.out, self.cut = out, cut
        self.sink = storage.range_path(out, "block_metrics", cut)
        self.checkpoint = os.path.join(out, "_stream_checkpoint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        metrics = chain.block_metrics(batch, keep_hash=True)
        storage.merge_ranges(metrics, self.sink, ["height"], self.cut, prefer=[F.col("hash").desc()])

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (source.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.sink).drop("cut_idx", "hash")
