"""Small helpers that several corpus operators use."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from blockframe.session import run_dir, work_dir

#: White space that separates words; Python's ``bytes.split`` uses the same six characters.
SPACE = r"[\x20\x09-\x0D]+"


def partitions(spark: SparkSession) -> int:
    """How many pieces a shuffle is dealt into; users size this setting to their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    What follows starts from Parquet: nothing before it runs again when an executor is lost.  The files stay, so they
    are compressed by Zstandard, which takes a quarter less room for texts than Spark's default.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_while_used(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a checkpoint, for rows with whole texts that only the next steps need.

    Spark removes its files when nothing refers to them any more, if the session sets
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")
