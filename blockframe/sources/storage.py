"""Parquet and CSV storage: height-range tables, per-pair tables, extracts,
checkpoints and the dataset catalog.

Range tables live at ``<root>/<dataset>_<cut>/cut_idx=<n>/part-*.parquet``,
so Spark prunes ranges by directory.  Merges are idempotent: a rerun over the
same input rewrites the touched ranges with the same rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.types import LongType, StructField, StructType

DEFAULT_CUT = 1_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def range_path(root: str, dataset: str, cut: int = DEFAULT_CUT) -> str:
    return os.path.join(root, f"{dataset}_{cut}")


def read_ranges(spark: SparkSession, path: str, heights: tuple[int | None, int | None] = (None, None),
                cut: int = DEFAULT_CUT, height_col: str = "height") -> DataFrame:
    """Read a range table; a height interval also prunes ``cut_idx``
    directories, which Catalyst cannot infer from a height predicate."""
    df = spark.read.parquet(path)
    lo, hi = heights
    if lo is not None:
        df = df.where((F.col("cut_idx") >= lo // cut) & (F.col(height_col) >= lo))
    if hi is not None:
        df = df.where((F.col("cut_idx") <= hi // cut) & (F.col(height_col) < hi))
    return df


def _one_per_key(df: DataFrame, key: Sequence[str], prefer: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*prefer)
    return df.withColumn("_keep", F.row_number().over(w)).where("_keep = 1").drop("_keep")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``."""
    fs, hpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def partition_values(spark: SparkSession, path: str, column: str) -> list:
    """Values of a partition column, read from the folder names only."""
    fs, hpath = _fs(spark, path)
    values = []
    if not fs.exists(hpath):
        return values
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(column + "="):
            raw = name[len(column) + 1:]
            values.append(None if raw == "__HIVE_DEFAULT_PARTITION__" else int(raw))
    return values


def _among(columns: Sequence[str], values: Sequence[tuple]) -> Column:
    """Whether the partition columns hold one of ``values``; Spark prunes folders by it."""
    if len(columns) == 1:
        known = [v for v, in values if v is not None]
        some = F.col(columns[0]).isin(known) if known else F.lit(False)
        return some | F.col(columns[0]).isNull() if len(known) < len(values) else some
    return reduce(Column.__or__, [reduce(Column.__and__, [F.col(c).eqNullSafe(v) for c, v in zip(columns, value)]) for value in values])


def merge_partitions(df: DataFrame, path: str, key: Sequence[str], partition_cols: Sequence[str],
                     prefer: Sequence[Column] | None = None, keep_old: Callable[[DataFrame], DataFrame] | None = None,
                     covered: DataFrame | None = None) -> None:
    """Merge ``df`` into the table at ``path``, which is partitioned by ``partition_cols``.

    A first run just writes its rows.  Later ones stage them once, so that their plan runs once.  Only the partitions they touch are read, merged with
    them (one row per ``key``, the first by ``prefer``), staged again and swapped in with a dynamic partition overwrite.
    ``keep_old`` may drop stored rows of these partitions that the run supersedes.  ``covered`` lists further
    partitions that the run speaks for although it may have no rows for them; one that ends up without rows
    keeps a file that holds only the schema.
    """
    spark, part = df.sparkSession, list(partition_cols)
    prefer = list(prefer) if prefer else [F.col(c).desc_nulls_last() for c in df.columns if c not in key and c not in part]
    prefer = prefer or [F.col(c) for c in key]
    if not path_exists(spark, path):
        _one_per_key(df, list(key), prefer).write.partitionBy(*part).parquet(path)
        return
    stage = os.path.join(os.path.dirname(path.rstrip("/")), f"_staging_{uuid.uuid4().hex}")
    df.write.partitionBy(*part).parquet(f"{stage}/new")
    new = spark.read.schema(df.schema).parquet(f"{stage}/new").select(*df.columns)
    named = new.select(*part) if covered is None else new.select(*part).union(covered.select(*part))
    # as many as there are folders
    touched = [tuple(r) for r in named.distinct().collect()]
    if touched:
        old = spark.read.schema(df.schema).parquet(path).select(*df.columns).where(_among(part, touched))
        merged = (keep_old(old) if keep_old else old).unionByName(new)
        _one_per_key(merged, list(key), prefer).write.partitionBy(*part).parquet(f"{stage}/merged")
        merged = spark.read.schema(df.schema).parquet(f"{stage}/merged").select(*df.columns)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*part).parquet(path)
        named = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        for value in touched:
            folder = "/".join(named.getPartitionPathString(c, None if v is None else str(v)) for c, v in zip(part, value))
            if path_exists(spark, f"{path}/{folder}") and not path_exists(spark, f"{stage}/merged/{folder}"):
                spark.createDataFrame([], df.drop(*part).schema).write.mode("overwrite").parquet(f"{path}/{folder}")
    remove_own(spark, stage)


def range_index(height: Column, cut: int) -> Column:
    return F.floor(height / F.lit(cut)).cast("bigint").alias("cut_idx")


def merge_ranges(df: DataFrame, path: str, key: Sequence[str], cut: int = DEFAULT_CUT,
                 prefer: Sequence[Column] | None = None, height_col: str = "height",
                 keep_old: Callable[[DataFrame], DataFrame] | None = None, covered: DataFrame | None = None) -> None:
    """Merge ``df`` into the height-range table at ``path``, see ``merge_partitions``; ``covered`` has a column ``cut_idx``."""
    merge_partitions(df.select("*", range_index(F.col(height_col), cut)), path, key, ["cut_idx"], prefer, keep_old, covered)


def write_per_key(df: DataFrame, path: str, key: str = "contract", height_col: str = "height", cut: int = DEFAULT_CUT) -> None:
    """Replace only the ``key`` partitions present in ``df`` (one folder per pair).

    Rows are dealt out by key and height range first, so that a folder gets one file per range.
    """
    (df.repartition(key, F.floor(F.col(height_col) / F.lit(cut))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(path))


def write_csv(df: DataFrame, path: str, order: Sequence[str], columns: Sequence[str]) -> None:
    """Write ``columns`` as one CSV file with a header, replacing any old one.

    Rows are dealt out by a distributed range sort; the task that writes the
    one file takes the ranges in order.
    """
    df.orderBy(*order).select(*columns).coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    return spark.read.schema(schema).option("header", header).csv(path)


CHECKPOINT_SCHEMA = StructType([StructField("next_height", LongType())])


def save_checkpoint(spark: SparkSession, path: str, next_height: int) -> None:
    spark.createDataFrame([(int(next_height),)], CHECKPOINT_SCHEMA).coalesce(1) \
        .write.mode("overwrite").json(path)


def load_checkpoint(spark: SparkSession, path: str) -> int | None:
    if not path_exists(spark, path):
        return None
    rows = spark.read.schema(CHECKPOINT_SCHEMA).json(path).collect()
    return int(rows[0][0]) if rows else None


# Dataset catalog ------------------------------------------------------------

_RANGE_DIR = r"/([^/]+)_(\d+)/cut_idx=(?:(\d+)|__HIVE_DEFAULT_PARTITION__)/[^/]+\.parquet$"
_RANGE_FILE = r"/([^/]+)_(\d+)\.(\d+)\.parquet$"
_FOLDER_PART = r"/([^/=]+?)(?:\.parquet)?(?:/[^/=]+=[^/]*)*/part-[^/]+\.parquet$"
_PLAIN_FILE = r"/([^/]+)\.parquet$"


def dataset_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Group the Parquet files under ``root`` into datasets.

    Recognizes range folders (``<name>_<cut>/cut_idx=<i>/``), range files
    (``<name>_<cut>.<i>.parquet``), and folders of part files or single files
    (``<name>`` or ``<name>.parquet``, no cut or index), also if partitioned by other columns.  One row per dataset: ``prefix, cut, max, count, paths,
    name``, where ``max`` is the highest range index and ``count`` the number
    of indexed files; ``paths`` are sorted.  Only file listings are read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root).select("path"))
    p = F.col("path")
    in_dir = p.rlike(_RANGE_DIR)
    in_name = p.rlike(_RANGE_FILE)

    def part(i: int) -> Column:
        return (F.when(in_dir, F.regexp_extract(p, _RANGE_DIR, i))
                .when(in_name, F.regexp_extract(p, _RANGE_FILE, i)))

    plain = F.when(p.rlike(_FOLDER_PART), F.regexp_extract(p, _FOLDER_PART, 1)).otherwise(F.regexp_extract(p, _PLAIN_FILE, 1))
    prefix = F.coalesce(part(1), plain)
    staged = p.contains("/_staging_") | p.contains("/_checkpoint")
    rows = files.where(~staged).select(
        prefix.alias("prefix"), part(2).cast("bigint").alias("cut"), F.nullif(part(3), F.lit("")).cast("bigint").alias("idx"), p)
    out = rows.groupBy("prefix", "cut").agg(
        F.max("idx").alias("max"), F.count("idx").cast("bigint").alias("count"),
        F.sort_array(F.collect_list("path")).alias("paths"))
    name = F.when(F.col("cut").isNull(), F.col("prefix")).otherwise(
        F.concat(F.col("prefix"), F.lit("_"), F.col("cut").cast("string")))
    return out.select("prefix", "cut", "max", "count", "paths", name.alias("name"))
