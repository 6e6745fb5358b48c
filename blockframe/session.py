"""Session helpers: reading the raw tables and finding the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from blockframe import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table ``<root>/<name>.parquet`` with its declared schema.

    Tables without a declared schema are read with the schema in the file.
    """
    path = os.path.join(root, f"{name}.parquet")
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, the context's checkpoint folder is used.  Only
    a session that runs on this machine alone may lack both; it gets a folder
    under the current one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-"):
        raise ValueError("set spark.checkpoint.dir to a folder that Spark's driver and all executors share")
    local = os.path.abspath(os.path.join("spark-checkpoints"))
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared work folder."""
    return os.path.join(work_dir(spark), "blockframe", job, uuid.uuid4().hex)


_SHIPPED_KEY = "blockframe.shippedPyFile"


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers (``addPyFile``).

    The package is zipped in memory, written once per session into the
    shared work folder through the Hadoop file system API, and added to the
    context, so executors that lack this repository can run its UDFs.
    """
    import hashlib
    import io
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None or spark.conf.get(_SHIPPED_KEY, None):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    arc = os.path.join("blockframe", os.path.relpath(full, package_dir))
                    zf.write(full, arc)
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:16]
    target = os.path.join(work_dir(spark), "blockframe", "lib", f"blockframe-{digest}.zip")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        out = fs.create(hpath, True)
        out.write(bytearray(data))
        out.close()
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_KEY, target)
