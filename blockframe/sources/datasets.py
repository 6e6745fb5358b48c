"""Reading stored event datasets by name, in today's types."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from fnmatch import fnmatchcase

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from blockframe.operators.layouts import Layout
from blockframe.sources.storage import folder_names

_KEY = (("height", "bigint"), ("block_index", "bigint"), ("contract", "string"), ("tx_hash", "string"))


def dataset_paths(spark: SparkSession, root: str, what: str | Sequence[str]) -> list[str]:
    """The files or folders under ``root`` that ``what`` names.

    ``what`` is a dataset's name (``pair_events``), its name and range size (``pair_events_1000000``), a pattern of
    file names (``pair_events_1000000.*``) or a list of files.  Ranges may be folders or single files.  A name never
    stands for a longer one, such as ``pair_events_old``.  Raises an error if nothing fits, or if a name is
    stored in several range sizes, which hold the same rows.
    """
    if not isinstance(what, str):
        return [os.path.join(root, file) for file in what]
    if re.search(r"[*?[]", what):
        found = [name for name in folder_names(spark, root) if fnmatchcase(name, what)]
    else:
        fits = re.compile(re.escape(what) + r"(_\d+)?(\.\d+)?(\.parquet)?")
        sizes = {name: fits.fullmatch(name)[1] for name in folder_names(spark, root) if fits.fullmatch(name)}
        if len(set(sizes.values())) > 1:
            raise ValueError(f"{what} is stored in several range sizes; name one of {sorted(sizes)}")
        found = list(sizes)
    if not found:
        raise FileNotFoundError(f"no dataset {what} in {root}")
    return [os.path.join(root, name) for name in sorted(found)]


def read_events(spark: SparkSession, root: str, what: str | Sequence[str], layouts: Sequence[Layout],
                columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Stored events with the columns and types that decoding gives today.

    Older files may hold unsigned heights and mixed-case addresses.  Columns that a file lacks are null.
    """
    stored = spark.read.option("mergeSchema", True).parquet(*dataset_paths(spark, root, what))
    addresses = {"contract", *(column for layout in layouts for column, _, kind in layout.fields if kind == "address")}

    def typed(name: str, kind: str):
        value = F.col(name) if name in stored.columns else F.lit(None)
        return (F.lower(value) if name in addresses else value).cast(kind).alias(name)

    return stored.select(*[typed(name, kind) for name, kind in (*_KEY, *columns)])
