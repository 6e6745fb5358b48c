"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the one before it kept and the folder of tables, and
returns documents with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from blockframe.llm import packing, quality_rules, repeated_passages, simhash, site_quality
from blockframe.llm.queries import quality_labels
from blockframe.llm.shared import stored
from blockframe.session import read_table


def follow_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    return quality_rules.judged(quality_rules.with_measures(docs)).filter("kept").select("row.*")


def trust_sites(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are probably good by their text, host and section."""
    return site_quality.judged(docs, quality_labels(spark, root)).filter("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that an earlier one has too."""
    cut = repeated_passages.remove_repeats(docs, as_text=True).select("row.*", F.col("kept").alias("text"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of the documents' tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", follow_rules),
    ("quality classifier", trust_sites),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
