"""Quality of documents by their text and by the site and section that they come from.

A classifier learns from labelled documents and gives every text its own evidence, by its wording and
by the kinds of words that it has.  Counts per label first choose the signs that tell most, so that the model stays
small however many words a corpus has.  Hosts and paths
get posteriors by empirical Bayes: a host's mean is drawn towards the corpus's mean, and a path's
towards its host's, the more the fewer documents it has.  How much is learned from the spread between
hosts.  A document's odds combine its own evidence with those of its path.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame

from blockframe.llm.shared import stored
from blockframe.session import ship_package

#: Signs are told apart by a hash of this many values; the model weighs those that tell good from bad texts best.
SIGNS, WEIGHED = 1 << 18, 4096
_RUNS = re.compile(r"[^\W\d_]+|\d+|[\W_]+")
_MOST_KEPT, _MANY = 500_000, 1000.0


def _sign(text: str) -> int:
    return zlib.crc32(text.encode()) % SIGNS


class Signs(dict):
    """The signs of texts: words in lower case, kinds of words, and size with the share of distinct words.

    The kind of a word writes its runs of capitals, small letters and digits as one character each.  Signs of words
    are remembered, as texts share most of them.
    """

    def __missing__(self, word: str) -> frozenset[int]:
        runs = _RUNS.findall(word)
        kind = "".join("9" if run[0].isdigit() else run if not run[0].isalpha() else "x" if run.islower() else "X" if run.isupper() else "Xx"
                       for run in runs)
        signs = frozenset([_sign(f"kind {kind}"), *(_sign(run.lower()) for run in runs if run[0].isalnum())])
        if len(word) < 64:
            self[word] = signs
        return signs

    def of(self, text: str | None) -> np.ndarray:
        if len(self) > _MOST_KEPT:
            self.clear()
        words = (text or "").split()
        distinct = set(words)
        size = _sign(f"size {10 * len(distinct) // max(len(words), 1)} {int(math.log2(len(words) + 1))}")
        return np.fromiter({size}.union(*map(self.__getitem__, distinct)), np.int32)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    signs = Signs()
    for batch in batches:
        found = pa.array([signs.of(text.as_py()) for text in batch["text"]], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([found, batch["label"]], ["signs", "label"])


def _scorer(weights: np.ndarray, intercept: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces ``text`` by ``evidence``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = Signs()
        for batch in batches:
            odds = np.array([intercept + weights[signs.of(text.as_py())].sum() for text in batch["text"]], np.float64)
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(1 / (1 + np.exp(-odds.clip(-500, 500))))], [*kept.schema.names, "evidence"])
    return run


def _odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def learned(texts: DataFrame) -> tuple[np.ndarray, float] | None:
    """A weight per sign and the intercept, from ``text`` and ``label`` (1 good, 0 bad); null without texts of both kinds."""
    known = stored(texts.select("text", F.col("label").cast("double").alias("label")).mapInArrow(
        _listed, "signs array<int>, label double"), "site_labelled")
    n, good = known.agg(F.count("*"), F.sum("label")).first()
    if not good or good == n:
        return None
    # how far the shares of good and of bad texts with a sign lie apart, against what chance would do
    held, held_good, share = F.count("*"), F.sum("label"), F.count("*") / n
    apart = F.pow(held_good / good - (held - held_good) / (n - good), F.lit(2)) / F.greatest(share * (1 - share), F.lit(1 / n))
    telling = known.select(F.explode("signs").alias("sign"), "label").groupBy("sign").agg(apart.alias("apart")).orderBy(
        F.desc("apart"), "sign").limit(WEIGHED).collect()
    names = known.select("label", F.transform("signs", lambda x: x.cast("string")).alias("names"))
    vocabulary = CountVectorizerModel.from_vocabulary([str(r["sign"]) for r in telling], "names", "features")
    # an absolute penalty leaves most words without weight, so those that bad texts have by chance don't count
    model = LogisticRegression(regParam=2e-4, elasticNetParam=1.0, standardization=False, maxIter=50).fit(vocabulary.transform(names))
    weights = np.zeros(SIGNS)
    weights[[r["sign"] for r in telling]] = model.coefficients.toArray()
    return weights, model.intercept


def _with_evidence(docs: DataFrame, labels: DataFrame, id: str, text: str, host: str, path: list[str]) -> DataFrame:
    """Each row as struct ``row`` with ``evidence``: the probability that its text alone is good."""
    ship_package(docs.sparkSession)
    site = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    frame = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), site(host).alias("host"),
                        F.concat_ws("\n", *map(site, path)).alias("path"), F.col(text).alias("text"))
    labels = labels.filter("label is not null and id is not null").groupBy("id").agg(F.max("label").alias("label"))
    # labels grow with the documents, so they are never broadcast
    model = learned(docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(labels.hint("merge"), "id"))
    if model is None:
        return frame.drop("text").withColumn("evidence", F.lit(0.5))
    # stored, as sites are judged by all of it before the first document can be
    return stored(frame.mapInArrow(_scorer(*model), frame.drop("text").withColumn("evidence", F.lit(0.5)).schema), "site_evidence")


def judged(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
           host: str = "source", path: tuple[str, ...] = ("lang",)) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with ``evidence``, ``host_quality``, ``path_quality``,
    ``quality`` (all from 0 to 1) and ``kept`` (``quality`` of 0.5 or more).

    ``labels`` has ``id`` and ``label`` (1 good, 0 bad; null ones are ignored, and of repeated ids the best label counts).
    ``path`` names the columns that tell a host's sections apart.  Null hosts and sections form one of
    their own.  Without labels of both kinds the evidence is 0.5 for all, and every document stays.
    """
    frame = _with_evidence(docs, labels, id, text, host, list(path))
    paths = stored(frame.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")), "site_paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    each = F.col("host_good") / F.col("host_n")
    mean, spread, noise = hosts.agg(
        F.sum("host_good") / F.sum("host_n"), F.coalesce(F.var_samp(each), F.lit(0.0)), F.avg(each * (1 - each) / F.col("host_n"))).first()
    mean = 0.5 if mean is None else mean
    # a beta prior with this mean and the variance between hosts that chance doesn't explain
    between = max((spread or 0.0) - (noise or 0.0), 1e-9)
    strength = min(_MANY, max(1.0, mean * (1 - mean) / between - 1))
    drawn = lambda good, n, to: (good + strength * to) / (n + F.lit(strength))
    sites = paths.join(hosts.withColumn("host_quality", drawn(F.col("host_good"), F.col("host_n"), F.lit(mean))), "host").select(
        "host", "path", "host_quality", drawn(F.col("good"), F.col("n"), F.col("host_quality")).alias("path_quality"))
    odds = _odds(F.col("evidence")) + _odds(F.col("path_quality")) - _odds(F.lit(mean))
    return frame.join(sites, ["host", "path"]).select(
        "row", "evidence", "host_quality", "path_quality", (1 / (1 + F.exp(-odds))).alias("quality")).withColumn(
        "kept", F.col("quality") >= 0.5)
