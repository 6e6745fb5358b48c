"""Score texts with a smoothed n-gram model written as a weighted backoff automaton.

The model's states are the last word read (or the start of a text).  A state has one arc for each
word that followed it in training, and a failure arc to the empty state, which has an arc for every
word.  With ``c`` for counts in training and ``m`` for the strength of the prior::

    arc u -> w       (c(u w) + m * p(w)) / (c(u) + m)
    failure arc u    m / (c(u) + m)
    empty state      p(w) = (c(w) + 1) / (N + V + 1)

so that the probabilities of what can follow a state sum to 1.  Reading a text from left to right
adds the logarithms of the arcs taken.  The automaton itself is never gathered: each shard of
documents asks for the arcs that its own texts can take, and counts are summed by ranges of keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from blockframe.llm.questions import BLOCKS, answered, ask, asked, heard, with_shard
from blockframe.llm.rolling import SubstringHashes, mix
from blockframe.session import ship_package

PRIOR_STRENGTH = 200.0
_END = np.uint64(0x5851F42D4C957F2D)
_START = np.uint64(0x14057B7EF767814F)
_ONE = np.uint64(1)
_CHUNK = 1 << 20
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _read(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes, each text closed by an end, and the number of tokens of each text."""
    found, counts, part, size = [], [], [], 0
    for i, x in enumerate(texts):
        part.append((x or "").encode())
        size += len(part[-1]) + 1
        if size < _CHUNK and i + 1 < len(texts):
            continue
        data = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
        space = _IS_SPACE[data]
        before = np.concatenate([[True], space[:-1]])
        start, end = np.flatnonzero(before & ~space), np.flatnonzero(space & ~before)
        stops = np.cumsum([len(x) + 1 for x in part])
        place = np.searchsorted(start, stops)
        found.append(np.insert(SubstringHashes(data, lower=True)(start, end), place, _END))
        counts.append(np.diff(place, prepend=0) + 1)
        part, size = [], 0
    return np.concatenate(found), np.concatenate(counts)


class _Arcs:
    """The distinct words and word pairs of one shard; odd keys are words, even keys pairs."""

    def __init__(self, docs: pa.Table):
        words, self.counts = _read(docs["text"].to_pylist())
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)
        before = np.concatenate([[_START], words[:-1]])
        before[np.cumsum(self.counts)[:-1]] = _START
        pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + words) & ~_ONE
        self.keys, place = np.unique(np.concatenate([words | _ONE, pairs]), return_inverse=True)
        self.word, self.pair = np.split(place, 2)
        # every word is followed by something, and every text has one start and one end
        end = self.word[np.cumsum(self.counts) - 1]
        self.state = np.concatenate([end[:1], self.word[:-1]])
        self.state[np.cumsum(self.counts)[:-1]] = end[0]

    def learned(self, train: np.ndarray) -> np.ndarray:
        used = train[self.text].astype(float)
        return np.bincount(np.concatenate([self.word, self.pair]), np.concatenate([used, used]), len(self.keys)).astype(np.uint64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    totals = np.add.reduceat(counts[order], np.flatnonzero(new))
    said = np.empty(len(keys), np.uint64)
    said[order] = totals[np.cumsum(new) - 1]
    return said


def score(docs: DataFrame, train: str, id: str = "doc_id", text: str = "text",
          prior_strength: float = PRIOR_STRENGTH) -> DataFrame:
    """Score every text of ``docs``, learning from the rows whose column ``train`` is true.

    Words are runs of anything but ASCII white space, with A-Z in lower case; each text ends with one
    more token.  Returns the id, ``trained`` boolean, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``train_words`` (long; of the whole corpus), ``base_score`` (by the
    empty state alone) and ``score``, both as log10 of the text's probability.  Null texts are empty.
    Rows with a null ``train`` are not learned from; repeated rows are learned from and scored each.
    """
    ship_package(docs.sparkSession)
    frame = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(F.col(train), F.lit(False)).alias("train"))
    frame, n = with_shard(frame, F.struct("id", F.length("text")))
    shards = frame.groupBy("shard")

    def questions(docs: pa.Table) -> pa.Table:
        arcs = _Arcs(docs)
        return ask(docs["shard"][0].as_py(), n, 1, arcs.keys, arcs.learned(docs["train"].to_numpy()))

    def totals(blocks: pa.Table) -> pa.Table:
        keys, counts = np.concatenate(asked(blocks, 2), axis=1)
        word = (keys & _ONE == 1) & (counts > 0)
        return pa.table({"tokens": [int(counts[word].sum())], "words": [len(np.unique(keys[word]))]})

    def traverse(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return empty
        arcs, counts = _Arcs(docs), heard(answers.select(["shard", "range", "level", "data"]), 1, np.uint64).astype(float)
        tokens, words = answers["tokens"][0].as_py(), answers["words"][0].as_py()
        alone = (counts[arcs.word] + 1) / (tokens + words + 1)
        state, pair = counts[arcs.state] + prior_strength, counts[arcs.pair]
        fail = np.log10(prior_strength / state) + np.log10(alone)
        taken = np.where(pair > 0, np.log10((pair + prior_strength * alone) / state), fail)
        total = lambda x: np.bincount(arcs.text, x, len(arcs.counts))
        return pa.table([docs["id"], docs["train"], pa.array(arcs.counts, pa.int64()),
                         pa.array(total(counts[arcs.word] > 0).astype(np.int64)),
                         pa.array([tokens] * docs.num_rows, pa.int64()), pa.array([words] * docs.num_rows, pa.int64()),
                         pa.array(total(np.log10(alone))), pa.array(total(taken))], names=names)

    kind = frame.schema["id"].dataType.simpleString()
    out = f"id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, train_words long, base_score double, score double"
    names = ["id", "trained", "n_tokens", "n_known", "train_tokens", "train_words", "base_score", "score"]
    empty = pa.table({c: [] for c in names})
    questioned = shards.applyInArrow(questions, BLOCKS)
    corpus = questioned.groupBy("range").applyInArrow(totals, "tokens long, words long").agg(
        F.struct(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")))
    answers = answered(questioned, 2, _summed).withColumn("corpus", corpus.scalar()).select("*", "corpus.*").drop("corpus")
    return shards.cogroup(answers.groupBy("shard")).applyInArrow(traverse, out).withColumnRenamed("id", id)
