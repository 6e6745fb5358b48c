"""Ranked search against scoring every document for every item, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from blockframe.llm import queries, search


def terms(text):
    small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def brute(docs, items, top=10):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    held = Counter(w for _, bag in bags for w in bag)
    n_docs, n_terms = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            if bag and i is not None:
                norm = 25 + 75 * sum(bag.values()) * n_docs // n_terms
                scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) *
                                    (10**9 * bag[w] // (1000 * bag[w] + 8 * norm)) for w in terms(text)), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(out, key=repr)


@pytest.fixture(params=["one block", "many blocks"])
def blocks(request, monkeypatch):
    if request.param == "many blocks":
        monkeypatch.setattr(search, "BLOCK_TEXTS", 7)
        monkeypatch.setattr(search, "_DENSE", 300)


def test_equals_full_scoring(spark, tmp_path, blocks):
    rng = random.Random(12)
    words = [f"{a}{b}" for a in "abcdEfgé" for b in "xyZ9"] + ["I", "ı", "日本", "K", "K"]
    text = lambda n: "".join(rng.choices(words, range(len(words), 0, -1))[0] + rng.choice([" ", ",", "\n", "\x1f", "_", " "]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 30))) for i in range(300)]
    docs += [(1000 - i, "ax ax by") for i in range(40)] + [(2000, "AX by ax and more")] * 3  # copies, and equal scores
    docs += [(3000, None), (3001, ""), (3002, " .,;"), (None, "ax by"), (3003, "cx " * 100_000), (-5, "zz top")]
    items = [(i, text(rng.randint(1, 25))) for i in range(20)] + [(100, None), (101, ""), (102, "unheard"), (103, "ax ax by"), (None, "ax")]
    spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(6).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items + items[:2], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert sorted(map(tuple, queries.benchmark_lookup(spark, str(tmp_path)).collect()), key=repr) == brute(docs, items)


def test_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs.selectExpr("doc_id", "'' text"), items)):
        assert search.search(d, i).collect() == []
    assert len(search.search(docs, items).collect()) == 1
