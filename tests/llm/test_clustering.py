"""Clusters against plain rounds of full scans, on vectors made up for the test."""

import hashlib
import math
import random

import pytest

from blockframe.llm import clustering, queries


def brute(rows, clusters, rounds, components, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:clusters]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for turn in range(rounds + 1):
        found = [min((away(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]
        if turn < rounds:
            for k in range(len(centroids)):
                own = [v for (_, v), (_, c) in zip(kept, found) if c == k]
                centroids[k] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[k]
    total = lambda k: sum(d for d, c in found if c == k)
    return sorted(((i, k, d, total(k), sum(d for d, _ in found), centroids[k]) for (i, _), (d, k) in zip(kept, found)), key=repr)


def found(df, **options):
    return sorted(map(tuple, clustering.cluster(df, **options).collect()), key=repr)


@pytest.mark.parametrize("scale, spread", [(64.0, 1), (1.0, 3), (1000.0, 8_000)])
def test_equals_full_scans(spark, scale, spread):
    rng = random.Random(spread)
    rows = [(i, [rng.gauss(i % 7 if j == i % 3 else 0, 0.4) * spread for j in range(3)]) for i in range(400)]
    rows += [(1000 + i, [1.0 * spread, 0.0, -0.5]) for i in range(100)] + [(5, [0.0, 0.0, 0.0])] * 3
    rows += [(None, [1.0, 1.0, 1.0]), (7, None), (8, []), (9, [1.0, None, 2.0]), (10, [1.0, math.nan, 2.0]),
             (11, [math.inf, 1.0, 2.0]), (12, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    options = {"clusters": 9, "rounds": 5, "components": 3, "scale": scale}
    assert found(df, **options) == brute(rows, **options)


def test_fewer_vectors_than_clusters(spark):
    df = spark.createDataFrame([("a", [1.0]), ("b", [1.0]), ("c", [5.0])], "name string, v array<float>")
    options = {"id": "name", "vector": "v", "components": 1}
    got = found(df, **options)
    assert [r[0] for r in got] == ["a", "b", "c"] and got[0][1] == got[1][1] != got[2][1]
    assert found(df.limit(1), **options)[0][1:5] == (0, 0, 0, 0)
    assert found(df.limit(0), **options) == [] == found(df.selectExpr("name", "slice(v, 1, 0) v"), **options)


def test_few_vectors_are_scanned_again():
    import numpy as np
    rng = np.random.default_rng(3)
    places = np.array([[0, 0], [1000, 0], [0, 1000]])
    block = clustering.Block(places[rng.integers(0, 3, 3000)] + rng.integers(-20, 20, (3000, 2)), 3)
    block.assign(places, np.zeros(3))
    seen, scan = [], block._scan
    block._scan = lambda rows, *rest: (seen.append(len(rows)), scan(rows, *rest))
    block.assign(places + 1, np.full(3, 3.0))
    assert seen == [0]


def test_query(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(64)]) for i in range(60)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    want = [(*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in brute(rows, 16, 3, 64, 64)]
    assert sorted(map(tuple, queries.vector_clusters(spark, str(tmp_path)).collect()), key=repr) == want
