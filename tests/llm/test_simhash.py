"""Fingerprints and groups against a brute-force comparison of all pairs."""

import random

import pytest
import xxhash

from blockframe.llm import simhash
from blockframe.llm.components import components
from blockframe.llm.simhash import keep_one, near_duplicates


def brute_print(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(nodes, linked):
    """The least node that each node reaches."""
    least = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chains_rings_and_stars(spark):
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(40)] + [(100, 120 + i) for i in range(20)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    pairs += [(a - 500, b - 500) for a, b in ((rng.randrange(60), rng.randrange(60)) for _ in range(40)) if a != b]
    rng.shuffle(pairs)
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    both = set(pairs) | {(b, a) for a, b in pairs}
    assert got == brute_groups(sorted({x for p in pairs for x in p}), lambda a, b: (a, b) in both)


def made_up_rows():
    rng = random.Random(2)
    words = [f"w{i}é" for i in range(60)]
    texts = [[rng.choice(words) for _ in range(150)] for _ in range(12)]
    for base in texts[:6]:
        for _ in range(5):
            texts.append([rng.choice(words) if rng.random() < 0.004 else w for w in base])
    rows = [(i + 3, " ".join(t)) for i, t in enumerate(texts)]
    return rows + [(90, None), (91, ""), (1, " \n"), (92, "One two"), (93, "one  TWO"), (94, "x"), (None, rows[0][1]), (None, "alone " * 9)]


@pytest.mark.parametrize("most_in_block", [1 << 17, 3])
def test_same_as_brute_force(spark, monkeypatch, most_in_block):
    monkeypatch.setattr(simhash, "_MOST_IN_BLOCK", most_in_block)
    rows = made_up_rows()
    got = {(r[0], r[1]): r[2] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {i: brute_print(t) for i, t in rows if i is not None}
    least = brute_groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(set(least.values())) < len(least) - 10
    assert {k: v for k, v in got.items() if k[0] is not None} == {(i, f"{prints[i]:016x}"): least[i] for i in prints}
    assert got[None, f"{brute_print(rows[0][1]):016x}"] == least[3]
    assert got[None, f"{brute_print('alone ' * 9):016x}"] is None


def test_one_of_each_group_stays(spark):
    rows = [(5, "a b c d", 1), (5, "a b c d", 1), (6, "a b c d", 2), (None, "a b c d", 3), (7, "other words here", 4), (None, "lone", 5)]
    kept = keep_one(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], rows[4], rows[5]], key=repr)
    assert keep_one(spark.createDataFrame([], "doc_id long, text string")).count() == 0
