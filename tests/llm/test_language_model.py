"""Scores against the model's formulas written out with dictionaries."""

import math
import random
from collections import Counter

import pytest

from blockframe.llm.language_model import score

pytestmark = pytest.mark.usefixtures("shards")


def brute_force(rows, m):
    read = lambda t: [w.decode() for w in (t or "").encode().lower().split()] + ["</s>"]
    words, pairs, states = Counter(), Counter(), Counter()
    for _, text, train in rows:
        if train:
            tokens = read(text)
            words.update(tokens)
            pairs.update(zip(["<s>", *tokens], tokens))
            states.update(["<s>", *tokens[:-1]])
    total, distinct = sum(words.values()), len(words)
    for i, text, train in rows:
        tokens = read(text)
        alone = {w: (words[w] + 1) / (total + distinct + 1) for w in tokens}
        base = sum(math.log10(alone[w]) for w in tokens)
        full = sum(math.log10((pairs[u, w] + m * alone[w]) / (states[u] + m)) for u, w in zip(["<s>", *tokens], tokens))
        yield i, bool(train), len(tokens), sum(words[w] > 0 for w in tokens), total, distinct, base, full


def check(spark, rows, m=5.0):
    df = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    got = sorted((tuple(r) for r in score(df, "train", prior_strength=m).collect()), key=repr)
    want = sorted(brute_force(rows, m), key=repr)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:6] == b[:6] and a[6:] == pytest.approx(b[6:])


def test_same_as_formulas(spark):
    rng = random.Random(1)
    vocabulary = ["the", "The", "É", "é", "of", "a", "b,", " x", "long" * 50]
    text = lambda: "".join(rng.choice(vocabulary) + rng.choice([" ", "\n", "\t\v", "\f\r"]) for _ in range(rng.randint(0, 40)))
    rows = [(i, text(), i % 3 > 0) for i in range(60)]
    check(spark, rows + [(60, None, True), (61, "", None), (None, "the end", True), (1, "the the", False), (1, "the the", False)])


def test_nothing_to_learn_from_and_no_rows(spark):
    check(spark, [(1, "a b", False), (2, None, None)])
    check(spark, [])
