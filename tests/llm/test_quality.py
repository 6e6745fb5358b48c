"""Rule measures against plain Python, and both quality filters on texts made up for the test."""

import math
import random
import re
import tempfile
from collections import Counter

from blockframe.llm import quality_rules, queries, site_quality
from compare import data_dir

SPACE = " \t\n\v\f\r"


def brute_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def prose(rng, n):
    word = lambda: "".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 9)))
    return " ".join(word() + rng.choice(["", "", "", ".", "\n"]) for _ in range(n))


def junk(rng, kind, n):
    words = prose(rng, n).split()
    return [" | ".join(words), " ".join(w.upper() + "!!" for w in words), " ".join(w + "$$$" for w in words)][kind]


def test_measures(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\x0b", "a b c d e a b c d e", "a a a a a a", "a a a a", "x y z", "😀 é ß|<>", "l 1\nl 1\n\nl 1\r\n \n \n"]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 60))) for _ in range(40)] + ["one two three four five " * 3000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r[0]: tuple(r[1:]) for r in quality_rules.with_measures(df).select("row.doc_id", *columns).collect()}
    for i, t in enumerate(texts[:-1]):
        assert got[i] == brute_measures(t), repr(t)
    assert got[len(texts) - 1] == (15000, 57000, 0, 0, 15000)


def test_rules_drop_junk_and_keep_prose(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 80), True) for i in range(300)] + [(1000 + i, junk(rng, i % 3, 80), False) for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id int, text string, good boolean")
    got = quality_rules.judged(quality_rules.with_measures(df)).select("row.good", "kept").collect()
    assert all(r["good"] == r["kept"] for r in got)


def test_learned_weights_match_votes_counted_text_by_text():
    rng = random.Random(13)
    texts = []
    for _ in range(3000):  # made-up votes: each rule is right on its own share of good and of bad texts, and abstains on some
        good = rng.random() < 0.8
        texts.append((good, tuple(0 if rng.random() < 0.1 else (1 if good else -1) * (1 if rng.random() < right else -1) for right in (0.95, 0.9, 0.85, 0.8, 0.6))))
    prior, weights = quality_rules.learn(sorted(Counter(votes for _, votes in texts).items()))
    chance = lambda votes: 1 / (1 + math.exp(-prior - sum(w[v] for w, v in zip(weights, votes))))
    n_good = sum(chance(votes) for _, votes in texts)
    assert math.isclose(prior, math.log((n_good + 9) / (len(texts) - n_good + 1)), abs_tol=1e-3)
    for r, weight in enumerate(weights):
        share = []
        for side, expected in ((chance, 0.02), (lambda votes: 1 - chance(votes), 0.3)):
            cast = [(side(votes), votes[r]) for _, votes in texts if votes[r]]
            share.append((sum(p for p, v in cast if v == -1) + 10 * expected) / (sum(p for p, _ in cast) + 10))
        assert math.isclose(weight[-1], math.log(share[0] / share[1]), abs_tol=1e-3)
        assert math.isclose(weight[1], math.log((1 - share[0]) / (1 - share[1])), abs_tol=1e-3)
    assert sum((chance(votes) > 0.5) == good for good, votes in texts) > 0.93 * len(texts)
    assert sorted(weights, key=lambda w: w[-1]) == weights  # the better a rule, the more its bad vote counts


def test_rules_on_labelled_documents(spark):
    root = data_dir("sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").withColumnRenamed("quality", "good")
    got = queries.rule_verdicts(spark, root).where("not base_failed").join(labels, "doc_id").select("good", "kept").collect()
    share = [sum(r["kept"] for r in got if r["good"] == good) / sum(r["good"] == good for r in got) for good in (0, 1)]
    assert share[0] < 0.1 and share[1] > 0.98


def test_one_bad_vote_does_not_reject(spark):
    rng = random.Random(14)
    rows = [(i, prose(rng, 80)) for i in range(300)] + [(1000 + i, junk(rng, i % 3, 80)) for i in range(60)]
    rows += [(2000 + i, prose(rng, 60) + " " + "x" * 1500) for i in range(5)]  # one very long word each
    got = quality_rules.judged(quality_rules.with_measures(spark.createDataFrame(rows, "doc_id int, text string"))).select("row.doc_id", "kept").collect()
    assert all(r["kept"] == (r["doc_id"] < 1000 or r["doc_id"] >= 2000) for r in got)


def test_rules_without_rows_and_on_one_row(spark):
    for rows, kept in (([], []), ([("just a few words",)], [False]), ([(prose(random.Random(1), 50),)], [True])):
        df = spark.createDataFrame(rows, "text string")
        assert [r["kept"] for r in quality_rules.judged(quality_rules.with_measures(df)).collect()] == kept


def test_sites_on_held_out_documents(spark):
    rng = random.Random(10)
    rows = []
    for i in range(900):
        bad = rng.random() < (0.6 if i % 9 == 0 else 0.05)
        rows.append((i, junk(rng, i % 3, 60) if bad else prose(rng, 60), f"host{i % 9}", "en", int(not bad)))
    rows += [(2000, None, None, None, 1), (None, "", "host1", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, evidence int")
    labels = docs.filter("doc_id % 2 = 0").selectExpr("doc_id id", "evidence label")
    got = site_quality.judged(docs, labels).selectExpr("row.doc_id", "row.evidence truth", "kept", "host_quality", "row.source").collect()
    assert len(got) == len(rows)
    held_out = [r for r in got if r["doc_id"] is not None and r["doc_id"] % 2]
    assert sum(r["kept"] == bool(r["truth"]) for r in held_out) > 0.97 * len(held_out)
    hosts = {r["source"]: r["host_quality"] for r in got}
    assert hosts["host0"] < 0.7 < hosts["host1"]


def test_wording_alone_tells_toxic_texts(spark):
    # made-up texts: both kinds have words of the same shapes, and only the toxic ones have the made-up insults
    rng = random.Random(11)
    plain, insults = [f"{a}{b}on" for a in "bcdfglmnprst" for b in "aeiou"], ["zugon", "zabon", "zimon"]
    text = lambda toxic: " ".join(["Well"] + rng.choices(plain, k=40) + rng.sample(insults, 2 * toxic) + rng.choices(plain, k=10 - 2 * toxic)) + "."
    rows = [(i, text(i % 5 == 0), "host", "en", 1, int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int, toxic int")
    root = tempfile.mkdtemp(prefix="labels-")
    docs.filter("doc_id % 2 = 0").select("doc_id", "quality", "toxic").write.parquet(f"{root}/labels.parquet")
    got = site_quality.judged(docs, queries.quality_labels(spark, root)).select("row.doc_id", "row.toxic", "kept").filter("doc_id % 2 = 1").collect()
    assert sum(r["kept"] != bool(r["toxic"]) for r in got) > 0.97 * len(got)


def test_sites_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a", "h", "en"), (1, "a", "h", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, None)], "id long, label int")
    assert [r["kept"] for r in site_quality.judged(docs, labels).collect()] == [True, True]
    assert site_quality.judged(docs.limit(0), labels).count() == 0
