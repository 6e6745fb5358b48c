"""Fingerprints, neighbours, chat logs and web archives on small rows made up for the test."""

import base64
import glob
import hashlib
import os
import random
import shutil
import tempfile

import pyspark.sql.functions as F
import pytest

from blockframe.llm import chat, imatch, warc
from blockframe.llm.neighbours import with_next


def test_next_document(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-500, 10**12), 300) + [7, 7, None]
    rows = [(i, f"t{k}") for k, i in enumerate(ids)]
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = {a[1]: b[1] for a, b in zip(order, order[1:] + order[:1])}
    for part in (rows, rows[:1]):
        df = spark.createDataFrame(part, "doc_id long, text string")
        got = {r["text"]: r["following"] for r in with_next(df, "doc_id", {"following": "text"}).collect()}
        assert got == (want if len(part) > 1 else {part[0][1]: part[0][1]})
    assert with_next(df.limit(0), "doc_id", {"following": "text"}).count() == 0
    clashing = df.withColumns({"_place": F.lit("own"), "_": F.lit(1)})
    assert with_next(clashing, "doc_id", {"following": "text"}).select("_place", "_").distinct().collect() == [("own", 1)]


def test_fingerprints(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choice(words) for _ in range(200)) for _ in range(200)]
    edits = [" ".join(t.split()[:190]) + " new end" for t in texts]
    rows = [(a, b, texts[k - 1]) for k, (a, b) in enumerate(zip(texts, edits))] + [(None, "", "x")]
    df = spark.createDataFrame(rows, "text string, edited string, other string")
    known = imatch.lexicon(df, least_share=0.01)
    prints = df.select(*[imatch.fingerprint(F.col(c), known).alias(c) for c in df.columns], imatch.fingerprint(F.upper("text"), known).alias("upper"))
    near = prints.select(imatch.likeness(F.col("text"), F.col("edited")), imatch.likeness(F.col("text"), F.col("other")),
                         imatch.likeness(F.col("text"), F.col("upper"))).collect()
    mean = [sum(r[k] for r in near) / len(near) for k in range(3)]
    assert mean[0] > 0.6 and mean[1] < 0.1 and mean[2] == 1
    assert imatch.lexicon(df.limit(0)) is not None


def test_texts_without_telling_terms_differ(spark):
    common, rare = [f"common {i % 5}" for i in range(40)], ["one rare text", "another rarity", "Rare TEXT one one", "", " ", "\n", None]
    df = spark.createDataFrame([(t,) for t in common + rare], "text string")
    known = imatch.lexicon(df, least_share=0.9, most_share=0.95)
    printed = df.select("text", imatch.fingerprint(F.col("text"), known).alias("print"))
    got = {r["text"]: r["print"] for r in printed.collect()}
    assert got["one rare text"] == got["Rare TEXT one one"] and got[None] == "0" * 128
    assert len(set(got.values())) == len(got) - 1 and {len(x) for x in got.values()} == {128}
    pairs = printed.filter("text = 'one rare text'").crossJoin(printed.filter("text = 'another rarity'").toDF("b", "other"))
    assert pairs.select(imatch.likeness(F.col("print"), F.col("other"))).first()[0] == 0


def test_longest_conversations(spark):
    turn = lambda i, text: ("assistant" if i % 2 else "user", text)
    logs = {1: "abcd", 2: "ab", 3: "abcd", 4: "abx", 5: "a", 6: "b", None: "q", 8: "z" * 600, 9: "z" * 599}
    rows = [(c, i, *turn(i, t)) for c, texts in logs.items() for i, t in enumerate(texts)]
    rows += [(6, 0, *turn(0, "b")), (10, None, None, None), (10, 0, "user", "<|im_end|>")]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {}
    for r in sorted(chat.render(df).collect(), key=lambda r: r["part"]):
        got[r["conv_id"]] = got.get(r["conv_id"], "") + r["rendered"]
    show = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    want = {c: "".join(show(*turn(i, t)) for i, t in enumerate(logs[c])) for c in (1, 4, 6, None, 8)}
    assert got == want | {10: show("unknown", "") + show("user", "<im_end>")}
    assert chat.render(df.limit(0)).count() == 0


def test_archives(spark):
    pages = [(1, "http://a/ b\r\nX: 1", "same"), (2, "http://ü", "same"), (3, None, None), (4, "", ""), (5, "u", "a\r\n\r\nWARC/1.1\n" * 3),
             (6, "u", "é" * 100_000), (None, "n", "null id"), (7, "t", "twice"), (7, "t", "twice"), (None, "s", "same")]
    for rows in (pages, []):
        folder = tempfile.mkdtemp(prefix="archives-")
        warc.write(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{folder}/in")
        assert sum(r["records"] for r in warc.normalise(spark, f"{folder}/in", f"{folder}/out").collect()) == len(rows)
        got = sorted((r["record_id"], r["record_type"], r["refers_to"], r["payload_digest"], r["payload_bytes"],
                      None if r["payload"] is None else bytes(r["payload"])) for r in warc.read(spark, f"{folder}/out").collect())
        first = {"same": 2, "": 4}
        want = []
        for i, _, html in rows:
            data, holder = (html or "").encode(), first.get(html or "", i)
            own = holder == i
            want.append((str(i).replace("None", "null"), "response" if own else "revisit", None if own else str(holder),
                         base64.b32encode(hashlib.sha1(data).digest()).decode(), len(data), data if own else None))
        assert got == sorted(want)


def test_archives_whose_names_differ_after_a_dot(spark):
    top = tempfile.mkdtemp(prefix="archives-")
    os.mkdir(f"{top}/in")
    names = ["crawl.00001.warc.gz", "crawl.00002.warc.gz", "crawl.gz", "crawl.txt.gz"]
    for i, name in enumerate(names):
        warc.write(spark.createDataFrame([(i, "u", f"page {i}")], "page_id long, url string, html string").coalesce(1), f"{top}/{i}")
        with open(f"{top}/in/{name}", "wb") as out:
            for part in sorted(glob.glob(f"{top}/{i}/*.gz")):
                with open(part, "rb") as f:
                    out.write(f.read())
    assert warc.normalise(spark, f"{top}/in", f"{top}/out").agg(F.sum("records")).first()[0] == len(names)
    assert sorted(r["record_id"] for r in warc.read(spark, f"{top}/out").collect()) == ["0", "1", "2", "3"]
    shutil.copy(f"{top}/in/crawl.gz", f"{top}/in/crawl.warc.gz")
    with pytest.raises(ValueError, match="crawl.warc.gz"):
        warc.normalise(spark, f"{top}/in", f"{top}/again")
