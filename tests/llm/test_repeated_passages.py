"""Passage removal against a brute-force scan of all 100-byte strings."""

import hashlib
import random

import pytest

from blockframe.llm.repeated_passages import remove_repeats

pytestmark = pytest.mark.usefixtures("shards")


def brute_force(rows, length=100):
    """What each text keeps, reading documents by id, then text."""
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or "")):
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - length + 1):
            piece = data[s:s + length]
            if piece in seen:
                gone[s:s + length] = [True] * length
            seen.add(piece)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def made_up_texts():
    """Texts made up for the test: copies, edits, shared passages, periods and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, long = prose(40), prose(400)
    texts = [prose(rng.randint(5, 120)) for _ in range(30)]
    texts += [prose(20) + passage + prose(20) for _ in range(12)]
    texts += [long, long, long[:700] + "X" + long[701:], long[300:] + long[:500]]
    texts += ["ab" * 400, "ab" * 90, "z" * 99, "z" * 100, "z" * 101, "z" * 350, "", None, passage[:99], passage]
    rng.shuffle(texts)
    return [(i * 3 - 40, t) for i, t in enumerate(texts)] + [(None, long), (None, "z" * 120), (5, "z" * 130), (5, "z" * 130)]


def removed(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeats(df).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    return sorted(((r[0], r[1], r[2], r[3], hashlib.sha256(r[4]).hexdigest()) for r in got), key=repr)


def test_same_as_brute_force(spark):
    rows = made_up_texts()
    assert removed(spark, rows) == brute_force(rows)


def test_short_texts_and_no_rows(spark):
    assert removed(spark, []) == []
    rows = [(1, "short"), (2, "short"), (3, None)]
    assert removed(spark, rows) == brute_force(rows)


def test_other_columns_stay(spark):
    df = spark.createDataFrame([(1, "y" * 300, "a", 7)], "doc_id long, text string, shard string, n_removed int")
    row = remove_repeats(df).select("row.shard", "row.n_removed", "kept").first()
    assert (row[0], row[1], bytes(row[2])) == ("a", 7, b"y")  # the string that starts one byte later covers all but the first
