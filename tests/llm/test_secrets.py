"""Secret scans on made-up credentials, and how often the ledger lets a content be scanned."""

import hashlib
import re

import pytest

from blockframe.llm import queries, secrets

ACCESS, HEX = "AKIA" + "Z9" * 8, "0123456789abcdef"
#: Texts made up for the test, with the spans that they hold.
TEXTS = {
    None: [], "": [], "no secret here": [],
    'say "token" : "abcdefghijkl"': [(5, "assign", 27)],
    "PassWord=short secret= aaaaaaaaaaa= end": [(15, "assign", 35)],
    "secret=token:aaaaaaaaaaaaaa": [],  # the first match takes the second keyword
    "toKen=aaaaaaaaaaaaaa paſsword=aaaaaaaaaaaaaa": [],  # letters that only look like ASCII ones
    f"\U0001F600é {ACCESS} AKIA123": [(3, "access", 23)],
    f"api_key={HEX}": [(0, "assign", 24), (8, "hex", 24)],
    f"{HEX} {HEX[1:]} {HEX}f": [(0, "hex", 16), (33, "hex", 50)],
    "at postgres://me:hunter2@db and Bearer zzzzzzzzzzzzzzzzzzzzzzzz.": [(11, "url_login", 25), (32, "bearer", 64)],
}


def plain(rows):
    return sorted(((r["row"]["doc_id"], [tuple(x) for x in r["found"]]) for r in rows), key=repr)


def test_spans(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(100, f"api_key={HEX}")] * 2 + [(None, HEX), (7, "x " * 100_000 + HEX)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, content int")
    want = list(enumerate(TEXTS.values())) + [(100, TEXTS[f"api_key={HEX}"])] * 2 + [
        (None, [(0, "hex", 16)]), (7, [(200_000, "hex", 200_016)])]
    got = secrets.scan(df).collect()
    assert plain(got) == sorted(want, key=repr)
    assert secrets.scan(df.limit(0)).count() == 0
    assert secrets.scan(df.select("text")).where("size(found) > 0").count() == sum(bool(w) for _, w in want)


def test_only_what_is_new_is_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    seen = lambda: sorted((r["found"], sorted(r["scanned"])) for r in spark.read.parquet(ledger).selectExpr("size(found) found", "scanned").collect())
    first = spark.createDataFrame([(i, HEX) for i in range(30)] + [(30, ACCESS)], "doc_id long, text string")
    rules = secrets.RULES[1:3]
    secrets.scan(first, ledger=ledger, rules=rules)
    assert seen() == [(1, ["access@1", "hex@1"])] * 2
    more = first.union(spark.createDataFrame([(31, "plain")], first.schema))
    secrets.scan(more, ledger=ledger, rules=rules)
    assert seen() == [(0, ["access@1", "hex@1"])] + [(1, ["access@1", "hex@1"])] * 2
    changed = (rules[0], secrets.Rule("hex", "[0-9]{10}", version=2))
    got = secrets.scan(more, ledger=ledger, rules=changed)
    assert len(seen()) == 6 and seen().count((0, ["hex@2"])) == 2
    assert {tuple(x) for r in got.collect() for x in r["found"]} == {(0, "hex", 10), (0, "access", 20)}


@pytest.mark.parametrize("empty", [False, True])
def test_query(spark, tmp_path, empty):
    base = {  # written out once more, as counted matches of whole runs
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 1),
        "access": ("AKIA[A-Z0-9]+", 18, 0), "hex": ("[0-9a-f]+", 16, 0)}
    rows = [] if empty else list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in queries.leaked_secrets(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        found = [(m.start(), k, kind, m.end()) for k, (kind, (p, least, group)) in enumerate(base.items())
                 for m in re.finditer(p, text or "", re.A) if len(m.group(group)) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), text
        assert [got[i][f"n_{kind}"] for kind in base] == [sum(f[2] == kind for f in found) for kind in base]
        assert got[i]["spans"] == ",".join(f"{kind}:{start}:{end}" for start, kind, end in TEXTS[text])
