"""Secret scans that look at every content once, however often and wherever it is stored.

A ledger keeps, for each content (by its SHA-256), which versions of which rules have scanned it and what they
found.  A scan adds only what is missing: new contents get all rules, known ones only rules that are new or
changed.  Findings are then joined back to every row that holds the content.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from blockframe.session import run_dir, ship_package
from blockframe.sources.storage import path_exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and not overlapping, whose ``group`` has ``least`` characters or more.

    A rule that changes needs a new ``version``.
    """
    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 1),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("bearer", r"(?i:bearer)\x20+([A-Za-z0-9+/_.~=-]+)", 20, 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("prefixed_key", r"(?:gh[opsur]_|github_pat_|glpat-|xox[abeoprs]-|[rs]k_live_)[A-Za-z0-9_-]+", 20),
    Rule("url_login", r"://[^\s/:@]{1,200}:([^\s/@]{1,200})@", 3, 1),
)

_FOUND = "array<struct<start:int,kind:string,end:int>>"
_LEDGER = "content binary, scanned array<string>, found array<struct<start:int,end:int,rule:string>>"
#: Into how many groups the copies of one content are dealt when findings are joined back.
_SALTS = 16


def spans(text: str, rule: Rule) -> list[tuple[int, int]]:
    """Start and end of the rule's matches in ``text``, in code points."""
    # ASCII, as letters such as the long s would match in either case too
    matches = re.compile(rule.pattern, re.ASCII).finditer(text)
    return [m.span() for m in matches if m.end(rule.group) - m.start(rule.group) >= rule.least]


def _scanner(rules: tuple[Rule, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("rule", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            missing = [[rules[i] for i in places] for places in batch["missing"].to_pylist()]
            found = [[{"start": start, "end": end, "rule": rule.name} for rule in wanted for start, end in spans(text.as_py(), rule)]
                     for text, wanted in zip(batch["text"], missing)]
            yield pa.RecordBatch.from_arrays(
                [batch["content"], pa.array([[rule.name for rule in wanted] for wanted in missing], pa.list_(pa.string())),
                 pa.array(found, kind)], ["content", "scanned", "found"])
    return run


def _read_ledger(df: DataFrame, ledger: str) -> DataFrame:
    """The ledger with one row per content, which several runs may have added to."""
    spark = df.sparkSession
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], _LEDGER)
    rows = spark.read.schema(_LEDGER).parquet(ledger)
    return rows.groupBy("content").agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("scanned", "found")])


def scan(rows: DataFrame, text: str = "text", ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each row as struct ``row`` with ``found``: the spans of all rules' matches in ``text``, as an array of ``start``
    (in code points), ``kind`` and ``end`` (exclusive), by start and then by the order of ``rules``.

    ``ledger`` names a folder that is added to; without one, a new ledger starts.  A null text counts as an empty one.
    Rows are whole versions of files, documents or the like; repeated rows each come back.

    A text is shuffled only if its content still needs a rule, and of equal texts just one is.  A run that stops half
    way leaves the ledger without its rows, and scans them again next time.
    """
    spark = rows.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "secrets")
    ledger = ledger or f"{folder}/ledger"
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    others = [c for c in rows.columns if c != text]
    # which one of equal texts is scanned; copies differ in place, so they don't meet in one task
    place = F.xxhash64(*[F.struct(F.col(f"`{c}`").isNull(), F.col(f"`{c}`").cast("string")) for c in others] or [F.lit(0)])
    contents = rows.select(F.unhex(F.sha2(body, 256)).alias("content"), place.alias("place"), body.alias("text"), whole)

    known = _read_ledger(rows, ledger).select("content", "scanned")
    unseen = [F.when(~F.coalesce(F.array_contains("scanned", rule.name), F.lit(False)), i) for i, rule in enumerate(rules)]
    pending = contents.groupBy("content").agg(F.min("place").alias("place")).join(known, "content", "left").select(
        "content", "place", F.array_compact(F.array(*unseen)).alias("missing"))
    # stored, so that Spark knows its size: next to few unseen contents no text needs to move before it is chosen
    pending.where(F.size("missing") > 0).write.parquet(f"{folder}/pending")
    texts = contents.select("content", "place", "text").join(spark.read.parquet(f"{folder}/pending"), ["content", "place"])
    texts = texts.dropDuplicates(["content", "place"]).select("content", "text", "missing")
    texts.mapInArrow(_scanner(rules), _LEDGER).write.mode("append").parquet(ledger)

    rank = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.name, i)])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    current = F.transform(F.filter("found", lambda s: rank[s["rule"]].isNotNull()),
                          lambda s: F.struct(s["start"].alias("start"), rank[s["rule"]].alias("rank"), s["end"].alias("end")))
    named = F.transform(F.sort_array(current), lambda s: F.struct(
        s["start"].alias("start"), F.get(kinds, s["rank"]).alias("kind"), s["end"].alias("end")))
    found = _read_ledger(rows, ledger).select("content", named.alias("found")).where(F.size("found") > 0)
    found = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salted = contents.select("row", "content", F.pmod("place", F.lit(_SALTS)).cast("int").alias("salt"))
    return salted.join(found, ["content", "salt"], "left").select("row", F.coalesce("found", F.array().cast(_FOUND)).alias("found"))
