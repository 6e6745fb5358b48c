"""Document fingerprints by I-Match: hashes of the telling terms of a text, under several lexicons.

Terms that very many or very few documents have say little, so only those within a band of document
frequencies count.  Each of several random subsets of that lexicon gives one part of the fingerprint:
the hash of the sorted distinct terms that text and subset share.  Subsets differ in density, so that
short and long texts both have parts that survive an edit.  A text in which no subset finds a term is told
by a hash of all its terms, so that different texts don't look the same.  Everything runs as column expressions.

Document frequencies are counted for 2**20 classes of terms, so the lexicon is a bit map of 128 KB
however large the corpus is.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from blockframe.llm.shared import words

CLASSES = 1 << 20
LEAST_SHARE, MOST_SHARE = 0.0005, 0.2
#: Part k of the fingerprint takes one in so many terms of the lexicon.
DENSITIES = tuple(2 ** (4 + k % 6) for k in range(16))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text: str = "text", least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> Column:
    """A bit map (array of long) of the term classes that the given shares of all documents have."""
    term_class = F.pmod(F.col("term"), F.lit(CLASSES))
    found = docs.select(F.array_distinct(F.transform(_terms(F.col(text)), lambda t: F.pmod(t, F.lit(CLASSES)))).alias("terms"))
    n = docs.count()
    classes = found.select(F.explode("terms").alias("term")).groupBy(term_class.alias("class")).count().filter(
        F.col("count").between(max(2.0, least_share * n), max(2.0, most_share * n)))
    bits = classes.groupBy(F.floor(F.col("class") / 64).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(class % 64 as int))")).alias("bits")).collect()
    filled = {r["at"]: r["bits"] for r in bits}
    return F.split(F.lit(",".join(str(filled.get(i, 0)) for i in range(CLASSES // 64))), ",").cast("array<bigint>")


def fingerprint(text: Column, lexicon: Column) -> Column:
    """16 parts of 8 hexadecimal digits; a part without terms is all zeros, and so are all of a null text.

    If no part has terms, all of them come from a hash of the text's distinct terms, or of the text if it has no words.
    """
    bit = lambda t: F.getbit(F.get(lexicon, F.floor(F.pmod(t, F.lit(CLASSES)) / 64).cast("int")), F.pmod(t, F.lit(64)).cast("int"))
    telling = F.sort_array(F.filter(_terms(text), lambda t: bit(t) == 1))

    def part(terms: Column, k: int) -> Column:
        chosen = F.filter(terms, lambda t: F.xxhash64(t, F.lit(k)).bitwiseAND(F.lit(DENSITIES[k] - 1)) == 0)
        return F.transform(F.array(chosen), lambda c: F.when(F.size(c) == 0, F.lit("0" * 8)).otherwise(
            F.lower(F.right(F.lpad(F.hex(F.xxhash64(c)), 16, "0"), F.lit(8)))))[0]

    # the one-element array names the telling terms, so that they are found once
    parts = F.transform(F.array(telling), lambda t: F.concat(*[part(t, k) for k in range(len(DENSITIES))]))
    none, terms = "0" * 8 * len(DENSITIES), F.sort_array(_terms(text))
    content = F.when(F.size(terms) == 0, text).otherwise(F.array_join(terms.cast("array<string>"), " "))
    return F.coalesce(F.get(F.filter(parts, lambda p: p != none), F.lit(0)), F.sha2(content.cast("binary"), 512), F.lit(none))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal parts among those that either fingerprint has; 1 for equal fingerprints."""
    parts = F.transform(F.sequence(F.lit(0), F.lit(len(DENSITIES) - 1)), lambda k: F.struct(
        F.substring(a, 8 * k + 1, F.lit(8)).alias("a"), F.substring(b, 8 * k + 1, F.lit(8)).alias("b")))
    either = F.filter(parts, lambda p: (p["a"] != "0" * 8) | (p["b"] != "0" * 8))
    equal = F.size(F.filter(either, lambda p: p["a"] == p["b"]))
    return F.when(a == b, 1.0).otherwise(equal / F.greatest(F.size(either), F.lit(1)))
