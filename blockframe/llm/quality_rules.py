"""Quality rules as weak supervision: rules vote or abstain, and their votes are weighed.

No rule can reject a text alone.  Expectation-maximisation learns from the votes of all texts how
often each rule votes either way on good and on bad ones, without labels, and gives each text the
probability that it is good.  Everything runs as column expressions; only the number of texts per
combination of votes (at most three to the power of the number of rules) leaves the cluster.
"""

from __future__ import annotations

import math

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from blockframe.llm.shared import stored_while_used, words

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_ROUNDS = 50
#: What a few imagined texts say before any is counted: the share of good ones, and of bad votes on good and on bad ones.
_IMAGINED, _SHARE_GOOD, _BAD_VOTES = 10, 0.9, (0.02, 0.3)


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Rules over the measures of ``with_measures``; each votes 1 (good), -1 (bad) or 0 (abstains)."""
    return {
        "length": _vote(F.col("n_words") < MIN_WORDS, F.lit(False)),
        "symbols": _vote(F.col("n_symbols") > 0.2 * F.col("n_words"), F.col("n_symbols") <= 0.02 * F.col("n_words")),
        "symbol_endings": _vote(F.col("n_symbol_endings") > 0.1 * F.col("n_words"), F.col("n_symbol_endings") <= 0.01 * F.col("n_words")),
        "letters": _vote(F.col("n_letterless") > 0.2 * F.col("n_words"), F.col("n_letterless") <= 0.1 * F.col("n_words")),
        "repeated_windows": _vote(F.col("n_repeat_words") > 0.2 * F.col("n_words"), F.col("n_repeat_words") <= 0.05 * F.col("n_words")),
        "repeated_lines": _vote(F.col("n_dup_lines") > 0.3 * F.col("n_lines"), F.col("n_dup_lines") <= 0.1 * F.col("n_lines")),
        "capitals": _vote(F.col("n_capitals") > 0.5 * F.col("word_chars"), F.col("n_capitals") <= 0.2 * F.col("word_chars")),
        "exclamation": _vote(F.col("n_exclamations") > 0.3 * F.col("n_words"), F.col("n_exclamations") <= 0.05 * F.col("n_words")),
        "word_length": _vote((F.col("word_chars") > 20 * F.col("n_words")) | (F.col("word_chars") < 2 * F.col("n_words")),
                             F.col("word_chars").between(3 * F.col("n_words"), 12 * F.col("n_words"))),
    }


def _n_repeated(hashes: Column) -> Column:
    """Words covered by windows that occur twice or more; ``hashes`` holds one number per window."""
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    near = lambda s, j, d: F.coalesce(F.get(s, j + d)["h"] == F.get(s, j)["h"], F.lit(False))
    # the one-element array names the sorted pairs, so that they are sorted once
    starts = F.transform(F.array(pairs), lambda s: F.sort_array(F.transform(
        F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda j: near(s, j, -1) | near(s, j, 1)),
        lambda j: F.get(s, j)["i"])))[0]
    state = lambda end, total: F.struct(end.cast("int").alias("end"), total.cast("int").alias("total"))
    return F.aggregate(starts, state(F.lit(0), F.lit(0)), lambda a, i: state(
        i + WINDOW_WORDS, a["total"] + F.least(F.lit(WINDOW_WORDS), i + WINDOW_WORDS - a["end"])), lambda a: a["total"])


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with measures of its text (long).

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (of ``#*$%&|<>``); ``n_lines``
    (with a word) and ``n_dup_lines`` (equal to an earlier one); ``n_repeat_words`` (words in five-word
    windows that the text has twice or more); ``n_capitals``; ``n_exclamations``; ``n_symbol_endings`` (words that end in
    a symbol) and ``n_letterless`` (words without a letter).  Null counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    frame = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), body.alias("body"), words(F.col(text)).alias("words"),
                        F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW_WORDS)])
    last = F.size("words") - WINDOW_WORDS
    hashes = F.when(last >= 1, F.transform(F.sequence(F.lit(0), last), window))
    frame = frame.select("*", hashes.alias("hashes"))
    repeated = F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), _n_repeated(F.col("hashes"))).otherwise(0)
    count = lambda pattern: F.regexp_count("body", F.lit(pattern))
    measures = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")), "n_symbols": count("[#*$%&|<>]"),
        "n_lines": F.size("lines"), "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated, "n_capitals": count(r"\p{Lu}"), "n_exclamations": count("!"),
        "n_symbol_endings": count(r"[#*$%&|<>](?!\S)"), "n_letterless": count(r"(?<!\S)[^\p{L}\s]+(?!\S)"),
    }
    return frame.select("row", *[x.cast("long").alias(name) for name, x in measures.items()])


def learn(counts: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """The log odds that a text is good, and what each rule's vote adds to them; abstaining adds nothing.

    ``counts`` holds each combination of votes with its number of texts.  The first guess is that a text
    with one bad vote is as likely good as bad, and worse with more of them.  From then on each rule's accuracy follows from the
    texts that all of them together call good or bad.  Ten imagined texts keep every estimate defined.
    """
    good = [1 / (1 + votes.count(-1)) for votes, _ in counts]
    prior, weights = 0.0, []
    for _ in range(_ROUNDS):
        # for good and for bad texts: how many there are, and how many of the rules' votes are bad
        sides = [[n * (g if side else 1 - g) for (_, n), g in zip(counts, good)] for side in (1, 0)]
        prior = math.log((sum(sides[0]) + _IMAGINED * _SHARE_GOOD) / (sum(sides[1]) + _IMAGINED * (1 - _SHARE_GOOD)))
        weights = []
        for r in range(len(counts[0][0])):
            bad = [(sum(n for (votes, _), n in zip(counts, side) if votes[r] == -1) + _IMAGINED * expected)
                   / (sum(n for (votes, _), n in zip(counts, side) if votes[r]) + _IMAGINED)
                   for side, expected in zip(sides, _BAD_VOTES)]
            weights.append({1: math.log((1 - bad[0]) / (1 - bad[1])), 0: 0.0, -1: math.log(bad[0] / bad[1])})
        odds = [prior + sum(w[v] for w, v in zip(weights, votes)) for votes, _ in counts]
        good = [1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for x in odds]
    return prior, weights


def judged(measured: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Add ``base_failed``, ``quality`` (the probability that the text is good) and ``kept``.

    ``measured`` comes from ``with_measures``.  Texts of under ten words, or with over a fifth of their
    words in repeated windows, fail outright.  An empty table gives an empty one.  The measures are
    stored once, as the votes of all texts are counted before the first can be judged.
    """
    measured = stored_while_used(measured)
    rules = rules or default_rules()
    votes = measured.select(*[v.alias(name) for name, v in rules.items()]).groupBy(*rules).count().collect()
    prior, weights = learn([(tuple(r[:-1]), r[-1]) for r in votes] or [((0,) * len(rules), 0)])
    weigh = lambda vote, w: F.when(vote == 1, w[1]).when(vote == -1, w[-1]).otherwise(w[0])
    odds = sum((weigh(v, w) for v, w in zip(rules.values(), weights)), F.lit(prior))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.select("*", failed.alias("base_failed"), (1 / (1 + F.exp(-odds))).alias("quality")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
