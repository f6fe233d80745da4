"""Text quality from weak rules that vote, weighed by how reliable they prove to be.

Each rule looks at one measure of a text and calls it junk, calls it prose, or
abstains.  No rule has to pass.  Expectation-maximisation estimates, from the
pattern of votes over all texts and without labels, how often prose and junk get
each vote of each rule; from that follows each text's probability of being prose.

The texts are read once.  The estimation works on the distinct vote patterns with
their counts: at most ``3 ** rules`` rows, however large the corpus is.

A null or blank text has no words and fails the base check.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import SPACE_RUN, let, words
from farebox.session import materialize

JUNK, ABSTAIN, PROSE = 0, 1, 2
WINDOW = 3
MIN_WORDS = 50
# Texts that each estimate counts in addition to those seen.
PRIOR = 1.0
CHANGE, ROUNDS = 1e-3, 100

# Rule name: measure, junk if (low, high) is left, prose if inside (low, high); None: no such limit.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", (None, 0.1), (None, 0.01)),
    "words_without_letters": ("n_letterless / n_words", (None, 0.2), (None, 0.1)),
    "repeated_words": ("n_repeat_words / n_words", (None, 0.3), (None, 0.05)),
    "repeated_lines": ("n_dup_lines / n_lines", (None, 0.5), None),
    "distinct_words": ("n_distinct_words / n_words", (0.25, None), (0.4, None)),
    "capitals": ("n_capitals / word_chars", (None, 0.3), (None, 0.12)),
    "exclamations": ("n_exclamations / n_words", (None, 0.3), None),
    "word_length": ("word_chars / n_words", (2.5, 12.0), (3.5, 7.0)),
    "short_words": ("n_short_words / n_words", (0.08, 0.9), (0.15, 0.7)),
}


def count(text: Column, characters: str) -> Column:
    """Number of characters of a regular-expression class."""
    return (F.length(text) - F.length(F.regexp_replace(text, characters + "+", ""))).cast("long")


def repeated_window_words(w: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(found: Column) -> Column:
            same = lambda m, k: F.coalesce(F.get(found, k)["h"] == m["h"], F.lit(False))
            return F.array_sort(F.transform(F.filter(found, lambda m, k: same(m, k - 1) | same(m, k + 1)), lambda m: m["i"]))

        def width(at: Column) -> Column:
            step = F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(step, F.lit(0), lambda total, n: total + n)

        return let(let(placed, repeated), width)

    windows = F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))
    )).otherwise(F.array().cast("array<bigint>"))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def measures(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules look at."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACE_RUN, "")) > 0)
    of_words = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        repeated_window_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: ~x.rlike(r"\p{L}"))).cast("long").alias("n_letterless"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
        F.size(F.filter(w, lambda x: F.length(x) <= 3)).cast("long").alias("n_short_words"),
    ))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
    ))
    return documents.select(
        "doc_id",
        (F.length(text) - count(text, r"[ \t-\r]")).cast("long").alias("word_chars"),
        count(text, "[#*$%&|<>]").alias("n_symbols"),
        count(text, r"\p{Lu}").alias("n_capitals"),
        count(text, "!").alias("n_exclamations"),
        of_words.alias("w"), of_lines.alias("l"),
    ).select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_capitals", "n_exclamations")


def vote(measure: str, junk: tuple, prose: tuple | None) -> Column:
    """Junk outside its limits, prose inside its own, else (also without words) abstain."""
    above, below = measure.split(" / ")
    value = F.try_divide(F.col(above).cast("double"), F.col(below))

    def inside(limits: tuple) -> Column:
        low, high = limits
        return F.lit(True) if low is None and high is None else (
            (value >= low if low is not None else F.lit(True)) & (value <= high if high is not None else F.lit(True))
        )

    chosen = F.when(value.isNull(), ABSTAIN).when(~inside(junk), JUNK)
    return (chosen.when(inside(prose), PROSE) if prose else chosen).otherwise(ABSTAIN)


def prose_log_odds(votes: Column, weights: list[float], base: float) -> Column:
    """Log odds of prose; ``weights`` holds three values for each rule."""
    table = F.lit(weights)
    return F.aggregate(F.transform(votes, lambda v, rule: F.get(table, rule * 3 + v)), F.lit(base), lambda total, w: total + w)


def reliability(patterns: DataFrame, rules: int) -> tuple[list[float], float]:
    """Weights of all votes, and the log odds of prose before any vote, from ``votes`` and their ``texts``.

    It starts from the belief that junk votes are mostly right.
    """
    weights, base = [w for _ in range(rules) for w in (-3.0, 0.0, 0.5)], 1.0
    total = float(patterns.agg(F.sum("texts")).first()[0] or 0)
    for _ in range(ROUNDS if total else 0):
        prose = 1 / (1 + F.exp(-prose_log_odds(F.col("votes"), weights, base)))
        seen = (
            patterns.select((prose * F.col("texts")).alias("prose"), "texts", F.posexplode("votes").alias("rule", "vote"))
            .groupBy("rule", "vote").agg(F.sum("prose").alias("prose"), F.sum("texts").alias("texts")).collect()
        )
        counts = {(r["rule"], r["vote"]): (r["prose"], r["texts"] - r["prose"]) for r in seen}
        good = sum(counts.get((0, v), (0, 0))[0] for v in range(3))
        share = lambda rule, v, kind, of: (counts.get((rule, v), (0.0, 0.0))[kind] + PRIOR) / (of + 3 * PRIOR)
        new = [math.log(share(rule, v, 0, good) / share(rule, v, 1, total - good)) for rule in range(rules) for v in range(3)]
        change = max(abs(a - b) for a, b in zip(new, weights))
        weights, base = new, math.log((good + PRIOR) / (total - good + PRIOR))
        if change < CHANGE:
            break
    return weights, base


def judge(documents: DataFrame) -> DataFrame:
    """Measures of every document with ``base_failed``, ``prose_probability`` and ``kept``."""
    votes = F.array(*(vote(*rule) for rule in RULES.values())).alias("votes")
    voted = materialize(measures(documents).select("*", votes), "quality")
    patterns = materialize(voted.groupBy("votes").agg(F.count("*").alias("texts")), "quality")
    weights, base = reliability(patterns, len(RULES))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    probability = 1 / (1 + F.exp(-prose_log_odds(F.col("votes"), weights, base)))
    return voted.withColumn("base_failed", failed).withColumn("prose_probability", probability).withColumn(
        "kept", ~F.col("base_failed") & (F.col("prose_probability") >= 0.5)
    )
