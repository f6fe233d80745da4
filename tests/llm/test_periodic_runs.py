"""Periodic runs against a search by definition."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from farebox.llm.periodic_runs import collapse, runs_of_texts, without_periodic_runs


def by_definition(words: list[bytes]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            # A smaller period of the same stretch comes first.
            if i > start and length >= max(6, 4 * period) and not any(s <= start and start + length <= s + n and period % p == 0
                                                                      for s, n, p in found):
                found[(start, length, period)] = None
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def text_with_loops(rng: random.Random, size: int, vocabulary: int) -> list[bytes]:
    words: list[int] = []
    while len(words) < size:
        unit = [rng.randrange(vocabulary) for _ in range(rng.choice([1, 2, 3, 7, 15, 16, 17, 31, 32, 40, 63, 90]))]
        if rng.random() < 0.3:
            unit = unit[:5] * 3 + unit
        words += (unit * 9)[:rng.choice([1, len(unit), 3 * len(unit), 4 * len(unit) - 1, 4 * len(unit), 5 * len(unit) + 1])]
        words += [rng.randrange(vocabulary) for _ in range(rng.randrange(4))]
    return [b"w%d" % w for w in words[:size]]


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 1000])
def test_equals_the_definition(vocabulary):
    rng = random.Random(vocabulary)
    texts = [text_with_loops(rng, rng.choice([0, 1, 5, 6, 63, 64, 65, 300, 900]), vocabulary) for _ in range(60)]
    assert runs_of_texts(texts) == [by_definition(t) for t in texts]


def test_long_texts_take_little_time():
    odd = [b"%d" % i for i in range(50_000)]
    texts = [[b"a"] * 400_000 + odd, odd + [b"a", b"b"] * 150_000, odd[:40_000] * 5, odd]
    start = time.monotonic()
    assert runs_of_texts(texts) == [[(0, 400_000, 1)], [(50_000, 300_000, 2)], [(0, 200_000, 40_000)], []]
    assert time.monotonic() - start < 20


def test_only_the_first_period_of_each_run_stays():
    words = b"x a b a b a b a b y".split()
    assert collapse(words, runs_of_texts([words])[0]) == b"x a b y".split()


def test_unusual_rows_and_names_of_own_columns(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "é " * 7), (3, "a b"), (3, "a b")], "doc_id long, text string")
    docs = docs.withColumns({"runs": F.lit("x"), "n_words": F.lit("x")})
    got = sorted((r["doc_id"] or 0, r["n_words"], len(r["runs"]), r["text"]) for r in without_periodic_runs(docs).collect())
    assert got == [(0, 7, 1, "é"), (1, 0, 0, None), (2, 0, 0, ""), (3, 2, 0, "a b"), (3, 2, 0, "a b")]
    assert without_periodic_runs(docs.filter("false")).collect() == []
