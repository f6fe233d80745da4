from __future__ import annotations

import random
from collections import defaultdict

import regex

from farebox.llm.corpus_growth import growth_by_source

WHITE = regex.compile(r"\p{White_Space}+")
SCHEMA = "doc_id long, text string, source string, lang string, words string, key string"


def expected(rows):
    """The same counts by comparing every document with every earlier one."""
    words = [[w for w in WHITE.split((text or "").lower()) if w] for _, text, _, _ in rows]
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in words]
    counts = defaultdict(lambda: [0, 0, 0])
    for (doc, _, source, lang), found, own in zip(rows, words, sets):
        near = own and doc is not None and any(
            other is not None and other < doc and 5 * len(own & seen) >= 4 * len(own | seen) for (other, *_), seen in zip(rows, sets)
        )
        for i, value in enumerate((1, len(found), bool(near))):
            counts[source, lang][i] += value
    return {group: tuple(values) for group, values in counts.items()}


def counted(spark, rows):
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    found = growth_by_source(table).collect()
    assert all(r.near_copy_share == r.near_copies / r.documents for r in found)
    return {(r.source, r.lang): (r.documents, r["words"], r.near_copies) for r in found}


def test_counts_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(12):
        text = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        for _ in range(12):
            changed = list(text)
            # Up to six changed words: some pairs are near copies, others just fail.
            for at in rng.sample(range(200), rng.randrange(7)):
                changed[at] = f"n{rng.randrange(10**6)}"
            rows.append(" ".join(changed))
    rng.shuffle(rows)
    rows = [(i, text, rng.choice(("web", "books", None)), rng.choice(("en", None))) for i, text in enumerate(rows)]
    assert counted(spark, rows) == expected(rows)


def test_odd_rows(spark):
    rows = [
        (5, "One two\N{IDEOGRAPHIC SPACE}three", "a", "en"), (6, " one TWO\n\tthree ", "a", "en"), (7, "one two", "a", "en"),
        (8, None, "a", "en"), (9, None, "a", "en"), (10, "", "b", None), (11, "\N{EM SPACE} \n", "b", None),
        (12, "one\x1ftwo three", "b", None), (None, "one two three", "b", None), (None, "no id at all", "b", None),
        (13, "no id at all", "b", None), (14, "same row", None, None), (14, "same row", None, None), (15, "long " * 300000, None, "de"),
        (16, "long " * 200000, None, "de"),
    ]
    assert counted(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert growth_by_source(spark.createDataFrame([], SCHEMA)).count() == 0
