"""Repeated phrases against a plain search over all phrases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from farebox.llm.repeated_phrases import PHRASE_WORDS, later_phrases, without_repeated_phrases


def plain(docs: dict[int, str]) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc_id in sorted(docs):
        words = docs[doc_id].encode().split()
        gone = set()
        for i in range(len(words) - PHRASE_WORDS + 1):
            phrase = tuple(words[i:i + PHRASE_WORDS])
            if phrase in seen:
                gone.update(range(i, i + PHRASE_WORDS))
            seen.add(phrase)
        left = [w for i, w in enumerate(words) if i not in gone]
        out[doc_id] = (len(words), len(gone), b" ".join(left).decode())
    return out


def found(spark, docs: dict[int, str]) -> dict[int, tuple[int, int, str]]:
    rows = without_repeated_phrases(spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3)).collect()
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in rows}


@pytest.mark.parametrize("vocabulary", [2, 40, 100_000])
def test_equals_a_plain_search(spark, vocabulary):
    rng = random.Random(vocabulary)
    docs = {}
    for i in range(60):
        words = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.choice([0, 5, 19, 20, 21, 90, 300]))]
        # Passages of earlier documents, some just long enough, some a word too short.
        for other in rng.sample(sorted(docs), min(len(docs), 2)):
            source = docs[other].split()
            start = rng.randrange(len(source) + 1)
            at = rng.randrange(len(words) + 1)
            words[at:at] = source[start:start + rng.choice([19, 20, 21, 35, 80])]
        docs[i * 3] = rng.choice([" ", "\n", " \t"]).join(words)
    assert found(spark, docs) == plain(docs)


def test_one_word_over_and_over_and_a_long_line_without_blanks(spark):
    docs = {1: "x " * 30_000, 2: "y" * 1_000_000, 3: "x " * 25, 4: "é ü " * 21}
    assert found(spark, docs) == plain(docs)


def test_missing_and_repeated_rows_and_names_of_own_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (5, text + " end"), (7, None), (8, "")], "doc_id long, text string")
    docs = docs.withColumns({c: F.lit("x") for c in ["row", "rows", "anchor", "shard", "ranges", "places", "n_words"]})
    got = without_repeated_phrases(docs).filter("doc_id is null or doc_id = 5").select("doc_id", "n_words", "n_removed").collect()
    # The two equal rows are one document; of the two texts with id 5 one comes first and stays.
    assert [r["n_removed"] for r in got if r["doc_id"] is None] == [30]
    assert sorted((r["n_words"], r["n_removed"]) for r in got if r["doc_id"]) in (
        [(30, 0), (30, 0), (31, 30)], [(30, 30), (30, 30), (31, 0)]
    )
    rest = without_repeated_phrases(docs).filter("doc_id > 5").select("doc_id", "n_words", "text").collect()
    assert sorted(tuple(r) for r in rest) == [(7, 0, None), (8, 0, "")]
    assert without_repeated_phrases(docs.filter("false")).collect() == []


def test_phrases_of_one_shard():
    a = " ".join(f"a{i}" for i in range(25)).encode()
    assert later_phrases([a, b"b " + a[:-4], a]) == [[], [1, 2, 3, 4, 5], [0, 1, 2, 3, 4, 5]]
