"""Every text operation on unusual documents: nulls, no words, very long, repeated, and clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm import decontamination, license_rules, near_copies, personal_data, quality_votes, queries, repeated_passages, toxicity

# Names that the operations give to columns of their own.
CLASHING = ["score", "size", "taken", "copies", "key", "label", "words", "hash", "part", "component_id", "fingerprint",
            "item_id", "position", "start", "n_tokens", "n_words", "kept", "line", "chunk", "spans", "count", "_id"]

TEXTS = [None, "", " \t\n", "one", "same words again and again in one line", "same words again and again in one line",
         "long " * 60_000, "  é́ \U0001f600 \x00 odd signs", "+1 (555) 010-0199 a.b@example.org 10.0.0.1"]


@pytest.fixture(scope="module")
def unusual(spark):
    rows = [(i if i else None, t, None if i % 3 == 0 else "web") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.withColumns({c: F.lit("x") for c in CLASHING})


def model(spark):
    # Made up for the test: two harmless words stand for toxic and clean texts.
    rows = [(i, "bad words here" if i % 2 else "good words here", i % 2) for i in range(40)]
    return toxicity.learn(spark.createDataFrame(rows, "key long, text string, label int"))


def leaks(docs):
    spark = docs.sparkSession
    items = spark.createDataFrame(
        [(1, None), (2, ""), (3, "same words again and again in one line"), (None, "one")], "item_id long, text string"
    ).withColumns({"doc_id": F.lit("x"), "size": F.lit("x")})
    return decontamination.leaked_items(docs, items)


PER_DOCUMENT = {
    "licences": license_rules.scan_licences,
    "quality": quality_votes.judge,
    "personal data": personal_data.personal_data,
    "tokens": queries.encoded_documents,
    "toxicity": lambda docs: docs.select("doc_id", toxicity.toxicity(F.col("text"), model(docs.sparkSession)).alias("p")),
    "near copies": near_copies.near_copy_groups,
    "mix": queries.mixed_documents,
    "repeated passages": repeated_passages.without_repeats,
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_each_document_gets_one_row(unusual, name):
    got = PER_DOCUMENT[name](unusual).select("doc_id").collect()
    assert sorted(r[0] or 0 for r in got) == list(range(len(TEXTS)))


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_no_documents_give_no_rows(unusual, name):
    assert PER_DOCUMENT[name](unusual.filter("false")).collect() == []


def test_leaks_name_both_copies_and_nothing_else(unusual):
    assert {(r["doc_id"], r["item_id"]) for r in leaks(unusual).collect()} >= {(4, 3), (5, 3)}
    assert {r["doc_id"] for r in leaks(unusual).collect()} <= {3, 4, 5}
    assert leaks(unusual.filter("false")).collect() == []


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_unusual_documents(spark, small_tables, unusual, name, stage):
    kept = stage(spark, unusual, small_tables)
    assert kept.count() > 0
    if stage is not corpus_pipeline.encode:
        assert kept.columns == unusual.columns
