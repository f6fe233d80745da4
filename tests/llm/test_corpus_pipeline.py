from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from farebox.session import materialize
from farebox.sources.tables import read_table


def test_stages_pass_documents_on(spark, small_tables):
    docs = read_table(spark, small_tables, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, small_tables), "stage")
        sizes.append(docs.count())
        if stage is not corpus_pipeline.encode:
            assert docs.columns == columns
    assert sizes[0] >= sizes[1] > sizes[2] >= sizes[3] > 0 and sizes[4] == sizes[5]


def test_stages_take_empty_tables(spark, small_tables):
    docs = read_table(spark, small_tables, "documents").filter("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_tables).count() == 0


def test_clean_documents_with_missing_or_repeated_ids_stay(spark, small_tables):
    rng = random.Random(12)
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(6)]
    item = next(r.text for r in read_table(spark, small_tables, "benchmark").collect() if len((r.text or "").split()) > 20)
    ids = (None, None, None, 1, 1, 2)
    docs = spark.createDataFrame([*zip(ids, own), (None, own[0]), (3, own[5])], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, small_tables).collect()
    assert sorted(r.text for r in kept) == sorted(own) and 3 not in {r.doc_id for r in kept}
    docs = spark.createDataFrame([*zip(ids, own), (None, item), (1, item)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, small_tables).collect()
    assert sorted(r.text for r in kept) == sorted(own)


def test_mix_tells_documents_without_ids_apart(spark, small_tables):
    rows = [(None, f"text number {i} of forty", "web") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = Counter(r["text"] for r in corpus_pipeline.mix_sources(spark, docs, small_tables).collect())
    assert len(copies) == 40 and set(copies.values()) == {1, 2}
