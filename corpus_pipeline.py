"""From raw documents to token files: the corpus pipeline.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return rows with the columns of ``docs``.  ``tables_dir`` holds the tables that
stages learn from or compare with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import near_copies, toxicity
from farebox.llm.decontamination import leaked_items
from farebox.llm.queries import TOXIC_FROM, encoded_documents, mixed_documents, toxicity_model
from farebox.llm.workers import prepare_workers
from farebox.session import materialize
from farebox.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = toxicity_model(spark, tables_dir)
    return docs.filter(toxicity.toxicity(F.col("text"), model) < TOXIC_FROM)


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart whose ids are missing or repeated, and sorts by id, missing ones last.

    Only rows with the same id and the same text share a key.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    return F.struct(docs["doc_id"].isNull().alias("no_id"), docs["doc_id"], F.xxhash64(text).alias("hash"), F.hash(text).alias("hash2"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    prepare_workers(spark)
    groups = near_copies.near_copy_groups(docs.select(row_key(docs).alias("doc_id"), "text"))
    firsts = groups.select(F.col("component_id").alias("first_of_group")).distinct()
    keyed = docs.select(row_key(docs).alias("row"), F.struct(*(docs[c] for c in docs.columns)).alias("document"))
    kept = keyed.join(firsts, keyed["row"] == firsts["first_of_group"], "left_semi")
    return kept.dropDuplicates(["row"]).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = leaked_items(docs.select(row_key(docs).alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    leaking = leaks.select(F.col("doc_id").alias("leaking_row")).distinct()
    return docs.join(leaking, row_key(docs) == leaking["leaking_row"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target.

    A document that the mix takes in part is taken once more if that part is at least half of it.
    Documents without words add nothing to any source and are left out.
    """
    copies = F.round(F.sum("taken") / F.sum("size")).cast("int")
    mixed = mixed_documents(docs.select(row_key(docs).alias("doc_id"), "source", "text")).filter("taken > 0").groupBy(
        F.col("doc_id").alias("mixed_row"), F.col("source").alias("mixed_source")
    ).agg(copies.alias("copies"))
    same = (row_key(docs) == mixed["mixed_row"]) & docs["source"].eqNullSafe(mixed["mixed_source"])
    repeated = F.explode(F.array_repeat(F.lit(True), mixed["copies"])).alias("copy")
    return docs.join(mixed, same).select(*(docs[c] for c in docs.columns), repeated).select(*(docs[c] for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token files; one row for each document as read back."""
    return encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
