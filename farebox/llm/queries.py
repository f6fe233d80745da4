"""The text operations over a folder of corpus tables, with the settings used in production.

Tables are Parquet datasets named ``{table}.parquet``: ``documents`` (``doc_id``,
``text``, ``source``, ``lang``), ``labels`` (``doc_id``, ``toxic``), ``benchmark``
(``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import decontamination, mixing, near_copies, quality_votes, spelling_variants as variants, token_codes, toxicity
from farebox.llm.corpus_growth import growth_by_source
from farebox.llm.license_rules import scan_licences
from farebox.llm.main_text import main_texts
from farebox.llm.periodic_runs import without_periodic_runs
from farebox.llm.personal_data import personal_data
from farebox.llm.repeated_passages import without_repeats
from farebox.llm.repeated_phrases import without_repeated_phrases
from farebox.llm.words import words
from farebox.llm.workers import prepare_workers
from farebox.session import materialize, work_dir
from farebox.sources.tables import read_table

TOXIC_FROM = 0.7
END_ID = 2
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0


def held_out() -> Column:
    """Marks the third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """A model trained on the labelled documents that are not held out."""
    prepare_workers(spark)
    labels = read_table(spark, tables_dir, "labels").filter(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    texts = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.learn(texts.join(labels, "doc_id").select(F.col("doc_id").alias("key"), "text", "label"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``score`` from 0 to 1, and ``predicted`` as 0 or 1."""
    model = toxicity_model(spark, tables_dir)
    scored = read_table(spark, tables_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    prepare_workers(spark)
    groups = near_copies.near_copy_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the place and similarity of the best match."""
    documents = read_table(spark, tables_dir, "documents")
    return decontamination.leaked_items(documents, read_table(spark, tables_dir, "benchmark"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """Words taken from each of the ``documents`` by the production mix."""
    size = F.size(words(F.col("text"))).cast("long").alias("size")
    sizes = materialize(documents.select("doc_id", "source", size), "sizes")
    return mixing.mix(sizes, SOURCE_WEIGHTS, TOTAL_SHARE, MAX_EPOCHS)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    mixed = mixed_documents(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def encoded_documents(documents: DataFrame) -> DataFrame:
    """Write ``documents`` as token files and sum up each document from the files read back."""
    spark = documents.sparkSession
    prepare_workers(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = token_codes.write_token_files(documents, work_dir(spark, "tokens"), vocabulary, END_ID)
    return token_codes.read_documents(manifest, lambda ids: (zlib.crc32(ids.tobytes()),), "ids_crc32 long")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, read back from the token files."""
    return encoded_documents(read_table(spark, tables_dir, "documents"))


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes, with their places."""
    prepare_workers(spark)
    return scan_licences(read_table(spark, tables_dir, "documents"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept as prose."""
    judged = quality_votes.judge(read_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "prose_probability"
    )


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, by known form and by context."""
    prepare_workers(spark)
    return personal_data(read_table(spark, tables_dir, "documents"))


def corpus_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, words and near copies per source and language, to see which sources still add new text."""
    prepare_workers(spark)
    return growth_by_source(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    prepare_workers(spark)
    return main_texts(read_table(spark, tables_dir, "pages"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return without_repeats(read_table(spark, tables_dir, "documents"))


def texts_without_repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of 20 words that occur earlier; ``kept_sha256`` sums up the words left."""
    prepare_workers(spark)
    left = without_repeated_phrases(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """How often each text repeats itself, its longest run, and digests of all runs and of the text without them."""
    prepare_workers(documents.sparkSession)
    found = without_periodic_runs(documents)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter")
    )))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digested = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(listed, 256).alias("runs_sha256"),
                            F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return digested.select(
        "doc_id", "n_runs", (-F.col("longest.before")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Words of all documents with the more frequent spelling that each may stand for."""
    prepare_workers(documents.sparkSession)
    return variants.spelling_variants(documents)
