"""How much new text each source adds: documents, words and near copies per source and language.

A document is a near copy if some document with a smaller ``doc_id`` shares at
least ``SIMILARITY`` of the different five-word sequences found in either.  Case
and white space don't count.

1. Documents with the same sequences are folded; all but the first are near copies.
2. Each different text gets a MinHash signature of ``BANDS`` bands.  Texts as
   similar as the limit share a band in all but one of 500 cases.
3. Each text is compared with the first one of every band it shares.  Texts that
   these don't settle look through all earlier ones in their bands, the one with
   the likest signature first.  In a large group of texts close to the limit,
   these pairs grow with the square of its size.
4. Only the sequences themselves decide, so no document is counted wrongly.

Null, empty and blank texts have no words and are never near copies.  Rows
without a ``doc_id`` have no place in the order: they count as documents, but
never as near copies or as the earlier text.  A repeated row has no smaller
``doc_id`` than its twin.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import let
from farebox.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_HASHES = 16, 5
HASHES = BANDS * BAND_HASHES
# Equal signature hashes that a pair needs to be compared; similar texts have 64 on average, give or take 4.
LIKELY = 48
SEED = 7


def unicode_words(text: Column) -> Column:
    """Longest runs of characters that Unicode doesn't count as white space."""
    plain = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\p{IsWhite_Space}+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def sequences(words: Column) -> Column:
    """Sorted hashes of the different five-word sequences; a shorter text is one sequence."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))
    return F.when(F.size(words) > 0, F.sort_array(F.array_distinct(hashes)))


def signature(hashes: Column) -> Column:
    """MinHash signature: the upper half of the least value under each of ``HASHES`` hash functions."""
    rng = np.random.default_rng(SEED)
    factors, offsets = rng.integers(0, 1 << 64, (2, HASHES), np.uint64)
    factors |= np.uint64(1)

    def one(found: np.ndarray | None) -> np.ndarray | None:
        if found is None:
            return None
        values = np.asarray(found, np.int64).view(np.uint64)
        least = np.array([(values * a + b).min() for a, b in zip(factors, offsets)], np.uint64)
        return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)

    @F.pandas_udf("array<int>")
    def of(column: pd.Series) -> pd.Series:
        return column.map(one, na_action=None)

    return of(hashes)


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts (``key``) of the pairs that are similar enough to their ``earlier_key``."""
    earlier = texts.select(F.col("key").alias("earlier_key"), F.col("sequences").alias("earlier_sequences"))
    shared = F.size(F.array_intersect("sequences", "earlier_sequences"))
    either = F.size("sequences") + F.size("earlier_sequences") - shared
    met = pairs.select("key", "earlier_key").join(texts.select("key", "sequences"), "key").join(earlier, "earlier_key")
    return met.filter(shared / either >= SIMILARITY).select("key").distinct()


def measured(documents: DataFrame, *kept: str) -> DataFrame:
    """The columns ``kept`` with the text's ``words``, its ``sequences`` and a ``key`` that only texts with the same sequences share."""
    found = let(unicode_words(F.lower("text")), lambda w: F.struct(F.size(w).cast("long").alias("words"), sequences(w).alias("sequences")))
    read = documents.select(*kept, found.alias("found")).select(*kept, "found.*")
    # Two hashes with different starts make a chance match of two texts practically impossible.
    key = F.concat(F.hex(F.xxhash64("sequences")), F.lit("-"), F.hex(F.xxhash64(F.lit(1), "sequences")))
    return read.withColumn("key", F.when(F.col("sequences").isNotNull(), key))


def texts_with_earlier_copy(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the different texts (``key``, ``first_id``, ``signature``) of ``documents`` that are near copies of an earlier one."""
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.slice("signature", b * BAND_HASHES + 1, BAND_HASHES)))
    banded = materialize(texts.select("key", "first_id", F.explode(band).alias("band")), "bands")
    first = F.min(F.struct("first_id", "key"))
    firsts = banded.groupBy("band").agg(first.alias("first"), F.count("*").alias("members")).filter("members > 1").select("band", "first")
    shared = materialize(banded.join(firsts, "band"), "bands")
    # Only texts that share a band are read again for their sequences, mostly a small part.
    sharing = shared.select(F.col("key").alias("shared_key"), F.col("first_id").alias("doc_id")).distinct()
    again = documents.select("doc_id", "text").join(sharing, "doc_id")
    # Keys are compared after the write, else the join would work out the sequences of all documents.
    compared = materialize(measured(again, "shared_key").select("key", "shared_key", "sequences"), "texts").filter("key = shared_key")
    with_first = shared.filter("first.first_id < first_id").select("key", F.col("first.key").alias("earlier_key")).distinct()
    found = materialize(confirmed(with_first, compared), "copies")

    unsettled = with_first.select("key").distinct().join(found, "key", "left_anti")
    signed = shared.select("band", "key", "first_id").join(texts.select("key", "signature"), "key")
    earlier = signed.toDF("earlier_key", "band", "earlier_id", "earlier_signature")
    equal = F.size(F.filter(F.zip_with("signature", "earlier_signature", lambda a, b: a == b), lambda same: same))
    likely = signed.join(unsettled, "key").join(earlier, "band").filter((F.col("earlier_id") < F.col("first_id")) & (equal >= LIKELY))
    likely = materialize(likely.select("key", "earlier_key", equal.alias("equal")).distinct(), "pairs")
    likest = likely.groupBy("key").agg(F.max_by("earlier_key", "equal").alias("earlier_key"))
    found_next = materialize(confirmed(likest, compared), "copies")
    found_last = confirmed(likely.join(found_next, "key", "left_anti"), compared)
    return found.union(found_next).union(found_last)


def growth_by_source(documents: DataFrame) -> DataFrame:
    """One row per ``source`` and ``lang``: ``documents``, ``words``, ``near_copies`` and ``near_copy_share``."""
    read = measured(documents, "doc_id", "source", "lang").withColumn("signature", signature(F.col("sequences")))
    marked = materialize(read.drop("sequences"), "documents")
    by_key = marked.filter("key is not null and doc_id is not null").groupBy("key")
    texts = materialize(by_key.agg(F.min(F.struct("doc_id", "signature")).alias("first")).select("key", F.col("first.doc_id").alias("first_id"), "first.signature"), "texts")
    copies = texts_with_earlier_copy(texts, documents)
    known = texts.select("key", "first_id").join(copies.withColumn("copied", F.lit(True)), "key", "left")
    near = F.coalesce((F.col("doc_id") > F.col("first_id")) | (F.col("copied") & F.col("doc_id").isNotNull()), F.lit(False))
    counted = marked.select("doc_id", "source", "lang", "words", "key").join(known, "key", "left").groupBy("source", "lang").agg(
        F.count("*").alias("documents"), F.sum("words").alias("words"), F.count_if(near).alias("near_copies")
    )
    return counted.withColumn("near_copy_share", F.col("near_copies") / F.col("documents"))
