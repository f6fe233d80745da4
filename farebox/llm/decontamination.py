"""Finding benchmark items inside documents.

An item counts as leaked where some stretch of a document, as long as the item,
has a weighted Jaccard similarity of ``similarity`` or more with it, over
shingles of five words with their repeats.  Case and punctuation don't count.

1. Items and stretches get SimHash fingerprints over the shingles the benchmark
   knows; all other shingles weigh nothing.  A stretch is fingerprinted only
   where known shingles lie densely enough to reach the similarity, starting at
   one of them: moving a stretch up to its first known shingle loses none.
2. Fingerprints meet through a multi-index: of four blocks of 16 bits, two
   fingerprints within ``RADIUS`` bits have one that differs in at most two.
   Items are listed under every such change of each block, stretches look up
   their blocks as they are, so unlike pairs meet less than once in a hundred.
   At similarity 0.8 about 7 bits differ.  Most pairs beyond the radius have
   such a block as well, and are kept.
3. The exact similarity of each found pair decides.

Items of fewer than five words have no shingle and are never found.  Null and
empty texts hold nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import let, words
from farebox.session import materialize

SHINGLE = 5
BLOCKS, BLOCK_BITS, CHANGED = 4, 16, 2
RADIUS = BLOCKS * (CHANGED + 1) - 1
# Every change of at most two bits of a block.
CHANGES = sorted({(1 << a | 1 << b) % (1 << BLOCK_BITS) for a in range(BLOCK_BITS + 1) for b in range(BLOCK_BITS + 1)})


def shingle_hashes(text: Column) -> Column:
    """Hashes of the five-word shingles of a text, in order, without case and punctuation."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N} \t-\r]+", "")
    return let(words(plain), lambda w: F.when(
        F.size(w) >= SHINGLE,
        F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE)))),
    ).otherwise(F.array().cast("array<bigint>")))


def simhash(hashes: Column) -> Column:
    """Bit b is set if it is in over half of the hashes."""

    def bit(found: Column, b: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1))
        return found.bitwiseOR(F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)


def block(fingerprint: Column, number: Column) -> Column:
    return F.call_function("shiftright", fingerprint, number * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1)


def first_near_block(a: Column, b: Column) -> Column:
    """Number of the first block in which two fingerprints differ in at most ``CHANGED`` bits."""
    apart = a.bitwiseXOR(b)
    return F.coalesce(*(F.when(F.bit_count(block(apart, F.lit(n))) <= CHANGED, n) for n in range(BLOCKS)))


def candidates(stretches: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of ``stretches`` with each near ``item_print`` of an item of their length, once for each."""
    numbers = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("number")
    changes = F.explode(F.array(*map(F.lit, CHANGES))).alias("change")
    listed = items.select("length", "item_print").distinct().select("*", numbers).select("*", changes).select(
        "length", "item_print", "number", block(F.col("item_print"), F.col("number")).bitwiseXOR(F.col("change").cast("long")).alias("value")
    )
    looked_up = stretches.select("*", numbers).withColumn("value", block(F.col("print"), F.col("number")))
    met = looked_up.join(listed, ["length", "number", "value"])
    return met.filter(F.col("number") == first_near_block(F.col("print"), F.col("item_print"))).drop("number", "value")


def common_weight(a: Column, b: Column) -> Column:
    """Number of hashes two lists share, repeats included."""
    times = lambda found, h: F.size(F.filter(found, lambda x: x == h))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, h: total + F.least(times(a, h), times(b, h)))


def needed(length: Column, similarity: float) -> Column:
    """Shingles that a stretch and an item of this many shingles must share."""
    return F.ceil(length * F.lit(2 * similarity / (1 + similarity)) - 1e-9).cast("int")


def benchmark_index(benchmark: DataFrame) -> DataFrame:
    """Items with at least one shingle: ``item_id``, ``item_hashes``, ``length`` and ``item_print``."""
    hashed = benchmark.select("item_id", shingle_hashes(F.col("text")).alias("item_hashes")).filter(F.size("item_hashes") > 0)
    return materialize(hashed.select("item_id", "item_hashes", F.size("item_hashes").alias("length"), simhash(F.col("item_hashes")).alias("item_print")), "benchmark")


def item_sized_stretches(documents: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Stretches dense in known shingles: ``doc_id``, ``length``, ``first_word``, ``hashes``."""
    known = items.select("length", F.explode("item_hashes").alias("hash")).distinct()
    places = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(shingle_hashes(F.col("text"))).alias("at", "hash"))
    marks = places.join(known, "hash").groupBy("doc_id", "text_hash", "length").agg(
        F.array_sort(F.collect_set(F.struct("at", "hash"))).alias("marks")
    )
    least = needed(F.col("length"), similarity)
    starts = F.filter(
        F.sequence(F.lit(0), F.size("marks") - least),
        lambda k: F.get("marks", k + least - 1)["at"] < F.get("marks", k)["at"] + F.col("length"),
    )

    def stretch(k: Column) -> Column:
        first = F.get("marks", k)["at"]
        inside = F.filter(F.slice("marks", k + 1, F.col("length")), lambda m: m["at"] < first + F.col("length"))
        return F.struct(first.alias("first_word"), F.transform(inside, lambda m: m["hash"]).alias("hashes"))

    dense = marks.filter(F.size("marks") >= least)
    return dense.select("doc_id", "length", F.explode(F.transform(starts, stretch)).alias("s")).select("doc_id", "length", "s.*")


def leaked_items(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, the best ``similarity`` and its ``first_word``."""
    items = benchmark_index(benchmark)
    stretches = materialize(item_sized_stretches(documents, items, similarity), "stretches")
    # One look-up for each different stretch, however many documents repeat it.
    different = materialize(stretches.select("length", "hashes").distinct().withColumn("print", simhash(F.col("hashes"))), "stretches")
    shared = common_weight(F.col("hashes"), F.col("item_hashes"))
    found = (
        candidates(different, items)
        .join(items, ["length", "item_print"])
        .select("length", "hashes", "item_id", (shared / (2 * F.col("length") - shared)).alias("similarity"))
        .filter(F.col("similarity") >= similarity)
        .distinct()
    )
    best = F.max_by(F.struct("similarity", "first_word"), F.struct("similarity", -F.col("first_word"))).alias("best")
    return stretches.join(found, ["length", "hashes"]).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
