"""Mixing sources to target weights without repeating any source too often.

Each source gets a share of the wanted total in proportion to its weight.  A
source can give at most ``max_epochs`` times its own size; what it cannot give
is shared among the others by weight, until no target is above its cap.  That
fixed point is found in one pass: sources fill up in the order of cap per unit
of weight, so the water level follows from running sums over the sources.

A source whose target is ``k`` whole passes and a fraction takes every document
``k`` times and documents in a seeded order once more until the fraction is
reached; the document at the mark is taken in part, so the total is exact.  The
order cuts each source into slices by hash.  Slice totals find the slice with
the mark, and only that slice is ranked document by document, so a source that
holds most rows is never ordered in one task.

Null sources form a source of their own.  A null or blank text has size 0 and is
never taken.  Equal rows of one source may swap places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def cycling_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, ordered by code point with null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", cycle[place % len(weights)])


def fill_targets(sources: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    The targets add up to ``total_share`` of all sizes, as far as the caps allow.
    Sources without size or weight get 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    filled = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    useful = (F.col("weight") > 0) & (F.col("source_size") > 0)
    # Level of the water if this source and all later ones stay below their caps.
    level = (F.lit(float(total_share)) * F.col("all_size") - F.col("caps_before")) / F.col("weight_left")
    wet = (
        sources.filter(useful)
        .withColumn("all_size", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("caps_before", F.coalesce(F.sum(cap).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.when(level * F.col("weight") <= cap, level))
        .withColumn("level", F.first("level", ignorenulls=True).over(filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)))
    )
    dry = sources.filter(~F.coalesce(useful, F.lit(False))).withColumn("target", F.lit(0.0))
    columns = ["source", "source_size", "weight", "target"]
    return wet.select(columns).union(dry.select(columns))


def _order(seed: int) -> Column:
    """A document's place, from 0 to 2**31, in the seeded order of its source."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 31))


def take(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows of ``doc_id``, ``source``, ``size``.

    ``taken`` counts the words that the mix takes from a document, repeats included.
    """
    placed = sizes.withColumn("place", _order(seed)).withColumn("slice", F.col("place").bitwiseAND(SLICES - 1))
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    wanted = F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    goals = targets.withColumn("passes", passes).withColumn("wanted", wanted)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        placed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
        .withColumn("before", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    )
    goals = goals.withColumnRenamed("source", "goal_source")
    marks = slices.join(goals, F.col("source").eqNullSafe(F.col("goal_source"))).select(
        F.col("source").alias("slice_source"), F.col("slice").alias("slice_number"),
        "source_size", "target", "passes",
        # Words still wanted from this slice: all of it, none of it, or a part.
        F.greatest(F.least(F.col("wanted") - F.col("before"), "slice_size"), F.lit(0)).alias("from_slice"), "slice_size",
    )
    rows = placed.join(
        marks, F.col("source").eqNullSafe(F.col("slice_source")) & (F.col("slice") == F.col("slice_number"))
    )
    cut = (F.col("from_slice") > 0) & (F.col("from_slice") < F.col("slice_size"))
    inside = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    partly = rows.filter(cut).withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0))).withColumn(
        "extra", F.greatest(F.least(F.col("from_slice") - F.col("ahead"), "size"), F.lit(0))
    )
    wholly = rows.filter(~cut).withColumn("extra", F.when(F.col("from_slice") > 0, F.col("size")).otherwise(0))
    columns = ["doc_id", "source", "size", "source_size", "target"]
    taken = (F.col("passes") * F.col("size") + F.col("extra")).cast("long").alias("taken")
    return partly.select(*columns, taken).union(wholly.select(*columns, taken))


def mix(sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_epochs: float, seed: int = 1) -> DataFrame:
    """Targets and taken words for documents given as ``doc_id``, ``source`` and ``size``."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = fill_targets(cycling_weights(sources, weights), total_share, max_epochs)
    return take(sizes, targets, seed)
