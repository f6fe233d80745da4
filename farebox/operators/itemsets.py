"""Sets of items that many baskets have in common."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import materialize


def frequent_sets(baskets: DataFrame, least: int, largest: int) -> DataFrame:
    """Sets of two to ``largest`` items that ``least`` baskets or more hold, and how many do.

    ``baskets`` has one row for each ``basket`` and ``item``.  A set can only be frequent if
    all smaller ones in it are, so each size is made of the frequent sets of the size before
    that share all but their last item.  The rows of a basket are bounded by its items, not
    by what lies behind it.
    """
    found: list[DataFrame] = []
    level = baskets.select("basket", F.array("item").alias("items"))
    for size in range(1, largest + 1):
        counts = level.groupBy("items").agg(F.count("*").alias("baskets")).filter(F.col("baskets") >= least)
        counts = materialize(counts, f"sets-of-{size}")
        if size > 1:
            found.append(counts)
        if size == largest:
            break
        level = materialize(level.join(counts, "items", "left_semi"), f"baskets-of-{size}")
        head, last = F.slice("items", 1, size - 1), F.element_at("items", -1)
        left = level.select("basket", head.alias("head"), last.alias("last"))
        right = level.select("basket", head.alias("head"), last.alias("next"))
        level = left.join(right, ["basket", "head"]).filter("last < next").select("basket", F.concat("head", F.array("last", "next")).alias("items"))
    return reduce(DataFrame.unionByName, found)
