"""Exact ranks inside groups without gathering a group into one task.

A ranking window (``row_number() over (partition by g order by v)``) sorts a
whole group in one task, and ``percentile``/``median`` keep every value of a
group in one buffer; both break when one group holds a large share of all rows.
Here the rows are globally sorted on ``(group, order)`` with a range-partitioned
shuffle, which splits a large group across many tasks.  Per-task counts of each
group (one row per task and group) turn into running offsets, and every row's
rank is its task's offset plus its position inside the task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import materialize


def with_group_rank(df: DataFrame, group: list[str], order: list[Column | str], rank: str = "_rank",
                    total: str = "_total") -> DataFrame:
    """Add ``rank`` (1-based position inside the group in ``order``) and ``total`` (group size).

    Rows that tie on the order get distinct consecutive ranks; a hash of the
    whole row spreads them over tasks.  The sorted rows
    are written once to the shared checkpoint folder, so the counting pass
    and the numbering pass see the same partitions, and a lost executor does
    not send the job back to the sort.
    """
    ordered = materialize(df.orderBy(*group, *order, F.xxhash64(*df.columns)).select(
        "*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m")
    ), "ranked")
    per_task = ordered.groupBy(*group, "_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        *group, "_p", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*group)).alias(total),
    )
    # One row per (group, task) pair.  The sort makes every task a contiguous
    # range of groups, so there are at most groups + tasks pairs.  Spark
    # broadcasts them when they are few enough.
    offsets = offsets.select(*[F.col(g).alias(f"_o_{g}") for g in group], F.col("_p").alias("_o_p"), "_first",
                             "_offset", total)
    # Null group values form a group of their own, as in groupBy.
    cond = reduce(lambda a, b: a & b, [ordered[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group],
                  ordered["_p"] == offsets["_o_p"])
    joined = ordered.join(offsets, cond, "inner")
    position = (F.col("_offset") + F.col("_m") - F.col("_first") + 1).cast("bigint")
    return joined.select(*[ordered[c] for c in df.columns], position.alias(rank),
                         F.col(total).cast("bigint").alias(total))
