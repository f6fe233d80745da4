"""Joining events with the latest one before them, or the next one after."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest(events: DataFrame, group: list[str], forward: bool = False) -> DataFrame:
    """Add ``nearest`` to ``events`` (the group, ``at`` and ``candidate``).

    It is the greatest ``candidate`` of the group's events up to the same instant or, with
    ``forward``, the smallest one from that instant on; null if there is none.  Events
    without a candidate only ask.

    A busy group is spread over tasks by the hour.  Each hour hands its best candidate on
    to the others, so that only one row for each hour passes through the group's window.
    """
    best, order = (F.min, F.col("at").desc()) if forward else (F.max, F.col("at").asc())
    events = events.withColumn("_hour", F.date_trunc("hour", "at"))
    inside = best("candidate").over(Window.partitionBy(*group, "_hour").orderBy(order))

    hours = events.groupBy(*group, "_hour").agg(best("candidate").alias("_best"))
    in_order = Window.partitionBy(*group).orderBy(F.desc("_hour") if forward else F.asc("_hour"))
    hours = hours.select(
        *[F.col(g).alias(f"_h_{g}") for g in group], F.col("_hour").alias("_h_hour"),
        best("_best").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_handed_on"),
    )
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_h_{g}")) for g in group], F.col("_hour") == F.col("_h_hour"))
    joined = events.withColumn("_inside", inside).join(hours, same)
    return joined.select(*[c for c in events.columns if c != "_hour"], F.coalesce("_inside", "_handed_on").alias("nearest"))
