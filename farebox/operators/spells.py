"""Busy spells: longest runs of events of a group that follow each other within a given gap.

A window over all events of a group would sort a busy group in one task.  Instead each
stretch of ``CHUNK_GAPS`` gaps is cut into spells of its own, and only these are put
together over the whole group.  A stretch has at most one more spell than it has gaps, so
few rows are left however many events there are.  Events at the same instant are counted
together before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_GAPS = 50


def joined(spells: DataFrame, group: list[str], gap: dt.timedelta) -> DataFrame:
    """Put spells (``start``, ``end``, ``events``) of a group together where at most ``gap`` lies between them.

    They may overlap, such as those of events that arrived at different times.
    """
    before = Window.partitionBy(*group).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("start") > F.max("end").over(before) + F.lit(gap)
    begins = spells.withColumn("_begins", F.coalesce(apart, F.lit(True)).cast("int"))
    upto = Window.partitionBy(*group).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    return begins.withColumn("_spell", F.sum("_begins").over(upto)).groupBy(*group, "_spell").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events")
    ).drop("_spell")


def spells(events: DataFrame, group: list[str], at: Column, gap: dt.timedelta) -> DataFrame:
    """Per group and spell: its first and last event (``start``, ``end``) and how many ``events`` it has."""
    chunk = F.floor(F.unix_micros(at) / int(gap / dt.timedelta(microseconds=1) * CHUNK_GAPS))
    instants = events.groupBy(*group, chunk.alias("_chunk"), at.alias("start")).agg(F.count("*").alias("events"))
    parts = joined(instants.withColumn("end", F.col("start")), [*group, "_chunk"], gap)
    return joined(parts.drop("_chunk"), group, gap)
