"""Accounts of monthly files: whether a file is fit to load, and what became of each of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import count_where, hour_of
from farebox.operators.dedup import survivor_number
from farebox.operators.quality import RULE_NAMES, keep
from farebox.schemas import FACT_GRAIN, TRIP_KEY

FILE = ["trip_type", "year", "month"]
# Files before a file that tell how many rows to expect.
EARLIER_FILES = 6


def file_checks(trips: DataFrame, least_usable: float = 0.8) -> DataFrame:
    """One row per monthly file with the checks it fails: ``rows`` for an unusual number, ``usable`` for too few clean ones.

    ``trips`` holds conformed trips with the ``year`` and ``month`` of their file.  A file is
    unusual below half or above twice the median of the feed's files before it.
    """
    in_year = F.year("pickup_datetime") == F.col("year")
    clean = keep([name for name in RULE_NAMES if name != "year"], 0) & in_year
    files = trips.groupBy(*FILE).agg(F.count("*").alias("row_count"), count_where(clean).alias("usable"))
    # One row per file, so a feed's files fit one task.
    before = Window.partitionBy("trip_type").orderBy("year", "month").rowsBetween(-EARLIER_FILES, -1)
    share, typical = F.col("usable") / F.col("row_count"), F.col("typical_rows")
    unusual = (F.col("row_count") * 2 < typical) | (F.col("row_count") > typical * 2)
    failed = F.array(F.when(unusual, F.lit("rows")), F.when(share < least_usable, F.lit("usable")))
    counts = files.withColumn("earlier", F.array_sort(F.collect_list("row_count").over(before)))
    size = F.size("earlier")
    middle = (F.get("earlier", F.floor((size - 1) / 2).cast("int")) + F.get("earlier", F.floor(size / 2).cast("int"))) / 2
    return counts.withColumn("typical_rows", middle).select(
        *FILE, "row_count", share.alias("usable_share"), "typical_rows", F.array_compact(failed).alias("failed_checks")
    )


def row_outcomes(conformed: DataFrame, clean: DataFrame, facts: DataFrame, year: int) -> DataFrame:
    """Per monthly file of a year: rows rejected, dropped as repeats, and kept as trips in or outside of Gold.

    ``conformed`` holds all trips and ``clean`` those that pass the rules, both with the
    ``month`` of their file; ``facts`` is the hourly fact table.  A trip that survives from
    several files counts for the first of them.
    """
    read = conformed.groupBy("trip_type", "month").agg(F.count("*").alias("rows_read"), count_where(~keep(RULE_NAMES, year)).alias("rejected"))
    # The month goes last into the number that the survivor is chosen by, so it decides only between equal rows.
    survivors = clean.groupBy(*TRIP_KEY).agg(F.min(survivor_number() * 100 + F.col("month")).alias("number"))
    trips = survivors.withColumn("pickup_hour", hour_of(F.col("pickup_datetime"))).groupBy(
        *FACT_GRAIN, (F.col("number") % 100).cast("int").alias("month")
    ).agg(F.count("*").alias("trips"))
    # Facts have no nulls in their grain, so trips without a vendor stay outside of Gold.
    stored = facts.select(*FACT_GRAIN, F.lit(True).alias("stored"))
    kept = trips.join(stored, FACT_GRAIN, "left").groupBy("trip_type", "month").agg(
        F.sum("trips").alias("silver_trips"), F.sum(F.when(F.col("stored"), F.col("trips"))).alias("gold_trips")
    )
    counts = read.join(kept, ["trip_type", "month"], "left").fillna(0, ["silver_trips", "gold_trips"])
    return counts.select(
        "trip_type", F.lit(year).alias("year"), "month", "rows_read", "rejected",
        (F.col("rows_read") - F.col("rejected") - F.col("silver_trips")).alias("repeats"),
        "silver_trips", "gold_trips", (F.col("silver_trips") - F.col("gold_trips")).alias("held_back"),
    )
