"""Taking in monthly files that their publisher has issued again.

Only what the new files change is worked out again:

1. Published months are compared with the landed ones by count and checksum; equal ones are left alone.
2. Of the others, the pickup days whose clean trips differ are found the same way.
3. Silver of those days is built from all landed months, since a trip can come in any
   month's file, and replaces them in a new version of the year; the other days are copied.
4. The hourly facts of those days are rolled up again; the others are carried over.
5. The new files replace the landed ones.

Silver, Gold and every landed month stay readable until their new version is complete.  The
landed months go last, so a run that stops on the way finds the same differences when it is
started again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.changes import differing_groups, trip_changes
from farebox.plans.jobs import run_build_gold
from farebox.plans.silver import clean_trips, silver_of_days
from farebox.schemas import SILVER_PARTITIONS
from farebox.session import materialize, pin_utc
from farebox.sinks.gold_store import GoldTarget, read_fact
from farebox.sinks.ledger import Ledger
from farebox.sinks.silver_store import read_silver, write_silver_year
from farebox.sinks.versions import new_version
from farebox.sources import files
from farebox.sources.bronze import canonical_raw, landed_month, month_path, read_bronze_feed


def changed_months(spark: SparkSession, published: DataFrame, bronze: str, feed: str, year: int) -> list[int]:
    """Months of ``published`` that are not landed with exactly these rows."""
    months = [r["month"] for r in published.select("month").distinct().collect()]
    folders = {m: landed_month(spark, bronze, feed, year, m) for m in months}
    landed = [spark.read.parquet(folder).withColumn("month", F.lit(m)) for m, folder in folders.items() if folder]
    if not landed:
        return sorted(months)
    before = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), landed)
    return sorted(r["month"] for r in differing_groups(before, published.drop("year"), ["month"]).collect())


def other_trips(trips: DataFrame, feed: str, days: list[dt.date], day: Column) -> DataFrame:
    """Rows of other feeds or days."""
    return trips.filter((F.col("trip_type") != feed) | ~day.isin(days))


def apply_republished(spark: SparkSession, published: DataFrame, feed: str, year: int, root: str, dim: DataFrame,
                      target: GoldTarget, ledger: Ledger, run_id: str, clock: dt.datetime) -> DataFrame:
    """Bring the layers under ``root`` up to date with ``published`` months of ``feed``; returns the trips this changed.

    ``published`` has the feed's raw columns and the file ``year`` and ``month``.  Months of
    other years are left out.  Fails before any layer changes if the run id was used before.
    """
    pin_utc(spark)
    bronze, silver = f"{root}/bronze", f"{root}/silver"
    with files.only_run(spark, root):
        published = published.filter(F.col("year") == year)
        months = changed_months(spark, published, bronze, feed, year)
        published = published.filter(F.col("month").isin(months))
        landed = read_bronze_feed(spark, bronze, feed, year)
        new = canonical_raw(published, feed, ("year", "month"))
        touched = differing_groups(
            clean_trips({feed: landed.filter(F.col("month").isin(months))}, year), clean_trips({feed: new}, year), ["pickup_date"]
        )
        # At most one for each day of the year.
        days = sorted(r["pickup_date"] for r in touched.collect())
        replaced = landed.filter(~F.col("month").isin(months)).unionByName(new)
        after = materialize(silver_of_days({feed: replaced}, year, days), "republished-days")
        changes = materialize(trip_changes(silver_of_days({feed: landed}, year, days), after), "trip-changes")
        if days:
            kept = other_trips(read_silver(spark, silver, [year]), feed, days, F.col("pickup_date"))
            write_silver_year(kept.unionByName(after).hint("rebalance", *SILVER_PARTITIONS), silver, year)
            facts = other_trips(read_fact(spark, target), feed, days, F.to_date("pickup_hour"))
            run_build_gold(spark, after, dim, target, ledger, run_id, clock, task_id="apply_republished", carried=facts,
                           quarantine_path=f"{root}/fact_quarantine/{run_id}")
        for month in months:
            rows = published.filter(F.col("month") == month).drop("year", "month")
            rows.write.option("compression", "snappy").parquet(new_version(spark, month_path(bronze, feed, year, month)))
    return changes
