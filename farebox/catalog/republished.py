"""Months that the publisher issued again: what they change, and taking them in."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.catalog.backfill import land_published
from farebox.catalog.common import CLOCK, RUN_ID, SILVER_TRIPS_SQL, YEAR, by_month, table
from farebox.operators.changes import copy_changes
from farebox.plans import jobs
from farebox.plans.republish import apply_republished
from farebox.session import work_dir
from farebox.sinks.gold_store import GoldTarget
from farebox.sinks.ledger import Ledger
from farebox.sinks.silver_store import read_silver
from farebox.sources.bronze import read_bronze_feed

REPUBLISHED_RUN_ID = "manual-2024a1b2c3d5"


def fill_yellow_lake(spark: SparkSession, tables_dir: str, root: str) -> tuple[GoldTarget, Ledger]:
    """Land the yellow months of the year as first published, and build Silver and Gold from them."""
    land_published(spark, {"yellow": by_month(table(spark, tables_dir, "yellow_trips"))}, f"{root}/bronze")
    jobs.run_build_silver(spark, {"yellow": read_bronze_feed(spark, f"{root}/bronze", "yellow", YEAR)}, f"{root}/silver", YEAR)
    target, ledger = GoldTarget(path=f"{root}/fact_trips_hourly"), Ledger(spark, f"{root}/pipeline_run")
    jobs.run_build_gold(spark, read_silver(spark, f"{root}/silver"), table(spark, tables_dir, "dim_location"), target, ledger, RUN_ID, CLOCK)
    return target, ledger


def apply_republished_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips that the republished yellow months added, removed or changed in a lake of the first publication."""
    root = work_dir(spark, "republished-lake")
    target, ledger = fill_yellow_lake(spark, tables_dir, root)
    return apply_republished(
        spark, table(spark, tables_dir, "yellow_trips_revised"), "yellow", YEAR, root, table(spark, tables_dir, "dim_location"),
        target, ledger, REPUBLISHED_RUN_ID, CLOCK,
    )


def republished_file_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that a republished yellow month has more or fewer copies of than the first publication."""
    revised = table(spark, tables_dir, "yellow_trips_revised")
    # At most twelve for each year.
    months = revised.select("year", "month").distinct().collect()
    same_files = reduce(or_, [(F.col("year") == m["year"]) & (F.col("month") == m["month"]) for m in months], F.lit(False))
    return copy_changes(table(spark, tables_dir, "yellow_trips").filter(same_files), revised)


# Reference SQL (DuckDB over the input tables).
RAW_COPIES_SQL = """
WITH b AS (SELECT * FROM yellow_trips SEMI JOIN yellow_trips_revised USING (year, month)),
t AS (SELECT *, 1 AS b, 0 AS a FROM b UNION ALL BY NAME SELECT *, 0 AS b, 1 AS a FROM yellow_trips_revised)
SELECT * EXCLUDE (a, b), sum(b), sum(a) FROM t GROUP BY ALL HAVING sum(a) <> sum(b)
"""
_REPLACED_SQL = """(SELECT * FROM yellow_trips WHERE (year, month) NOT IN (SELECT (year, month) FROM yellow_trips_revised)
  UNION ALL BY NAME SELECT * FROM yellow_trips_revised)"""
REPLACED_SILVER_SQL = SILVER_TRIPS_SQL.replace("FROM yellow_trips", f"FROM {_REPLACED_SQL}")
TRIP_CHANGES_SQL = f"""
WITH o AS (SELECT *, true AS there FROM ({SILVER_TRIPS_SQL}) WHERE trip_type = 'yellow'),
n AS (SELECT *, true AS there FROM ({REPLACED_SILVER_SQL}) WHERE trip_type = 'yellow'),
j AS (
  SELECT coalesce(o.trip_type, n.trip_type), coalesce(o.vendor_id, n.vendor_id), coalesce(o.pickup_datetime, n.pickup_datetime),
         coalesce(o.dropoff_datetime, n.dropoff_datetime), coalesce(o.pu_location_id, n.pu_location_id),
         coalesce(o.do_location_id, n.do_location_id), coalesce(o.total_amount, n.total_amount),
         CASE WHEN o.there IS NULL THEN 'added' WHEN n.there IS NULL THEN 'removed'
              WHEN (o.passenger_count, o.trip_distance, o.fare_amount, o.tip_amount)
                   IS DISTINCT FROM (n.passenger_count, n.trip_distance, n.fare_amount, n.tip_amount) THEN 'changed' END AS change,
         o.fare_amount, n.fare_amount
  FROM o FULL JOIN n ON o.vendor_id IS NOT DISTINCT FROM n.vendor_id AND o.pickup_datetime = n.pickup_datetime
    AND o.dropoff_datetime = n.dropoff_datetime AND o.pu_location_id = n.pu_location_id
    AND o.do_location_id = n.do_location_id AND o.total_amount = n.total_amount)
SELECT * FROM j WHERE change IS NOT NULL
"""
