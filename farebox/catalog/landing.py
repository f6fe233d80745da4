"""Landing jobs: plan missing months, land them into Bronze, report, and the monthly run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.catalog.common import CLOCK, raw_feeds, table
from farebox.catalog.planning import EARLIER_FEEDS
from farebox.operators.profile import profile_columns
from farebox.plans import jobs
from farebox.plans.landing import (
    bronze_listing,
    ingest_months as ingest,
    land_units,
    landing_summary as summary,
    missing_units,
    plan_units,
    unit_results_frame,
)
from farebox.plans.zones import publish_refresh
from farebox.session import materialize, work_dir
from farebox.sinks.versions import new_version
from farebox.sources import files
from farebox.sources.tables import table_path
from farebox.sources.zones import read_zone_table_text

# Month range and feeds of the catalogue's landing jobs.
START, END, FEEDS = "2024-01", "2024-12", ("yellow", "green")
# Units landed by the catalogue's land_bronze.
LAND_UNITS = [("yellow", 2024, 1), ("yellow", 2024, 12), ("green", 2024, 5), ("green", 2023, 12)]
# "Today" for range validation, so results do not depend on the calendar.
TODAY = dt.date(2025, 1, 8)
# Logical date of the catalogue's monthly run.
LOGICAL_DATE = dt.date(2025, 1, 5)


def _listing(spark: SparkSession, tables_dir: str, bronze_root: str | None = None) -> DataFrame:
    listing = table(spark, tables_dir, "bronze_files").select("path")
    if bronze_root:
        listing = listing.unionByName(bronze_listing(spark, bronze_root).select("path"))
    return listing


def missing_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(feed, year, month) units of 2024 with no landed object in the Bronze listing."""
    planned = plan_units(spark, START, END, FEEDS, TODAY)
    return missing_units(planned, _listing(spark, tables_dir))


def land_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land a fixed list of units into a fresh Bronze folder and report each one."""
    root = work_dir(spark, "bronze")
    return unit_results_frame(spark, land_units(raw_feeds(spark, tables_dir), LAND_UNITS, root))


def ingest_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every missing 2024 unit of both feeds and report each unit of the range."""
    root = work_dir(spark, "bronze")
    report = ingest(spark, raw_feeds(spark, tables_dir), _listing(spark, tables_dir), root, START, END, FEEDS, TODAY)
    return report.units


def landing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the 2024 landing run by outcome."""
    return summary(ingest_months(spark, tables_dir))


def previous_month(logical: dt.date) -> tuple[int, int]:
    """The calendar month before the logical date's month."""
    first = logical.replace(day=1)
    last = first - dt.timedelta(days=1)
    return last.year, last.month


def monthly_ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled monthly run for the catalogue's logical date; returns the landing rows."""
    return ingest_previous_month(spark, tables_dir, work_dir(spark, "monthly"), LOGICAL_DATE)


def ingest_previous_month(spark: SparkSession, tables_dir: str, root: str, logical: dt.date) -> DataFrame:
    """Land the month before ``logical`` under ``root``, refresh the zones, then rebuild Silver for its year.

    Silver starts only once both succeeded, and only one run at a time may use ``root``.
    """
    year, month = previous_month(logical)
    ym = f"{year:04d}-{month:02d}"
    raws = raw_feeds(spark, tables_dir)
    with files.only_run(spark, root):
        listing = _listing(spark, tables_dir, f"{root}/bronze")
        report = ingest(spark, raws, listing, f"{root}/bronze", ym, ym, FEEDS, TODAY)
        units = materialize(report.units, "landed-units")
        zone_text = read_zone_table_text(spark, table_path(tables_dir, "taxi_zones"))
        publish_refresh(zone_text, table(spark, tables_dir, "dim_location"), CLOCK, new_version(spark, f"{root}/dim_location"))
        report.raise_on_failure()
        jobs.run_build_silver(spark, raws, f"{root}/silver", year)
    return units


def resumed_units(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Run the 2024 landing over ``root`` and report every landed unit with its rows in Bronze.

    ``root`` may hold units of an earlier run that stopped part-way; those are
    skipped, never landed twice.  ``rows_in_bronze`` is null for units that
    were landed before (listed in ``bronze_files``).
    """
    raws = raw_feeds(spark, tables_dir)
    earlier = table(spark, tables_dir, "bronze_files").select("path")
    report = ingest(spark, raws, _listing(spark, tables_dir, root), root, START, END, FEEDS, TODAY)
    landed_before = missing_units(plan_units(spark, START, END, FEEDS, TODAY), earlier)
    ours = bronze_counts(spark, root)
    units = report.units.filter(F.col("status") != "failed").select("trip_type", "year", "month")
    out = units.join(ours, ["trip_type", "year", "month"], "left")
    out = out.join(landed_before.withColumn("_ours", F.lit(True)), ["trip_type", "year", "month"], "left")
    return out.select(
        "trip_type", "year", "month",
        F.when(F.col("_ours"), F.col("rows_in_bronze")).cast("bigint").alias("rows_in_bronze"),
    )


def bronze_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per committed unit under a Bronze root (one scan of all units)."""
    paths = [r.path for r in bronze_listing(spark, root).collect()]
    schema = "trip_type string, year int, month int, rows_in_bronze bigint"
    if not paths:
        return spark.createDataFrame([], schema)
    unit = r"/([a-z]+)/year=([0-9]{4})/month=([0-9]{2})/"
    path = F.col("_metadata.file_path")
    rows = spark.read.parquet(*paths).select(
        F.regexp_extract(path, unit, 1).alias("trip_type"),
        F.regexp_extract(path, unit, 2).cast("int").alias("year"),
        F.regexp_extract(path, unit, 3).cast("int").alias("month"),
    )
    return rows.groupBy("trip_type", "year", "month").agg(F.count(F.lit(1)).alias("rows_in_bronze"))


# Reference SQL (DuckDB over the input tables): 2024 units of both feeds with no
# object ending exactly in the zero-padded unit path.
UNLANDED_UNITS_SQL = """
WITH plan AS (
  SELECT f.trip_type, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
  FROM (VALUES ('yellow'), ('green')) f(trip_type),
       (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS m) ms)
SELECT * FROM plan p WHERE NOT EXISTS (
  SELECT 1 FROM bronze_files b WHERE ends_with(b.path,
    '/' || p.trip_type || '/year=' || lpad(CAST(p.year AS VARCHAR), 4, '0') || '/month='
    || lpad(CAST(p.month AS VARCHAR), 2, '0') || '/' || p.trip_type || '_tripdata_'
    || lpad(CAST(p.year AS VARCHAR), 4, '0') || '-' || lpad(CAST(p.month AS VARCHAR), 2, '0') || '.parquet'))
"""


def profile_feed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distinct values and range of every raw column of every monthly file of two years."""
    earlier = [(feed, table(spark, tables_dir, name)) for feed, name in EARLIER_FEEDS.items()]
    return profile_columns([*raw_feeds(spark, tables_dir).items(), *earlier])
