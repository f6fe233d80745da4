"""Shared inputs and default parameters of the catalogue jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.aggregate import hourly_rollup, stamp_run_id
from farebox.plans.silver import build_silver, conformed_feeds, conformed_trips
from farebox.session import bound_tasks, pin_utc, work_dir
from farebox.sources.tables import FEED_TABLES, read_feed_table, read_table

# Job year of the Silver build.
YEAR = 2024
# Run id used by the catalogue's Gold jobs ("manual-" and 12 hex digits).
RUN_ID = "manual-2024a1b2c3d4"
# Clock of the catalogue's jobs (UTC): the run's insertion time.
CLOCK = dt.datetime(2025, 1, 1, 6, 0, 0)
# Rows in a file of a feed sorted by month: a few MB, which is one task's share of a month.
ROWS_PER_FILE = 200_000


def raw_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The raw yellow and green feeds, in that order."""
    bound_tasks(pin_utc(spark))
    return {feed: read_feed_table(spark, tables_dir, feed) for feed in FEED_TABLES}


def by_month(raw: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """A raw feed written into one folder a month, so that landing a month reads no other.

    Feeds are often stored month after month, so one task may hold a whole month.  It writes
    several files then, since one file would be read again by one task.
    """
    path = work_dir(raw.sparkSession, "feed-months")
    raw.write.partitionBy("year", "month").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return raw.sparkSession.read.schema(raw.schema).parquet(path)


def conformed(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    return conformed_trips(raw_feeds(spark, tables_dir), year)


def conformed_by_feed(spark: SparkSession, tables_dir: str, year: int = YEAR) -> dict[str, DataFrame]:
    return conformed_feeds(raw_feeds(spark, tables_dir), year)


def silver(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Silver for ``year`` as a plan (not written)."""
    return build_silver(raw_feeds(spark, tables_dir), year)


def stamped_fact(spark: SparkSession, tables_dir: str, run_id: str = RUN_ID) -> DataFrame:
    return stamp_run_id(hourly_rollup(silver(spark, tables_dir)), run_id)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    bound_tasks(pin_utc(spark))
    return read_table(spark, tables_dir, name)


# Reference SQL (DuckDB, over the input tables registered as views under their
# names) for the conformed 2024 trips: money parsed from the number's shortest
# text and rounded half up to cents, like Spark's double-to-decimal cast;
# a double passenger count truncated toward zero before the int cast.
CONFORMED_TRIPS_SQL = """
SELECT 'yellow' AS trip_type,
       TRY_CAST(VendorID AS SMALLINT) AS vendor_id,
       CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
       TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
       TRY_CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(14,2)) AS trip_distance,
       TRY_CAST(PULocationID AS SMALLINT) AS pu_location_id,
       TRY_CAST(DOLocationID AS SMALLINT) AS do_location_id,
       TRY_CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(12,2)) AS fare_amount,
       TRY_CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(12,2)) AS tip_amount,
       TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(12,2)) AS total_amount,
       year, month
FROM yellow_trips WHERE year = 2024
UNION ALL
SELECT 'green' AS trip_type,
       TRY_CAST(VendorID AS SMALLINT),
       CAST(lpep_pickup_datetime AS TIMESTAMP),
       CAST(lpep_dropoff_datetime AS TIMESTAMP),
       TRY_CAST(trunc(passenger_count) AS INTEGER),
       TRY_CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(14,2)),
       TRY_CAST(PULocationID AS SMALLINT),
       TRY_CAST(DOLocationID AS SMALLINT),
       TRY_CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(12,2)),
       TRY_CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(12,2)),
       TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(12,2)),
       year, month
FROM green_trips WHERE year = 2024
"""

# Whole-second duration: each end floored to the second, then subtracted.
DURATION_SQL = (
    "TRY_CAST(epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime)) AS INTEGER)"
)

# The nine Silver rules, each as a keep-predicate (null fails), in rule order.
RULES_SQL = {
    "times_present": "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL",
    "time_order": "pickup_datetime < dropoff_datetime",
    "year": "pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2025-01-01'",
    "passengers": "passenger_count BETWEEN 1 AND 8",
    "distance": "trip_distance > 0 AND trip_distance < 200",
    "fare": "fare_amount > 0 AND fare_amount < 1000",
    "total": "total_amount > 0 AND total_amount < 1000",
    "locations": "pu_location_id BETWEEN 1 AND 265 AND do_location_id BETWEEN 1 AND 265",
    "duration": f"{DURATION_SQL} BETWEEN 30 AND 21600",
}

# Clean 2024 trips: every rule passes; repeats kept; with duration, pickup date and file month.
CLEAN_TRIPS_SQL = f"""
SELECT *, {DURATION_SQL} AS trip_duration_s, CAST(pickup_datetime AS DATE) AS pickup_date
FROM ({CONFORMED_TRIPS_SQL}) c
WHERE {" AND ".join(f"coalesce(({p}), false)" for p in RULES_SQL.values())}
"""

SILVER_COLUMNS_SQL = (
    "trip_type, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, "
    "pu_location_id, do_location_id, fare_amount, tip_amount, total_amount, trip_duration_s, pickup_date"
)

# Silver for 2024: one survivor per trip key, the smallest
# (passengers, distance, fare, tip) with nulls last.
SILVER_TRIPS_SQL = f"""
SELECT {SILVER_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY trip_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, total_amount
    ORDER BY passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, fare_amount ASC NULLS LAST,
             tip_amount ASC NULLS LAST) AS _survivor
  FROM ({CLEAN_TRIPS_SQL}) t
) WHERE _survivor = 1
"""
