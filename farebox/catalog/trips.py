"""Silver-side jobs: conform, rules, derive, dedup, the Silver build and its storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.catalog.common import (
    CONFORMED_TRIPS_SQL,
    DURATION_SQL,
    RULES_SQL,
    YEAR,
    conformed,
    conformed_by_feed,
    raw_feeds,
    silver,
)
from farebox.operators.aggregate import hourly_rollup
from farebox.operators.conform import GREEN, YELLOW, conform, union_feeds
from farebox.operators.dedup import dedup_trips
from farebox.operators.derive import with_duration, with_pickup_date
from farebox.operators.quality import filter_rule, quarantine, rejects_by_rule
from farebox.plans import jobs
from farebox.plans.silver import clean_trips, file_year_rows, silver_projection
from farebox.schemas import TRIP_KEY
from farebox.session import work_dir
from farebox.sinks.silver_store import partition_counts, partition_sizes, read_silver
from farebox.sources.bronze import scan_raw_feed as scan_feed


def conform_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow rows of file year 2024 in the common trip shape."""
    return conform(file_year_rows(raw_feeds(spark, tables_dir)["yellow"], YEAR), YELLOW)


def conform_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green rows of file year 2024 in the common trip shape."""
    return conform(file_year_rows(raw_feeds(spark, tables_dir)["green"], YEAR), GREEN)


def union_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed yellow rows followed by conformed green rows, repeats kept."""
    return union_feeds(conform_yellow(spark, tables_dir), conform_green(spark, tables_dir))


def derive_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed trips with both times present, plus whole-second duration."""
    trips = conformed(spark, tables_dir).filter(
        F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
    )
    return with_duration(trips)


def derive_pickup_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed trips with a pickup time, plus the pickup's date."""
    return with_pickup_date(conformed(spark, tables_dir).filter(F.col("pickup_datetime").isNotNull()))


def _rule(name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return filter_rule(conformed(spark, tables_dir), name, YEAR)

    run.__name__ = f"filter_{name}"
    run.__doc__ = f"Conformed trips passing the {name!r} rule alone, repeats kept."
    return run


filter_times_present = _rule("times_present")
filter_time_order = _rule("time_order")
filter_year = _rule("year")
filter_passengers = _rule("passengers")
filter_distance = _rule("distance")
filter_fare = _rule("fare")
filter_total = _rule("total")
filter_locations = _rule("locations")


def filter_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed trips whose duration is 30 to 21,600 seconds, with the duration."""
    return filter_rule(with_duration(conformed(spark, tables_dir)), "duration", YEAR)


def quality_rule_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and rule, trips failing that rule alone, and trips checked."""
    return rejects_by_rule(conformed_by_feed(spark, tables_dir), YEAR)


def quarantine_rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected conformed trips with their first failed rule, written beside Silver and read back."""
    root = work_dir(spark, "silver-quarantine")
    return jobs.write_quarantine(quarantine(conformed(spark, tables_dir), YEAR), root, YEAR)


def dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean 2024 trips collapsed to one survivor per trip key."""
    return silver_projection(dedup_trips(clean_trips(raw_feeds(spark, tables_dir), YEAR), TRIP_KEY))


def silver_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows in exactly the 13 Silver columns."""
    return silver_projection(silver(spark, tables_dir))


def scan_raw_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yellow rows of file year 2024 with the used columns; fails when there are none."""
    return scan_feed(raw_feeds(spark, tables_dir)["yellow"], "yellow", YEAR)


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild Silver for 2024 on disk and return the written trips."""
    return build_silver_at(spark, tables_dir, work_dir(spark, "silver"))


def build_silver_at(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Rebuild Silver for 2024 under ``root`` and return all Silver read back from it.

    Other years under ``root`` are left as they are.  The same call repairs a
    root where an earlier attempt stopped part-way: a stopped attempt never
    committed, so nothing of it is visible and no cleanup is needed.
    """
    jobs.run_build_silver(spark, raw_feeds(spark, tables_dir), root, YEAR)
    return read_silver(spark, root)


def write_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Silver for 2024 and report trips per written (feed, day) partition."""
    root = work_dir(spark, "silver")
    jobs.run_build_silver(spark, raw_feeds(spark, tables_dir), root, YEAR)
    return partition_counts(spark, root, YEAR)


def silver_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Silver for 2024 and report rows, files and bytes per (feed, day) folder, empty days as zero."""
    root = work_dir(spark, "silver")
    jobs.run_build_silver(spark, raw_feeds(spark, tables_dir), root, YEAR)
    return partition_sizes(spark, root, YEAR)


def scan_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Silver for 2024, then read all of it back in Silver order."""
    return build_silver(spark, tables_dir)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read per feed, Silver rows written, Gold rows in and hourly groups out."""
    root = work_dir(spark, "silver")
    run = jobs.run_build_silver(spark, raw_feeds(spark, tables_dir), root, YEAR)
    gold_out = hourly_rollup(read_silver(spark, root)).count()
    rows = [
        ("yellow_read", run.rows_read["yellow"]),
        ("green_read", run.rows_read["green"]),
        ("silver_out", run.rows_written),
        ("gold_in", run.rows_written),
        ("gold_out", gold_out),
    ]
    return spark.createDataFrame(rows, "stage string, row_count bigint")


# Reference SQL (DuckDB over the input tables) for the Silver-side queries.
_TRIP_COLUMNS_SQL = (
    "trip_type, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, "
    "pu_location_id, do_location_id, fare_amount, tip_amount, total_amount"
)
CONFORMED_YELLOW_SQL = f"SELECT {_TRIP_COLUMNS_SQL} FROM ({CONFORMED_TRIPS_SQL}) c WHERE trip_type = 'yellow'"
CONFORMED_GREEN_SQL = f"SELECT {_TRIP_COLUMNS_SQL} FROM ({CONFORMED_TRIPS_SQL}) c WHERE trip_type = 'green'"
UNION_FEEDS_SQL = f"SELECT {_TRIP_COLUMNS_SQL} FROM ({CONFORMED_TRIPS_SQL}) c"
TRIPS_WITH_DURATION_SQL = (
    f"SELECT {_TRIP_COLUMNS_SQL}, {DURATION_SQL} AS trip_duration_s FROM ({CONFORMED_TRIPS_SQL}) c "
    "WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL"
)
TRIPS_WITH_PICKUP_DATE_SQL = (
    f"SELECT {_TRIP_COLUMNS_SQL}, CAST(pickup_datetime AS DATE) AS pickup_date FROM ({CONFORMED_TRIPS_SQL}) c "
    "WHERE pickup_datetime IS NOT NULL"
)
# Conformed trips passing one rule, per rule name.
TRIPS_PASSING_RULE_SQL = {
    name: f"SELECT {_TRIP_COLUMNS_SQL} FROM ({CONFORMED_TRIPS_SQL}) c WHERE coalesce(({rule}), false)"
    for name, rule in RULES_SQL.items() if name != "duration"
}
TRIPS_PASSING_RULE_SQL["duration"] = (
    f"SELECT {_TRIP_COLUMNS_SQL}, {DURATION_SQL} AS trip_duration_s FROM ({CONFORMED_TRIPS_SQL}) c "
    f"WHERE coalesce(({RULES_SQL['duration']}), false)"
)
REJECTS_PER_RULE_SQL = " UNION ALL ".join(
    f"SELECT f.trip_type, '{name}' AS rule, "
    f"CAST(count(c.trip_type) FILTER (WHERE NOT coalesce(({rule}), false)) AS BIGINT) AS failed_rows, "
    f"CAST(count(c.trip_type) AS BIGINT) AS checked_rows "
    f"FROM (VALUES ('yellow'), ('green')) f(trip_type) LEFT JOIN ({CONFORMED_TRIPS_SQL}) c ON c.trip_type = f.trip_type "
    f"GROUP BY f.trip_type"
    for name, rule in RULES_SQL.items()
)
RAW_YELLOW_2024_SQL = (
    "SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "PULocationID, DOLocationID, fare_amount, tip_amount, total_amount, year, month "
    "FROM yellow_trips WHERE year = 2024"
)
