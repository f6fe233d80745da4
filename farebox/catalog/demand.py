"""Reports on demand: totals for drilling down, routes, lasting shifts and common peaks."""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.catalog.common import SILVER_TRIPS_SQL, YEAR, silver
from farebox.catalog.zones import refreshed_zones
from farebox.functions import month_start
from farebox.operators.change_points import change_points
from farebox.operators.itemsets import frequent_sets
from farebox.operators.sketches import distinct_in_periods, store_daily_routes
from farebox.session import work_dir

# Dates on which zones must share their busiest hour, and the largest set of zones.
COMMON_DATES = 12
LARGEST_SET = 3


def demand_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, passengers and fares by borough, month and feed, with every subtotal.

    Trips are summed up for each zone before they meet the boroughs, so the subtotals are
    taken over a few thousand rows.
    """
    by_zone = silver(spark, tables_dir).groupBy("pu_location_id", month_start(F.col("pickup_datetime")).alias("month_start"), "trip_type").agg(
        F.count("*").alias("trips"), F.sum("passenger_count").alias("passengers"), F.sum("fare_amount").alias("fares")
    )
    zones = refreshed_zones(spark, tables_dir).select(F.col("location_id").alias("pu_location_id"), "borough")
    cube = by_zone.join(zones, "pu_location_id", "left").cube("borough", "month_start", "trip_type").agg(
        *[F.grouping(c).cast("boolean").alias(a)
          for c, a in (("borough", "all_boroughs"), ("month_start", "all_months"), ("trip_type", "all_feeds"))],
        F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"), F.sum("fares").cast("decimal(22,2)").alias("fares"),
    )
    # A cube over no trips still has the row of the grand total.
    return cube.filter("trips > 0")


def month_spans(year: int) -> list[tuple[dt.date, dt.date]]:
    """Every span of whole months of a year, by its first and last date."""
    firsts = [dt.date(year, m, 1) for m in range(1, 13)] + [dt.date(year + 1, 1, 1)]
    return [(firsts[a], firsts[b + 1] - dt.timedelta(1)) for a, b in combinations_with_replacement(range(12), 2)]


def distinct_routes_any_period(spark: SparkSession, tables_dir: str, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Different routes travelled in each period, from one stored summary for each day."""
    summaries = store_daily_routes(silver(spark, tables_dir), work_dir(spark, "daily-routes"))
    return distinct_in_periods(summaries, month_spans(YEAR) if periods is None else periods)


def zone_demand_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of the year in which a pickup zone's daily trips stayed around one level."""
    daily = silver(spark, tables_dir).groupBy("pu_location_id", "pickup_date").agg(F.count("*").alias("trips"))
    return change_points(daily, dt.date(YEAR, 1, 1), dt.date(YEAR, 12, 31))


def zones_that_peak_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of pickup zones that have their busiest hour in common on many dates."""
    hours = silver(spark, tables_dir).groupBy("pu_location_id", "pickup_date", F.hour("pickup_datetime").alias("hour")).agg(F.count("*").alias("trips"))
    busiest = F.max(F.struct("trips", (-F.col("hour")).alias("earlier")))
    peaks = hours.groupBy("pu_location_id", "pickup_date").agg(busiest.alias("top")).select(
        F.struct("pickup_date", F.col("top.earlier")).alias("basket"), F.col("pu_location_id").alias("item")
    )
    return frequent_sets(peaks, COMMON_DATES, LARGEST_SET).select(F.col("items").alias("zones"), F.col("baskets").alias("dates"))


# Reference SQL (DuckDB over the input tables; the cube also reads the refreshed zones).
DEMAND_CUBE_SQL = f"""
WITH t AS (
  SELECT z.borough, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start, s.trip_type, passenger_count, fare_amount
  FROM ({SILVER_TRIPS_SQL}) s LEFT JOIN refreshed_zones z ON z.location_id = s.pu_location_id)
SELECT borough, month_start, trip_type, grouping(borough) = 1, grouping(month_start) = 1, grouping(trip_type) = 1,
       count(*), sum(passenger_count), sum(fare_amount)
FROM t GROUP BY CUBE (borough, month_start, trip_type) HAVING count(*) > 0
"""
EXACT_ROUTES_SQL = f"""
WITH m AS (SELECT unnest(generate_series(DATE '{YEAR}-01-01', DATE '{YEAR}-12-01', INTERVAL 1 MONTH)) AS m)
SELECT CAST(a.m AS DATE), CAST(last_day(b.m) AS DATE), count(DISTINCT (pu_location_id, do_location_id))
FROM m a JOIN m b ON a.m <= b.m LEFT JOIN ({SILVER_TRIPS_SQL}) s ON pickup_date BETWEEN a.m AND last_day(b.m) GROUP BY ALL
"""
COMMON_PEAKS_SQL = f"""
WITH h AS (SELECT pu_location_id AS z, pickup_date AS d, hour(pickup_datetime) AS h, count(*) AS n FROM ({SILVER_TRIPS_SQL}) s GROUP BY ALL),
p AS (SELECT z, d, h FROM (SELECT *, row_number() OVER (PARTITION BY z, d ORDER BY n DESC, h) AS k FROM h) WHERE k = 1)
SELECT [a.z, b.z], count(*) FROM p a JOIN p b ON a.d = b.d AND a.h = b.h AND a.z < b.z GROUP BY ALL HAVING count(*) >= {COMMON_DATES}
UNION ALL
SELECT [a.z, b.z, c.z], count(*) FROM p a JOIN p b ON a.d = b.d AND a.h = b.h AND a.z < b.z
  JOIN p c ON a.d = c.d AND a.h = c.h AND b.z < c.z GROUP BY ALL HAVING count(*) >= {COMMON_DATES}
"""
