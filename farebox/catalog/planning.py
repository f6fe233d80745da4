"""Reports for planning supply and prices, over Silver trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.catalog.common import SILVER_TRIPS_SQL, YEAR, silver, table
from farebox.catalog.zones import refreshed_zones
from farebox.operators import overlap, planning
from farebox.operators.release import release_counts
from farebox.operators.travel_times import travel_times
from farebox.plans.silver import build_silver

# The feed tables of the year before.
EARLIER_FEEDS = {"yellow": "yellow_trips_2023", "green": "green_trips_2023"}


def route_fare_drift_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each route's median fare per mile, to audit pricing changes."""
    return planning.route_fare_drift(silver(spark, tables_dir))


def zone_idle_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours without pickups inside otherwise busy days, per zone and month, to spot feed gaps."""
    return planning.idle_hours(silver(spark, tables_dir))


def zone_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's monthly trips and fares beside those of the year before, to see where demand grows."""
    earlier = {feed: table(spark, tables_dir, name) for feed, name in EARLIER_FEEDS.items()}
    return planning.year_over_year(build_silver(earlier, YEAR - 1), silver(spark, tables_dir))


def vehicle_balance_by_zone_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles gained or lost per zone and hour, to decide where to move empty ones."""
    return planning.vehicle_balance(silver(spark, tables_dir))


def release_trip_counts(spark: SparkSession, tables_dir: str, smallest: int = 10) -> DataFrame:
    """Trip counts for publication, as fine as possible without a group of fewer than ``smallest`` trips."""
    return release_counts(silver(spark, tables_dir), refreshed_zones(spark, tables_dir), smallest)


def zone_travel_time_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected travel time between any two zones that a chain of trips joins."""
    return travel_times(silver(spark, tables_dir))


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips under way at one instant of each day: the least fleet that could have served it."""
    return overlap.trips_under_way(silver(spark, tables_dir))


# Reference SQL (DuckDB over the input tables) for the reports.
ROUTE_FARE_DRIFT_SQL = f"""
WITH m AS (
  SELECT pu_location_id, do_location_id, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start,
         count(*) AS trips, median(CAST(fare_amount AS DOUBLE) / CAST(trip_distance AS DOUBLE)) AS med
  FROM ({SILVER_TRIPS_SQL}) s GROUP BY ALL)
SELECT a.*, b.med AS previous_median, a.med / b.med AS change_ratio
FROM m a LEFT JOIN m b ON a.pu_location_id = b.pu_location_id AND a.do_location_id = b.do_location_id
  AND b.month_start = a.month_start - INTERVAL 1 MONTH
"""
ZONE_IDLE_HOURS_SQL = f"""
WITH h AS (SELECT DISTINCT pu_location_id, pickup_date, hour(pickup_datetime) AS h FROM ({SILVER_TRIPS_SQL}) s),
d AS (SELECT pu_location_id, pickup_date, count(*) >= 12 AS busy FROM h GROUP BY ALL),
idle AS (
  SELECT d.pu_location_id, CAST(date_trunc('month', d.pickup_date) AS DATE) AS month_start,
         d.pickup_date + to_hours(g.h) AS idle_from
  FROM d, (SELECT unnest(range(24)) AS h) g
  WHERE busy AND NOT EXISTS (
    SELECT 1 FROM h WHERE h.pu_location_id = d.pu_location_id AND h.pickup_date = d.pickup_date AND h.h = g.h)),
lists AS (SELECT pu_location_id, month_start, list(idle_from ORDER BY idle_from) AS idle_at FROM idle GROUP BY ALL),
months AS (SELECT pu_location_id, CAST(date_trunc('month', pickup_date) AS DATE) AS month_start,
                  count_if(busy) AS busy_days FROM d GROUP BY ALL)
SELECT pu_location_id, month_start, busy_days, coalesce(len(idle_at), 0) AS idle_hours, coalesce(idle_at, []) AS idle_at
FROM months LEFT JOIN lists USING (pu_location_id, month_start)
"""
# Silver of 2023: the same statement over the tables and the calendar year before.
_EARLIER_SILVER_SQL = (
    SILVER_TRIPS_SQL.replace("2024", "2023").replace("2025", "2024")
    .replace("yellow_trips", "yellow_trips_2023").replace("green_trips", "green_trips_2023")
)
ZONE_YEAR_OVER_YEAR_SQL = f"""
WITH t AS (
  SELECT pu_location_id, month(pickup_date) AS month, fare_amount, false AS now FROM ({_EARLIER_SILVER_SQL}) b
  UNION ALL
  SELECT pu_location_id, month(pickup_date), fare_amount, true FROM ({SILVER_TRIPS_SQL}) n)
SELECT pu_location_id, month, count_if(NOT now) AS trips_before, count_if(now) AS trips_now,
       coalesce(sum(fare_amount) FILTER (NOT now), 0) AS fares_before, coalesce(sum(fare_amount) FILTER (now), 0) AS fares_now,
       count_if(now) / nullif(count_if(NOT now), 0) AS trips_ratio
FROM t GROUP BY ALL
"""
VEHICLE_BALANCE_SQL = f"""
WITH s AS ({SILVER_TRIPS_SQL}),
h AS (
  SELECT location_id, hour_start, sum(dep) AS departures, sum(arr) AS arrivals FROM (
    SELECT pu_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, 1 AS dep, 0 AS arr FROM s
    UNION ALL SELECT do_location_id, date_trunc('hour', dropoff_datetime), 0, 1 FROM s) GROUP BY ALL)
SELECT a.location_id, a.hour_start, CAST(a.departures AS BIGINT), CAST(a.arrivals AS BIGINT),
       (SELECT CAST(sum(b.arrivals - b.departures) AS BIGINT) FROM h b WHERE b.location_id = a.location_id
          AND CAST(b.hour_start AS DATE) = CAST(a.hour_start AS DATE) AND b.hour_start <= a.hour_start) AS balance
FROM h a
"""
# A day's peak is reached at its midnight or when one of its trips starts.
PEAK_TRIPS_SQL = f"""
WITH s AS (SELECT trip_type, pickup_datetime AS a, dropoff_datetime AS b FROM ({SILVER_TRIPS_SQL}) t),
d AS (SELECT trip_type, a, b, CAST(unnest(generate_series(date_trunc('day', a),
             date_trunc('day', b - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
days AS (SELECT trip_type, day, count(*) AS trips FROM d GROUP BY ALL),
instants AS (SELECT DISTINCT trip_type, day, greatest(a, CAST(day AS TIMESTAMP)) AS instant FROM d),
levels AS (SELECT i.trip_type, i.day, i.instant, count(*) AS n
           FROM instants i JOIN d ON d.trip_type = i.trip_type AND d.day = i.day AND d.a <= i.instant AND i.instant < d.b GROUP BY ALL)
SELECT trip_type, day, trips, n, instant FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_type, day ORDER BY n DESC, instant) AS k FROM levels)
JOIN days USING (trip_type, day) WHERE k = 1
"""
