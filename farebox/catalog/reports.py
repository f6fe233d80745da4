"""Reports over Silver trips and audits of the raw feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.catalog.common import CLEAN_TRIPS_SQL, SILVER_TRIPS_SQL, YEAR, raw_feeds, silver
from farebox.catalog.zones import refreshed_zones
from farebox.operators import file_audit, timeseries, trip_reports
from farebox.operators.conform import FEEDS, conform, union_feeds
from farebox.operators.stats import fare_per_mile_outliers as outliers
from farebox.plans.silver import clean_trips


def late_rows_by_file_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: rows whose pickup is null, before, after or outside the file's month and year."""
    return file_audit.late_rows(raw_feeds(spark, tables_dir))


def duplicate_rate_by_file_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: rows, distinct rows, extra copies and their share."""
    return file_audit.duplicate_rate(raw_feeds(spark, tables_dir))


def cross_file_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean 2024 trip keys found in two or more monthly files."""
    raws = raw_feeds(spark, tables_dir)
    return file_audit.cross_file_repeats(clean_trips(raws, YEAR, carry=("year", "month")))


def daily_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, passengers and fares per pickup day and zone, with the zone's borough."""
    return trip_reports.daily_zone_trips(silver(spark, tables_dir), refreshed_zones(spark, tables_dir))


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between pickup and dropoff boroughs with mean distance and fare."""
    return trip_reports.borough_flow_matrix(silver(spark, tables_dir), refreshed_zones(spark, tables_dir))


def zone_demand_share_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pickup zone's share of its borough's trips per month, for planning supply by area."""
    return trip_reports.zone_share_of_borough(silver(spark, tables_dir), refreshed_zones(spark, tables_dir))


def top_pickup_zones_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each day."""
    return trip_reports.top_pickup_zones_per_day(silver(spark, tables_dir), 10)


def hour_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average trips per zone, weekday and hour of 2024, empty slots counting as zero."""
    return timeseries.hour_of_week_profile(silver(spark, tables_dir), YEAR)


def tip_rate_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips as a share of fares per feed and pickup zone."""
    return trip_reports.tip_rate_by_zone(silver(spark, tables_dir))


def vendor_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's monthly share of its feed's trips."""
    return trip_reports.vendor_share_monthly(silver(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most travelled pickup-to-dropoff zone pairs of 2024."""
    return trip_reports.top_routes(silver(spark, tables_dir), 20)


def avg_speed_by_zone_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance-weighted mean speed per pickup zone and hour of day."""
    return trip_reports.avg_speed_by_zone_hour(silver(spark, tables_dir))


def fare_per_mile_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trips whose fare per mile is above five times their pickup zone's median."""
    return outliers(silver(spark, tables_dir), 5.0)


def rolling_zone_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and hour with trips: trips, trailing-24-hour trips and trips a week earlier."""
    return timeseries.rolling_zone_features(silver(spark, tables_dir))


def dense_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per zone for every hour of 2024, zero when none."""
    return timeseries.dense_hourly_series(silver(spark, tables_dir), YEAR)


def conformed_with_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed trips of both feeds with their file year and month."""
    raws = raw_feeds(spark, tables_dir)
    return union_feeds(*[conform(raw, FEEDS[name], carry=("year", "month")) for name, raw in raws.items()])


# Reference SQL (DuckDB over the input tables) for the reports.
def _late_rows_sql(table: str, feed: str, pickup: str) -> str:
    start = "make_timestamp(year, month, 1, 0, 0, 0)"
    return (
        f"SELECT '{feed}' AS trip_type, year, month, count(*) AS rows, count_if({pickup} IS NULL) AS null_pickup, "
        f"count_if({pickup} < {start}) AS before_month, "
        f"count_if({pickup} >= {start} + INTERVAL 1 MONTH) AS after_month, "
        f"count_if(year({pickup}) <> year) AS other_year FROM {table} GROUP BY year, month"
    )


LATE_ROWS_SQL = (
    _late_rows_sql("yellow_trips", "yellow", "tpep_pickup_datetime") + " UNION ALL "
    + _late_rows_sql("green_trips", "green", "lpep_pickup_datetime")
)
COPY_RATE_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS trip_type, a.year, a.month, a.rows, d.distinct_rows, a.rows - d.distinct_rows AS extra_copies,
           (a.rows - d.distinct_rows) / a.rows AS copy_rate
    FROM (SELECT year, month, count(*) AS rows FROM {table} GROUP BY ALL) a
    JOIN (SELECT year, month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL) d
      USING (year, month)"""
    for feed, table in (("yellow", "yellow_trips"), ("green", "green_trips"))
)
_KEY_SQL = "trip_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, total_amount"
CROSS_FILE_REPEATS_SQL = f"""
SELECT {_KEY_SQL}, CAST(count(DISTINCT year * 100 + month) AS INTEGER) AS files,
       CAST(min(month) AS INTEGER) AS first_month, CAST(max(month) AS INTEGER) AS last_month
FROM ({CLEAN_TRIPS_SQL}) t GROUP BY ALL HAVING count(DISTINCT year * 100 + month) >= 2
"""
TOP_ZONES_PER_DAY_SQL = f"""
SELECT pickup_date, CAST(rank AS INTEGER) AS rank, pu_location_id, trips FROM (
  SELECT pickup_date, pu_location_id, trips,
         row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, pu_location_id) AS rank
  FROM (SELECT pickup_date, pu_location_id, count(*) AS trips FROM ({SILVER_TRIPS_SQL}) s GROUP BY ALL)
) WHERE rank <= 10
"""
HOUR_OF_WEEK_SQL = f"""
WITH slots AS (
  SELECT pu_location_id, isodow(pickup_datetime) AS day_of_week, hour(pickup_datetime) AS hour_of_day,
         count(*) AS trips
  FROM ({SILVER_TRIPS_SQL}) s GROUP BY ALL),
days AS (
  SELECT isodow(d) AS day_of_week, count(*) AS n
  FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS d) GROUP BY ALL),
grid AS (
  SELECT z.pu_location_id, d.day_of_week, h.hour_of_day, d.n
  FROM (SELECT DISTINCT pu_location_id FROM slots) z, days d,
       (SELECT unnest(range(24)) AS hour_of_day) h)
SELECT g.pu_location_id, CAST(g.day_of_week AS INTEGER) AS day_of_week, CAST(g.hour_of_day AS INTEGER) AS hour_of_day,
       coalesce(s.trips, 0) / g.n AS avg_trips
FROM grid g LEFT JOIN slots s USING (pu_location_id, day_of_week, hour_of_day)
"""
TIP_RATE_SQL = f"""
SELECT trip_type, pu_location_id, count(*) AS trips, count_if(tip_amount > 0) AS tipped_trips,
       CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(CASE WHEN tip_amount IS NOT NULL THEN fare_amount END) AS DOUBLE)
         AS tip_rate
FROM ({SILVER_TRIPS_SQL}) s GROUP BY ALL
"""
VENDOR_SHARE_SQL = f"""
SELECT month_start, trip_type, vendor_id, trips,
       trips / sum(trips) OVER (PARTITION BY month_start, trip_type) AS share
FROM (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start, trip_type, vendor_id,
             count(*) AS trips FROM ({SILVER_TRIPS_SQL}) s GROUP BY ALL)
"""
TOP_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pu_location_id, do_location_id) AS INTEGER) AS rank,
       pu_location_id, do_location_id, trips, avg_duration_s
FROM (SELECT pu_location_id, do_location_id, count(*) AS trips, avg(trip_duration_s) AS avg_duration_s
      FROM ({SILVER_TRIPS_SQL}) s GROUP BY ALL)
ORDER BY rank LIMIT 20
"""
SPEED_SQL = f"""
SELECT pu_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips,
       CAST(sum(trip_distance) AS DOUBLE) / (CAST(sum(trip_duration_s) AS DOUBLE) / 3600.0) AS mph
FROM ({SILVER_TRIPS_SQL}) s GROUP BY ALL
"""
FARE_PER_MILE_OUTLIERS_SQL = f"""
WITH r AS (SELECT *, CAST(fare_amount AS DOUBLE) / CAST(trip_distance AS DOUBLE) AS ratio FROM ({SILVER_TRIPS_SQL}) s),
m AS (SELECT pu_location_id, median(ratio) AS zone_median FROM r GROUP BY ALL)
SELECT {_KEY_SQL}, ratio, zone_median FROM r JOIN m USING (pu_location_id) WHERE ratio > 5 * zone_median
"""
_HOURLY_ZONE_TRIPS_SQL = (
    f"SELECT pu_location_id, date_trunc('hour', pickup_datetime) AS pickup_hour, count(*) AS trips "
    f"FROM ({SILVER_TRIPS_SQL}) s GROUP BY ALL"
)
ROLLING_FEATURES_SQL = f"""
WITH c AS ({_HOURLY_ZONE_TRIPS_SQL})
SELECT a.pu_location_id, a.pickup_hour, a.trips,
       CAST(sum(a.trips) OVER (PARTITION BY a.pu_location_id ORDER BY a.pickup_hour
            RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_24h,
       coalesce(b.trips, 0) AS trips_week_ago
FROM c a LEFT JOIN c b ON b.pu_location_id = a.pu_location_id AND b.pickup_hour = a.pickup_hour - INTERVAL 168 HOURS
"""
DENSE_SERIES_SQL = f"""
WITH c AS ({_HOURLY_ZONE_TRIPS_SQL})
SELECT z.pu_location_id, h.pickup_hour, coalesce(c.trips, 0) AS trips
FROM (SELECT DISTINCT pu_location_id FROM c) z
CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31 23:00:00', INTERVAL 1 HOUR))
        AS pickup_hour) h
LEFT JOIN c ON c.pu_location_id = z.pu_location_id AND c.pickup_hour = h.pickup_hour
"""
