"""Hourly demand series per pickup zone.

The dense series has one row per (zone, hour) of the calendar year: its size is
bounded by zones x 8,784 hours, not by the number of trips, so per-zone windows
over it (lags, rolling sums) stay small however much trip data there is.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import hour_of, timestamp_lit
from farebox.session import materialize


def hourly_zone_trips(silver: DataFrame) -> DataFrame:
    """Trips per (pickup zone, pickup hour), all vendors and feeds together."""
    return silver.groupBy("pu_location_id", hour_of(F.col("pickup_datetime")).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def year_hours(year: int) -> F.Column:
    """Every hour of a calendar year, as an array of timestamps."""
    return F.sequence(
        timestamp_lit(dt.datetime(year, 1, 1)), timestamp_lit(dt.datetime(year, 12, 31, 23)), F.expr("INTERVAL 1 HOUR")
    )


def dense_hourly_series(silver: DataFrame, year: int) -> DataFrame:
    """Trips per zone for every hour of ``year`` (zero when none), for zones with any trip.

    Each zone row fans out to its hours with ``explode(sequence(...))`` and the
    grid is joined to the sparse counts on (zone, hour).  The grid is bounded
    by zones x 8,784 hours whatever the trip volume.
    """
    # Written once: the zones and the counts both come from it.
    counts = materialize(hourly_zone_trips(silver), "zone-hours")
    zones = counts.select("pu_location_id").distinct()
    grid = zones.select("pu_location_id", F.explode(year_hours(year)).alias("pickup_hour"))
    dense = grid.join(counts, ["pu_location_id", "pickup_hour"], "left")
    return dense.select("pu_location_id", "pickup_hour", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"))


def rolling_zone_features(silver: DataFrame) -> DataFrame:
    """Per (zone, hour with trips): trips, trips of the trailing 24 hours, and trips 168 hours earlier.

    Range windows on the hour's epoch seconds treat missing hours as zero.
    """
    counts = hourly_zone_trips(silver).withColumn("_t", F.unix_seconds(F.col("pickup_hour")))
    by_zone = Window.partitionBy("pu_location_id").orderBy("_t")
    day = by_zone.rangeBetween(-23 * 3600, 0)
    week_ago = by_zone.rangeBetween(-168 * 3600, -168 * 3600)
    return counts.select(
        "pu_location_id",
        "pickup_hour",
        F.col("trips").cast("bigint").alias("trips"),
        F.sum("trips").over(day).cast("bigint").alias("trips_24h"),
        F.coalesce(F.sum("trips").over(week_ago), F.lit(0)).cast("bigint").alias("trips_week_ago"),
    )


def weekday_counts(year: int) -> dict[int, int]:
    """How many times each ISO weekday (1 = Monday) occurs in ``year``."""
    counts = {d: 0 for d in range(1, 8)}
    for month in range(1, 13):
        for day in range(1, calendar.monthrange(year, month)[1] + 1):
            counts[dt.date(year, month, day).isoweekday()] += 1
    return counts


def hour_of_week_profile(silver: DataFrame, year: int) -> DataFrame:
    """Average trips per zone for each weekday and hour of ``year``, empty slots counting as zero."""
    dow = (F.weekday(F.col("pickup_datetime")) + 1).alias("day_of_week")
    slots = materialize(silver.groupBy("pu_location_id", dow, F.hour("pickup_datetime").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("_trips")
    ), "hours-of-week")
    zones = slots.select("pu_location_id").distinct()
    grid = zones.select(
        "pu_location_id",
        F.explode(F.sequence(F.lit(1), F.lit(7))).alias("day_of_week"),
    ).select("pu_location_id", "day_of_week", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    occurrences = weekday_counts(year)
    per_slot = F.element_at(
        F.create_map(*[x for d, n in occurrences.items() for x in (F.lit(d), F.lit(n))]), F.col("day_of_week")
    )
    out = grid.join(slots, ["pu_location_id", "day_of_week", "hour_of_day"], "left")
    return out.select(
        "pu_location_id",
        F.col("day_of_week").cast("int").alias("day_of_week"),
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        (F.coalesce(F.col("_trips"), F.lit(0)).cast("double") / per_slot).alias("avg_trips"),
    )
