"""Supply and price reports per zone, route and month, from Silver trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import hour_of, month_start
from farebox.operators.stats import group_medians
from farebox.schemas import TRIP_KEY

ROUTE = ["pu_location_id", "do_location_id"]


def route_fare_drift(silver: DataFrame) -> DataFrame:
    """Per route and month: trips, the median fare per mile, and its ratio to the month before.

    The ratio is null when the route had no trip in the calendar month before.
    """
    priced = silver.select(
        *TRIP_KEY, month_start(F.col("pickup_datetime")).alias("month_start"),
        (F.col("fare_amount").cast("double") / F.col("trip_distance").cast("double")).alias("_ratio"),
    )
    medians = group_medians(priced, [*ROUTE, "month_start"], "_ratio", "median_fare_per_mile")
    earlier = Window.partitionBy(*ROUTE).orderBy("month_start")
    adjacent = F.lag("month_start").over(earlier) == F.add_months("month_start", -1)
    previous = F.when(adjacent, F.lag("median_fare_per_mile").over(earlier))
    return medians.withColumn("previous_median", previous).select(
        *ROUTE, "month_start", "trips", "median_fare_per_mile", "previous_median",
        (F.col("median_fare_per_mile") / F.col("previous_median")).alias("change_ratio"),
    )


def idle_hours(silver: DataFrame, busy_from: int = 12) -> DataFrame:
    """Per zone and month: busy days, and their hours without a pickup.

    A day is busy for a zone when at least ``busy_from`` of its hours have a
    pickup.  Trips collapse to at most 24 hours per zone and day first.
    """
    days = silver.groupBy("pu_location_id", "pickup_date").agg(F.collect_set(F.hour("pickup_datetime")).alias("_hours"))
    busy = F.size("_hours") >= busy_from
    empty = F.array_except(F.sequence(F.lit(0), F.lit(23)), F.col("_hours"))
    midnight = F.unix_seconds(F.col("pickup_date").cast("timestamp"))
    starts = F.transform(empty, lambda h: F.timestamp_seconds(midnight + h * 3600))
    idle = F.array_sort(F.flatten(F.collect_list(F.when(busy, starts))))
    return days.groupBy("pu_location_id", F.trunc("pickup_date", "month").alias("month_start")).agg(
        F.count_if(busy).alias("busy_days"), idle.alias("idle_at")
    ).select("pu_location_id", "month_start", "busy_days", F.size("idle_at").cast("bigint").alias("idle_hours"), "idle_at")


def year_over_year(before: DataFrame, now: DataFrame) -> DataFrame:
    """Per zone and month number: trips and fares of two years' Silver, zero when none, and the ratio of trips."""
    both = before.select("*", F.lit(False).alias("_now")).unionByName(now.select("*", F.lit(True).alias("_now")))
    is_now = F.col("_now")

    def fares(side):
        return F.coalesce(F.sum(F.when(side, F.col("fare_amount"))), F.lit(0)).cast("decimal(22,2)")

    months = both.groupBy("pu_location_id", F.month("pickup_date").alias("month")).agg(
        F.count_if(~is_now).alias("trips_before"), F.count_if(is_now).alias("trips_now"),
        fares(~is_now).alias("fares_before"), fares(is_now).alias("fares_now"),
    )
    return months.withColumn("trips_ratio", F.try_divide("trips_now", "trips_before"))


def vehicle_balance(silver: DataFrame) -> DataFrame:
    """Per zone and hour: trips that start and end there, and the vehicles gained since midnight."""
    ends = F.array(
        F.struct(F.col("pu_location_id").alias("zone"), F.col("pickup_datetime").alias("at"), F.lit(1).alias("out")),
        F.struct(F.col("do_location_id").alias("zone"), F.col("dropoff_datetime").alias("at"), F.lit(0).alias("out")),
    )
    hours = silver.select(F.explode(ends).alias("_e")).groupBy(
        F.col("_e.zone").alias("location_id"), hour_of(F.col("_e.at")).alias("hour_start")
    ).agg(F.count_if(F.col("_e.out") == 1).alias("departures"), F.count_if(F.col("_e.out") == 0).alias("arrivals"))
    since_midnight = Window.partitionBy("location_id", F.to_date("hour_start")).orderBy("hour_start")
    return hours.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(since_midnight))
