"""Reports over Silver trips: per zone, day, route, vendor and borough.

Each report aggregates first (partial aggregation before the shuffle) and joins
zone attributes afterwards; the zone dimension is keyed by a smallint, so it is
at most 65,536 rows and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import month_start


def _boroughs(dim: DataFrame) -> DataFrame:
    return F.broadcast(dim.select(F.col("location_id").alias("_zone"), F.col("borough").alias("_borough")))


def daily_zone_trips(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips, passengers and fares per pickup day and zone, with the zone's borough."""
    daily = silver.groupBy("pickup_date", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
        F.sum("fare_amount").alias("fare_total"),
    )
    b = _boroughs(dim)
    out = daily.join(b, daily["pu_location_id"] == b["_zone"], "left")
    return out.select("pickup_date", "pu_location_id", F.col("_borough").alias("borough"), "trips", "passengers",
                      "fare_total")


def borough_flow_matrix(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips between pickup and dropoff boroughs with mean distance and fare (doubles).

    Trips are first reduced to zone pairs (bounded by the zone ids), then the
    pairs are mapped to boroughs; null boroughs form their own group.
    """
    pairs = silver.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("trip_distance").alias("_dist"), F.sum("fare_amount").alias("_fare")
    )
    pu, do = _boroughs(dim), _boroughs(dim)
    pu = pu.select(F.col("_zone").alias("_pz"), F.col("_borough").alias("pu_borough"))
    do = do.select(F.col("_zone").alias("_dz"), F.col("_borough").alias("do_borough"))
    named = pairs.join(pu, pairs["pu_location_id"] == pu["_pz"], "left").join(
        do, pairs["do_location_id"] == do["_dz"], "left"
    )
    flows = named.groupBy("pu_borough", "do_borough").agg(
        F.sum("_n").alias("trips"), F.sum("_dist").alias("_dist"), F.sum("_fare").alias("_fare")
    )
    return flows.select(
        "pu_borough", "do_borough", F.col("trips").cast("bigint").alias("trips"),
        (F.col("_dist").cast("double") / F.col("trips")).alias("avg_distance"),
        (F.col("_fare").cast("double") / F.col("trips")).alias("avg_fare"),
    )


def top_pickup_zones_per_day(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones of each day (ties: smaller zone id first).

    The ranking window sees one row per (day, zone), a size bounded by the
    zone ids per day, never the trips themselves.
    """
    daily = silver.groupBy("pickup_date", "pu_location_id").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("pickup_date").orderBy(F.desc("trips"), F.asc("pu_location_id"))
    ranked = daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("pickup_date", F.col("rank").cast("int").alias("rank"), "pu_location_id", "trips")


def tip_rate_by_zone(silver: DataFrame) -> DataFrame:
    """Per feed and pickup zone: trips, tipped trips, and tips as a share of fares."""
    has_tip = F.col("tip_amount").isNotNull()
    agg = silver.groupBy("trip_type", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.sum("tip_amount").alias("_tips"),
        F.sum(F.when(has_tip, F.col("fare_amount"))).alias("_fares"),
    )
    return agg.select(
        "trip_type", "pu_location_id", "trips", "tipped_trips",
        (F.col("_tips").cast("double") / F.col("_fares").cast("double")).alias("tip_rate"),
    )


def vendor_share_monthly(silver: DataFrame) -> DataFrame:
    """Each vendor's share of its feed's trips per pickup month (a null vendor is its own row)."""
    monthly = silver.groupBy(month_start(F.col("pickup_datetime")).alias("month_start"), "trip_type", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    total = F.sum("trips").over(Window.partitionBy("month_start", "trip_type"))
    return monthly.withColumn("share", F.col("trips") / total)


def zone_share_of_borough(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Each pickup zone's trips per pickup month and its share of its borough's trips that month.

    Trips are counted per (month, zone) before the zone dimension is joined, so
    the borough totals are a window over at most one row per zone and month.
    Zones missing from the dimension share a null borough.
    """
    monthly = silver.groupBy(month_start(F.col("pickup_datetime")).alias("month_start"), "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    b = _boroughs(dim)
    named = monthly.join(b, monthly["pu_location_id"] == b["_zone"], "left")
    borough_trips = F.sum("trips").over(Window.partitionBy("month_start", "_borough"))
    return named.select(
        "month_start", F.col("_borough").alias("borough"), "pu_location_id",
        F.col("trips").cast("bigint").alias("trips"), borough_trips.cast("bigint").alias("borough_trips"),
        (F.col("trips") / borough_trips).alias("share"),
    )


def top_routes(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most travelled (pickup, dropoff) pairs, ties by smaller pickup then dropoff.

    A top-k over the per-pair aggregate: each task keeps its best ``k`` before
    the final merge.
    """
    pairs = silver.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_duration_s").cast("double").alias("avg_duration_s")
    )
    top = pairs.orderBy(F.desc("trips"), F.asc("pu_location_id"), F.asc("do_location_id")).limit(k)
    w = Window.orderBy(F.desc("trips"), F.asc("pu_location_id"), F.asc("do_location_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "pu_location_id", "do_location_id",
                      "trips", "avg_duration_s")


def avg_speed_by_zone_hour(silver: DataFrame) -> DataFrame:
    """Distance-weighted mean speed (mph) per pickup zone and hour of day."""
    agg = silver.groupBy("pu_location_id", F.hour("pickup_datetime").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("_miles"),
        F.sum("trip_duration_s").alias("_secs"),
    )
    mph = F.col("_miles").cast("double") / (F.col("_secs").cast("double") / F.lit(3600.0))
    return agg.select("pu_location_id", F.col("hour_of_day").cast("int").alias("hour_of_day"), "trips",
                      mph.alias("mph"))
