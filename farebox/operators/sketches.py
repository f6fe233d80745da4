"""Approximate aggregates and sampling over Silver trips.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch,
both mergeable partial aggregates, so the shuffle carries one small sketch per
group and task instead of the values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.ranking import with_group_rank
from farebox.schemas import TRIP_KEY


def approx_distinct_routes(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup, dropoff) pairs per pickup day (relative error about ``rsd``)."""
    route = F.struct("pu_location_id", "do_location_id")
    return silver.groupBy("pickup_date").agg(F.approx_count_distinct(route, rsd).cast("bigint").alias("routes"))


def approx_fare_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup zone: exact trip count and approximate 50th, 90th and 99th percentile fares.

    Each quantile is a fare of the zone whose rank is within ``n / accuracy`` of
    the requested rank.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    agg = silver.groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    dec = T.DecimalType(12, 2)
    return agg.select(
        "pu_location_id", "n",
        F.col("_q")[0].cast(dec).alias("fare_p50"),
        F.col("_q")[1].cast(dec).alias("fare_p90"),
        F.col("_q")[2].cast(dec).alias("fare_p99"),
    )


def heavy_routes(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all trips, with their trip counts.

    Route counts come from one partial aggregation (the number of routes is
    bounded by the zone ids squared); the total is the sum of those counts, a
    scalar subquery, and the route-count shuffle is reused for both.
    """
    routes = silver.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("trips"))
    # The total is a scalar subquery over the same route counts.
    total = routes.agg(F.sum("trips")).scalar()
    return routes.filter(F.col("trips") >= F.lit(share) * total).select(
        "pu_location_id", "do_location_id", F.col("trips").cast("bigint").alias("trips")
    )


def stratified_sample(silver: DataFrame, fraction: float = 0.01, seed: int = 7, by: str = "pu_location_id") -> DataFrame:
    """``round(n * fraction)`` rows of every stratum of ``n`` rows, each at most once, unchanged.

    Each trip draws a reproducible uniform number from a hash of its key, and
    each stratum keeps its ``round(n * fraction)`` smallest draws.  A cheap
    filter first keeps candidates drawing below ``3 * fraction`` (about three
    times the rows needed).  A stratum with at least its quota of candidates
    has its smallest draws among them; the few strata left short (small ones,
    by chance) keep all their rows as candidates, so the result is exact.
    Ranking uses the distributed group rank, so a stratum holding a large share
    of all trips is still split over many tasks; the per-stratum tables have
    one row per stratum (zone ids are a smallint) and are broadcast.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in TRIP_KEY])
    draw = F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)
    cut = F.lit(min(1.0, 3.0 * fraction))
    drawn = silver.withColumn("_u", draw)
    sizes = drawn.groupBy(by).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("_u") < cut, 1)).alias("_c")
    )
    quota = sizes.select(
        F.col(by).alias("_s"),
        F.round(F.col("_n") * F.lit(fraction)).cast("bigint").alias("_k"),
        (F.col("_c") < F.round(F.col("_n") * F.lit(fraction))).alias("_short"),
    )
    quota = F.broadcast(quota)
    with_quota = drawn.join(quota, drawn[by].eqNullSafe(quota["_s"]), "inner")
    candidates = with_quota.filter((F.col("_u") < cut) | F.col("_short")).drop("_s", "_short")
    ranked = with_group_rank(candidates, [by], ["_u", *TRIP_KEY])
    return ranked.filter(F.col("_rank") <= F.col("_k")).select(*silver.columns)


# Sketches of 2**15 registers: a standard error of about 0.6%.
ROUTE_REGISTERS = 15


def store_daily_routes(silver: DataFrame, path: str) -> DataFrame:
    """Write one summary of the routes of each pickup day under ``path``, and return the summaries."""
    route = F.shiftleft(F.col("pu_location_id").cast("int"), 16) + F.col("do_location_id")
    daily = silver.groupBy("pickup_date").agg(F.hll_sketch_agg(route, F.lit(ROUTE_REGISTERS)).alias("routes"))
    daily.write.parquet(path)
    return silver.sparkSession.read.parquet(path)


def distinct_in_periods(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated different routes in each period (first and last date), from daily summaries alone.

    A period meets its days by their dates, and summaries of the same period are merged on
    each task before they are shuffled.
    """
    spark = summaries.sparkSession
    asked = spark.createDataFrame(sorted(set(periods)), "first_date date, last_date date")
    days = asked.select("*", F.explode(F.sequence("first_date", "last_date")).alias("pickup_date"))
    merged = days.join(summaries, "pickup_date").groupBy("first_date", "last_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes")
    )
    return asked.join(merged, ["first_date", "last_date"], "left").select("first_date", "last_date", F.coalesce("routes", F.lit(0)).alias("routes"))
