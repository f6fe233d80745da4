"""Reports on how vehicles are used: shared routes, busy spells and waiting times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.catalog.common import SILVER_TRIPS_SQL, silver
from farebox.operators.asof import nearest
from farebox.operators.spells import spells
from farebox.schemas import TRIP_KEY
from farebox.session import materialize

POOLING_WAIT = dt.timedelta(minutes=5)
SPELL_GAP = dt.timedelta(minutes=10)


def poolable_trips(spark: SparkSession, tables_dir: str, wait: dt.timedelta = POOLING_WAIT) -> DataFrame:
    """Per day and pickup zone, the most pairs of trips on one route that start at most ``wait`` apart.

    In a run of trips that follow each other within ``wait``, neighbours can be paired from
    the first on; only the last of an odd number is left over.
    """
    route = ["pickup_date", "pu_location_id", "do_location_id"]
    runs = spells(silver(spark, tables_dir), route, F.col("pickup_datetime"), wait)
    zones = runs.groupBy("pickup_date", "pu_location_id").agg(
        F.sum("events").alias("trips"), F.sum(F.floor(F.col("events") / 2)).cast("long").alias("pairs")
    )
    return zones.withColumn("share", 2 * F.col("pairs") / F.col("trips"))


def named_spells(found: DataFrame) -> DataFrame:
    return found.select("pu_location_id", F.col("start").alias("spell_start"), F.col("end").alias("spell_end"), F.col("events").alias("trips"))


def zone_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells in which a pickup zone had a trip at least every ten minutes, from the stored tables."""
    return named_spells(spells(silver(spark, tables_dir), ["pu_location_id"], F.col("pickup_datetime"), SPELL_GAP))


def wait_since_last_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with the latest drop-off in its pickup zone up to its start, and the seconds in between."""
    trips = materialize(silver(spark, tables_dir).select(*TRIP_KEY), "trips")
    pickups = trips.select(F.col("pu_location_id").alias("zone"), F.col("pickup_datetime").alias("at"), F.struct(*TRIP_KEY).alias("trip"))
    # Drop-offs at the same instant are one.
    dropoffs = trips.select(F.col("do_location_id").alias("zone"), F.col("dropoff_datetime").alias("at")).distinct()
    events = pickups.unionByName(dropoffs.withColumn("candidate", F.col("at")), allowMissingColumns=True)
    found = nearest(events, ["zone"]).filter("trip is not null")
    seconds = (F.unix_micros("at") - F.unix_micros("nearest")) / 1_000_000
    return found.select("trip.*", F.col("nearest").alias("last_dropoff"), seconds.alias("wait_s"))


# Reference SQL (DuckDB over the input tables).
_SPELLS_SQL = f"""
WITH s AS ({SILVER_TRIPS_SQL}),
g AS (SELECT *, coalesce(pickup_datetime - lag(pickup_datetime) OVER w > INTERVAL 'GAP' MINUTE, true) AS begins
      FROM s WINDOW w AS (PARTITION BY GROUPING ORDER BY pickup_datetime)),
r AS (SELECT *, count_if(begins) OVER (PARTITION BY GROUPING ORDER BY pickup_datetime ROWS UNBOUNDED PRECEDING) AS spell FROM g)
"""
ZONE_SPELLS_SQL = _SPELLS_SQL.replace("GAP", "10").replace("GROUPING", "pu_location_id") + """
SELECT pu_location_id, min(pickup_datetime), max(pickup_datetime), count(*) FROM r GROUP BY pu_location_id, spell
"""
POOLABLE_TRIPS_SQL = _SPELLS_SQL.replace("GAP", "5").replace("GROUPING", "pickup_date, pu_location_id, do_location_id") + """
, n AS (SELECT pickup_date, pu_location_id, count(*) AS trips FROM r GROUP BY pickup_date, pu_location_id, do_location_id, spell)
SELECT pickup_date, pu_location_id, sum(trips), sum(trips // 2), 2 * sum(trips // 2) / sum(trips) FROM n GROUP BY ALL
"""
LAST_DROPOFF_SQL = f"""
WITH s AS ({SILVER_TRIPS_SQL}), d AS (SELECT DISTINCT do_location_id AS zone, dropoff_datetime AS at FROM s)
SELECT {", ".join(f"s.{c}" for c in TRIP_KEY)}, d.at, epoch_us(s.pickup_datetime - d.at) / 1000000
FROM s ASOF LEFT JOIN d ON s.pu_location_id = d.zone AND s.pickup_datetime >= d.at
"""
