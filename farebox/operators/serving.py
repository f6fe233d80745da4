"""Sorted reads the Gold tables serve: recent hours, one zone's history, zones and runs.

Filters are written on the stored columns so they reach the Parquet scan; the
Gold fact is stored sorted by hour and zone, so min/max statistics skip most
files for these reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import timestamp_lit


def recent_hours(fact: DataFrame, as_of: dt.datetime, window: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """Facts with ``as_of - window <= pickup_hour < as_of``, newest hour first."""
    hour = F.col("pickup_hour")
    rows = fact.filter((hour >= timestamp_lit(as_of - window)) & (hour < timestamp_lit(as_of)))
    return rows.orderBy(F.desc("pickup_hour"))


def zone_history(fact: DataFrame, dim: DataFrame, zone: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Facts of every zone id named exactly ``zone``, with ``start <= pickup_hour < end``, newest first.

    The matching ids (a handful, bounded by the smallint key) are broadcast.
    """
    ids = dim.filter(F.col("zone") == F.lit(zone)).select(F.col("location_id").alias("_zone_id")).dropDuplicates()
    hour = F.col("pickup_hour")
    rows = fact.filter((hour >= timestamp_lit(start)) & (hour < timestamp_lit(end)))
    rows = rows.join(F.broadcast(ids), rows["pu_location_id"] == ids["_zone_id"], "left_semi")
    return rows.orderBy(F.desc("pickup_hour"))


def run_history(ledger: DataFrame, dag_id: str, k: int | None = None) -> DataFrame:
    """Runs of one DAG, newest first (ties by run id ascending); optionally the latest ``k``."""
    rows = ledger.filter(F.col("dag_id") == F.lit(dag_id)).orderBy(F.desc("started_at"), F.asc("run_id"))
    return rows.limit(k) if k is not None else rows
