"""Hourly rollup of Silver trips into the Gold fact, and the fact's stamps.

The rollup is one ``groupBy`` on the fact grain; Spark aggregates partially on
each task before the shuffle, so the shuffle carries at most one row per grain
value per task however many trips there are.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import hour_of, timestamp_lit
from farebox.schemas import FACT_COLUMNS, HOURLY


def hourly_measures() -> list[Column]:
    """The six measures of the hourly fact, for a group of trips."""
    return [
        F.count(F.lit(1)).try_cast(T.IntegerType()).alias("trip_count"),
        F.sum("passenger_count").try_cast(T.IntegerType()).alias("total_passengers"),
        F.sum("fare_amount").alias("sum_fare_amount"),
        F.sum("tip_amount").alias("sum_tip_amount"),
        F.sum("trip_distance").alias("sum_trip_distance"),
        F.avg("trip_duration_s").cast(T.DoubleType()).alias("avg_trip_duration_s"),
    ]


def hourly_rollup(silver: DataFrame) -> DataFrame:
    """One row per (pickup hour, pickup zone, vendor, feed) with six measures.

    A null vendor forms its own group.  Sums ignore nulls and are null only
    when every value is null; the mean duration is a double.
    """
    agg = silver.groupBy(
        hour_of(F.col("pickup_datetime")).alias("pickup_hour"),
        "pu_location_id",
        "vendor_id",
        "trip_type",
    ).agg(*hourly_measures())
    return agg.select(*HOURLY.fieldNames())


def default_run_id() -> str:
    """``manual-`` followed by 12 lowercase hex digits."""
    return f"manual-{uuid.uuid4().hex[:12]}"


def stamp_run_id(hourly: DataFrame, run_id: str | None = None) -> DataFrame:
    """Attach the producing run's id and fix the fact column order."""
    rid = run_id if run_id is not None else default_run_id()
    return hourly.select(*HOURLY.fieldNames(), F.lit(rid).cast("string").alias("source_run_id"))


def coerce_gold_types(stamped: DataFrame) -> DataFrame:
    """Narrow the measures to the fact table's declared precisions.

    The sums become decimal(12,2) / decimal(14,2); the mean duration is rounded
    half up to two places as decimal(10,2).  A value that does not fit becomes
    null, which the not-null and width checks report.  Other columns pass
    through unchanged.
    """
    return stamped.withColumns(
        {
            "sum_fare_amount": F.col("sum_fare_amount").try_cast(T.DecimalType(12, 2)),
            "sum_tip_amount": F.col("sum_tip_amount").try_cast(T.DecimalType(12, 2)),
            "sum_trip_distance": F.col("sum_trip_distance").try_cast(T.DecimalType(14, 2)),
            "avg_trip_duration_s": F.col("avg_trip_duration_s").try_cast(T.DecimalType(10, 2)),
        }
    )


def stamp_created_at(coerced: DataFrame, clock: dt.datetime) -> DataFrame:
    """Every row gets ``created_at`` = the run's clock, the same instant on every row.

    Fact columns come first in table order; any other columns follow.
    """
    out = coerced.withColumn("created_at", timestamp_lit(clock))
    return out.select(*FACT_COLUMNS, *[c for c in out.columns if c not in FACT_COLUMNS])


# The fact grain and the measures a rebuild can change.
HOURLY_GRAIN = ["pickup_hour", "pu_location_id", "vendor_id", "trip_type"]
HOURLY_MEASURES = [c for c in HOURLY.fieldNames() if c not in HOURLY_GRAIN]


def hourly_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Grain rows of two hourly rollups that differ: ``added``, ``removed`` or ``changed``.

    Each rollup holds at most one row per grain value.  Both are tagged with
    their side, unioned and grouped on the grain once, so a null vendor is a
    key like any other and the shuffle carries at most one row per grain value
    and side per task.  Each measure appears as ``<measure>_before`` and
    ``<measure>_after``; a side without the row has nulls.
    """
    tagged = before.select(*HOURLY_GRAIN, *HOURLY_MEASURES, F.lit(0).alias("_side")).unionByName(
        after.select(*HOURLY_GRAIN, *HOURLY_MEASURES, F.lit(1).alias("_side"))
    )
    sides = []
    for m in HOURLY_MEASURES:
        sides += [F.max(F.when(F.col("_side") == 0, F.col(m))).alias(f"{m}_before"),
                  F.max(F.when(F.col("_side") == 1, F.col(m))).alias(f"{m}_after")]
    paired = tagged.groupBy(*HOURLY_GRAIN).agg(
        F.count(F.when(F.col("_side") == 0, 1)).alias("_in_before"),
        F.count(F.when(F.col("_side") == 1, 1)).alias("_in_after"),
        *sides,
    )
    differs = reduce(lambda a, b: a | b,
                     [~F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after")) for m in HOURLY_MEASURES])
    change = (
        F.when(F.col("_in_before") == 0, F.lit("added"))
        .when(F.col("_in_after") == 0, F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    out = paired.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select(*HOURLY_GRAIN, "change", *[f"{m}_{s}" for m in HOURLY_MEASURES for s in ("before", "after")])
