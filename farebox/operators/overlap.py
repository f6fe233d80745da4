"""How many time spans are under way at once, without gathering a group into one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def concurrency(spans: DataFrame, group: list[str]) -> DataFrame:
    """Per group and instant at which a span starts or ends: how many are under way from then on.

    ``spans`` has ``start`` and ``end``; a span holds from its start up to, but
    not including, its end.  Returns the group, ``at``, ``until`` (the group's
    next such instant), ``active`` and ``started`` (spans that start at ``at``).

    Changes are summed per instant, then per hour.  The running total over the
    hours tells how many spans each hour takes over, so the running total over
    instants needs to see one hour of a group at a time.
    """
    edges = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                    F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    changes = spans.filter("start < end").select(*group, F.explode(edges).alias("_e")).groupBy(
        *group, F.col("_e.at").alias("at")
    ).agg(F.sum("_e.step").alias("_step"), F.count_if(F.col("_e.step") > 0).alias("started"))
    changes = changes.withColumn("_hour", F.date_trunc("hour", "at"))

    in_order = Window.partitionBy(*group).orderBy("_hour")
    hours = changes.groupBy(*group, "_hour").agg(F.sum("_step").alias("_net"), F.min("at").alias("_first"))
    hours = hours.select(
        *[F.col(g).alias(f"_h_{g}") for g in group], F.col("_hour").alias("_h_hour"),
        (F.sum("_net").over(in_order) - F.col("_net")).alias("_taken_over"),
        F.lead("_first").over(in_order).alias("_next_hour"),
    )
    same = reduce(lambda a, b: a & b, [changes[g].eqNullSafe(hours[f"_h_{g}"]) for g in group],
                  changes["_hour"] == hours["_h_hour"])
    in_hour = Window.partitionBy(*group, "_hour").orderBy("at")
    return changes.join(hours, same).select(
        *group, "at", F.coalesce(F.lead("at").over(in_hour), F.col("_next_hour")).alias("until"),
        (F.col("_taken_over") + F.sum("_step").over(in_hour)).alias("active"), "started",
    )


def peak(levels: DataFrame, group: list[str], *more) -> DataFrame:
    """Per group the largest ``active`` and the earliest instant with it, and ``more`` aggregates."""
    top = F.max(F.struct("active", (-F.unix_micros("at")).alias("_before")))
    return levels.groupBy(*group).agg(top.alias("_top"), *more).select(
        "*", F.col("_top.active").alias("peak"), F.timestamp_micros(-F.col("_top._before")).alias("peak_from")
    ).drop("_top")


def trips_under_way(silver: DataFrame) -> DataFrame:
    """Per feed and date: trips under way on it, the most at one instant, and when that was first reached.

    A trip that runs past midnight is split there and counts on both dates.
    """
    last = F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL 1 MICROSECOND"))
    dates = silver.select(
        "trip_type", "pickup_datetime", "dropoff_datetime",
        F.explode(F.sequence(F.to_date("pickup_datetime"), last)).alias("service_date"),
    )
    parts = dates.select(
        "trip_type", "service_date",
        F.greatest("pickup_datetime", F.col("service_date").cast("timestamp")).alias("start"),
        F.least("dropoff_datetime", F.date_add("service_date", 1).cast("timestamp")).alias("end"),
    )
    group = ["trip_type", "service_date"]
    return peak(concurrency(parts, group), group, F.sum("started").alias("trips")).select(
        *group, "trips", F.col("peak").alias("peak_trips"), "peak_from"
    )


def concurrent_runs(ledger: DataFrame) -> DataFrame:
    """Per DAG: runs, those without an end, the most active at once, since when, and the seconds with two or more.

    A run without an end is never active, since nobody knows until when it ran.
    """
    runs = ledger.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("finished_at").isNull()).alias("unfinished_runs")
    )
    spans = ledger.select(F.col("dag_id").alias("_dag"), F.col("started_at").alias("start"), F.col("finished_at").alias("end"))
    micros = F.sum(F.when(F.col("active") > 1, F.unix_micros("until") - F.unix_micros("at")).otherwise(0))
    peaks = peak(concurrency(spans, ["_dag"]), ["_dag"], micros.alias("_micros"))
    return runs.join(peaks, runs["dag_id"].eqNullSafe(peaks["_dag"]), "left").select(
        "dag_id", "runs", "unfinished_runs", F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak_runs"), "peak_from",
        (F.coalesce("_micros", F.lit(0)) / 1_000_000).cast("double").alias("overlap_seconds"),
    )
