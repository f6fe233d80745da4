"""Audits of the raw monthly files: late and stray rows, exact copies, repeats across files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.conform import FEEDS
from farebox.schemas import TRIP_KEY


def late_rows(raws: dict[str, DataFrame]) -> DataFrame:
    """Per feed file (trip_type, year, month): rows whose pickup lies outside the file's month."""
    parts = []
    for feed, raw in raws.items():
        pickup = F.col(FEEDS[feed].pickup).cast("timestamp_ntz")
        start = F.make_timestamp_ntz(F.col("year"), F.col("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        nxt = start + F.expr("INTERVAL 1 MONTH")
        parts.append(
            raw.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(pickup.isNull()).alias("null_pickup"),
                F.count_if(pickup < start).alias("before_month"),
                F.count_if(pickup >= nxt).alias("after_month"),
                F.count_if(F.year(pickup) != F.col("year")).alias("other_year"),
            )
            .select(F.lit(feed).alias("trip_type"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_rate(raws: dict[str, DataFrame]) -> DataFrame:
    """Per feed file: rows, distinct rows (all columns, nulls equal), extra copies and their share.

    Copies are counted per distinct row first; the partial aggregation
    collapses a heavily repeated row on each task before the shuffle.
    """
    parts = []
    for feed, raw in raws.items():
        per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_file = per_row.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
            F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(per_file.select(F.lit(feed).alias("trip_type"), "*"))
    out = reduce(DataFrame.unionByName, parts)
    out = out.withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))
    return out.withColumn("copy_rate", F.col("extra_copies") / F.col("rows"))


def cross_file_repeats(clean_with_file: DataFrame) -> DataFrame:
    """Trip keys found in at least two distinct file months.

    ``clean_with_file`` is clean trips carrying their file ``year`` and ``month``.
    """
    per_file = clean_with_file.groupBy(*TRIP_KEY, "year", "month").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_file.groupBy(*TRIP_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("files"),
        F.min("month").cast("int").alias("first_month"),
        F.max("month").cast("int").alias("last_month"),
    )
    return per_key.filter(F.col("files") >= 2)
