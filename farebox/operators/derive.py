"""Columns Silver derives from the trip times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.quality import duration_column


def with_duration(df: DataFrame) -> DataFrame:
    """Add ``trip_duration_s``: whole-second dropoff minus whole-second pickup.

    Each end is floored to the second before subtracting, so 00:00:00.9 to
    00:00:30.1 is 30 seconds.  Negative for reversed times; null when it does
    not fit an int.
    """
    return df.withColumn("trip_duration_s", duration_column())


def with_pickup_date(df: DataFrame) -> DataFrame:
    """Add ``pickup_date``, the wall-clock date of the pickup (the Silver partition key)."""
    return df.withColumn("pickup_date", F.to_date(F.col("pickup_datetime")))
