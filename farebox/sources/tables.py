"""Named input tables stored as one Parquet dataset each under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feed table of each trip feed.
FEED_TABLES = {"yellow": "yellow_trips", "green": "green_trips"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``{folder}/{name}.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_feed_table(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The raw rows of one feed as published, with their file year and month."""
    return read_table(spark, folder, FEED_TABLES[feed])
