"""Silver on disk: Snappy Parquet partitioned by feed and pickup day.

Layout::

    {root}/year=YYYY/version=N/trip_type=yellow/pickup_date=2024-03-05/part-*.snappy.parquet

A rebuild replaces one year and nothing else: it writes a new version of the
year folder, and readers move to it once it is complete
(:mod:`farebox.sinks.versions`).  A day that no longer has trips is absent from
the new version, other years' folders are never touched, and a stopped attempt
leaves the year's earlier trips readable until a plain rerun replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import SILVER, SILVER_COLUMNS, SILVER_PARTITIONS
from farebox.sinks.versions import current_version, new_version
from farebox.sources import files

# Feeds of Silver, in report order.
SILVER_FEEDS = ("yellow", "green")


def year_path(root: str, year: int) -> str:
    return f"{root.rstrip('/')}/year={year:04d}"


def write_silver_year(silver: DataFrame, root: str, year: int) -> None:
    """Replace year ``year`` of Silver with ``silver`` (rows already limited to that year)."""
    (
        silver.write.option("compression", "snappy")
        .partitionBy(*SILVER_PARTITIONS)
        .parquet(new_version(silver.sparkSession, year_path(root, year)))
    )


# Schema of the files plus the partition folders, so an empty or partial Silver
# still reads with the fixed types.
_ON_DISK = T.StructType(
    [f for f in SILVER.fields if f.name not in SILVER_PARTITIONS]
    + [T.StructField("year", T.IntegerType()), T.StructField("version", T.IntegerType())]
    + [f for f in SILVER.fields if f.name in SILVER_PARTITIONS]
)


def _read_years(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame | None:
    """The current version of the given years (default: all), None when none is written."""
    if years is None:
        found = files.glob(spark, f"{root.rstrip('/')}/year=*")
        years = sorted(int(e.path.rstrip("/").rsplit("year=", 1)[1]) for e in found)
    folders = [current_version(spark, year_path(root, y)) for y in years]
    written = [f for f in folders if f]
    return spark.read.schema(_ON_DISK).option("basePath", root).parquet(*written) if written else None


def read_silver(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """All Silver trips (or the given years) in the fixed 13-column order."""
    stored = _read_years(spark, root, years)
    return spark.createDataFrame([], SILVER) if stored is None else stored.select(*SILVER_COLUMNS)


def partition_counts(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Trips per written (feed, pickup day) partition of one year."""
    return (
        read_silver(spark, root, [year])
        .groupBy("trip_type", "pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def partition_sizes(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Rows, files and bytes of every (feed, day) folder of one Silver year, empty days included.

    Sizes come from the file source's ``_metadata`` column, so the scan reads
    the partition values and the footers' row counts but no data column, and
    no file listing passes through the driver.  Rows are counted per file
    first (one row per file), then per folder.  Every day of the year appears
    for both feeds; a day without a folder has zero rows, files and bytes.
    ``share_of_feed`` is the day's part of its feed's rows in the year, so a
    skewed day stands out with a large share.
    """
    filled = _feed_days(spark, year).join(_folder_sizes(spark, root, year), ["trip_type", "pickup_date"], "left")
    filled = filled.select(
        "trip_type", "pickup_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "files", "bytes")],
    )
    # At most 366 rows per feed meet in one window partition.
    return filled.withColumn("share_of_feed", F.col("rows") / F.sum("rows").over(Window.partitionBy("trip_type")))


def _folder_sizes(spark: SparkSession, root: str, year: int) -> DataFrame:
    on_disk = _read_years(spark, root, [year])
    if on_disk is None:
        return spark.createDataFrame([], "trip_type string, pickup_date date, rows bigint, files bigint, bytes bigint")
    per_file = on_disk.groupBy(
        "trip_type", "pickup_date", F.col("_metadata.file_path").alias("_path")
    ).agg(F.count(F.lit(1)).alias("_rows"), F.max("_metadata.file_size").alias("_bytes"))
    return per_file.groupBy("trip_type", "pickup_date").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("_bytes").alias("bytes")
    )


def _feed_days(spark: SparkSession, year: int) -> DataFrame:
    """Every (feed, day) of ``year``: the folders a full year of Silver can have."""
    first, last = F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))
    return spark.range(1).select(F.explode(F.array(*[F.lit(f) for f in SILVER_FEEDS])).alias("trip_type")).select(
        "trip_type", F.explode(F.sequence(first, last)).alias("pickup_date")
    )
