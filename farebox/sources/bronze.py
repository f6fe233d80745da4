"""Reading raw feeds from the Bronze layout.

Bronze keeps each monthly file as published under
``{root}/{feed}/year=YYYY/month=MM/{feed}_tripdata_YYYY-MM.parquet``.  Real feeds
change column types between months (a count published as bigint one month and
as double the next), which a single multi-file read cannot reconcile.  Each
month is therefore read on its own, cast to the feed's canonical raw types and
only then unioned; every month is still a distributed scan.

A month that was published again lies beside the first file, in ``version=N`` folders of
the month; the latest complete one counts (:mod:`farebox.sinks.versions`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.conform import FEEDS
from farebox.sinks.versions import current_version
from farebox.sources import files


class NoFeedData(RuntimeError):
    """A feed has no rows (or no files) for the requested year."""


def month_path(root: str, feed: str, year: int, month: int) -> str:
    """Bronze folder of one month of a feed, zero-padded."""
    return f"{root.rstrip('/')}/{feed}/year={year:04d}/month={month:02d}"


def unit_path(root: str, feed: str, year: int, month: int) -> str:
    """Bronze location of one monthly file as it was first published."""
    return f"{month_path(root, feed, year, month)}/{feed}_tripdata_{year:04d}-{month:02d}.parquet"


def landed_month(spark: SparkSession, root: str, feed: str, year: int, month: int) -> str | None:
    """Where the rows of a month lie now, None if it has not landed."""
    first = unit_path(root, feed, year, month)
    return current_version(spark, month_path(root, feed, year, month)) or (first if files.exists(spark, first) else None)


def canonical_raw(df: DataFrame, feed: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The feed's used columns in its canonical raw types (values that do not fit become null), then ``carry``."""
    types, given = FEEDS[feed].raw_types, {c.lower() for c in df.columns}
    return df.select(*[F.col(c).try_cast(t).alias(c) if c.lower() in given else F.lit(None).cast(t).alias(c)
                       for c, t in types.items()], *carry)


def read_bronze_feed(spark: SparkSession, root: str, feed: str, year: int) -> DataFrame:
    """Every landed month of one feed and year, with ``year`` and ``month`` from the folders.

    Fails with :class:`NoFeedData` when the year has no files.
    """
    months = files.glob(spark, f"{root.rstrip('/')}/{feed}/year={year:04d}/month=*")
    frames = []
    for entry in sorted(months, key=lambda e: e.path):
        month = int(entry.path.rstrip("/").rsplit("month=", 1)[1])
        folder = current_version(spark, entry.path) or unit_path(root, feed, year, month)
        df = canonical_raw(spark.read.option("recursiveFileLookup", "true").parquet(folder), feed)
        frames.append(df.withColumn("year", F.lit(year)).withColumn("month", F.lit(month)))
    if not frames:
        raise NoFeedData(f"no {feed} files for {year} under {root}")
    return reduce(DataFrame.unionByName, frames)


def scan_raw_feed(raw: DataFrame, feed: str, year: int) -> DataFrame:
    """One feed's raw rows of file year ``year``: the used columns, year and month.

    ``raw`` is the feed as published (a Bronze read or a feed table); values and
    nulls are unchanged and repeats kept.  Raises :class:`NoFeedData` when the
    year has no rows (a cheap ``limit 1`` probe, not a count).
    """
    types = FEEDS[feed].raw_types
    rows = raw.filter(F.col("year") == year)
    out = rows.select(
        *[F.col(c).try_cast(t).alias(c) for c, t in types.items()],
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
    )
    if out.isEmpty():
        raise NoFeedData(f"no {feed} rows for file year {year}")
    return out
