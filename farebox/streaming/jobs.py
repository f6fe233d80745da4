"""Streaming versions of the Silver build, the hourly rollup and the quality counts.

The raw feeds are file streams over Bronze.  Every query processes what has
arrived since its last run and stops; its checkpoint says where to go on, also
after a run that failed part-way, so no file is lost or taken twice.

* Silver: clean trips are appended as they arrive, repeats included, through
  Spark's file sink, which shows readers only what a finished batch wrote.  The
  survivor of repeated trips is chosen when Silver is read.  As it is a minimum,
  the result equals one build over all files, in any arrival order.
* Hourly fact: follows the appended trips.  Each batch works out the days it
  touches from all trips stored so far, so a repeat never counts twice, and
  appends their groups to a change folder; a group's latest value counts.
* Busy spells of a zone: follow the appended trips in the same way, day by day; spells that
  run past midnight are put together when they are read.
* Finalised hours: event-time windows, written once no trip within the lateness
  bound can change them; trips arriving later are dropped and counted.
* Quality counts: each batch adds its per-rule failures per feed, and readers sum them up.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from farebox.functions import count_where, is_true
from farebox.operators.aggregate import hourly_measures, hourly_rollup
from farebox.operators.conform import FEEDS, conform, union_feeds
from farebox.operators.dedup import dedup_trips
from farebox.operators.derive import with_duration, with_pickup_date
from farebox.operators.quality import RULE_NAMES, RULES, apply_rules, unpivot_rule_counts
from farebox.operators.spells import joined, spells
from farebox.schemas import FACT_GRAIN, HOURLY, SILVER, SILVER_COLUMNS, SILVER_PARTITIONS, TRIP_KEY
from farebox.sources import files

# How long a finalised hour waits for late trips.  Feeds arrive as monthly files, so a trip may
# come a whole month after one that is in the same file.
LATENESS = "32 days"


def month_files(spark: SparkSession, feed_root: str) -> int:
    """The most files that a landed month of a feed has: a large month is written by many tasks."""
    parts = files.glob(spark, f"{feed_root}/year=*/month=*/*.parquet/*.parquet")
    return max(Counter(p.path.rsplit("/", 1)[0] for p in parts).values(), default=1)


def raw_feed_stream(spark: SparkSession, bronze_root: str, feed: str, schema: T.StructType,
                    files_per_batch: int | None = None) -> DataFrame:
    """A feed's Bronze monthly files as a stream, with ``year`` and ``month`` from the folders.

    A batch takes about a month unless told otherwise, so larger months don't mean more batches.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("year", T.IntegerType()),
                                               T.StructField("month", T.IntegerType())])
    root = f"{bronze_root.rstrip('/')}/{feed}"
    return (
        spark.readStream.schema(full)
        .option("maxFilesPerTrigger", files_per_batch or month_files(spark, root))
        .option("basePath", root)
        .option("recursiveFileLookup", "false")
        .parquet(f"{root}/year=*/month=*/*.parquet")
    )


def catch_up(writer: DataStreamWriter) -> int:
    """Run a query over all input that has arrived, then stop; returns the rows it dropped as late."""
    query = writer.trigger(availableNow=True).start()
    late: dict[int, int] = {}
    finished = False
    while not finished:
        # Spark keeps the progress of the last 100 batches only.
        finished = query.awaitTermination(5)
        for p in query.recentProgress:
            late[p["batchId"]] = sum(s["numRowsDroppedByWatermark"] for s in p["stateOperators"])
    return sum(late.values())


# ------------------------------------------------------------------ Silver


def clean_stream(raw_streams: dict[str, DataFrame], year: int) -> DataFrame:
    """Conformed, rule-checked trips with duration and pickup date, from raw feed streams."""
    feeds = [conform(s.filter(F.col("year") == year), FEEDS[name]) for name, s in raw_streams.items()]
    trips = union_feeds(*feeds)
    trips = apply_rules(trips, year, [n for n in RULE_NAMES if n != "duration"])
    trips = with_pickup_date(with_duration(trips))
    return apply_rules(trips, year, ["duration"]).select(*SILVER_COLUMNS)


def run_silver_stream(raw_streams: dict[str, DataFrame], silver_root: str, checkpoint: str, year: int = 2024) -> None:
    """Append the clean trips of newly arrived feed files to ``silver_root``.

    A batch's trips of a day go to one file.  Else every task would write a file for every
    day, and most of the time would go into listing and opening them.
    """
    catch_up(
        clean_stream(raw_streams, year).repartition(*SILVER_PARTITIONS).writeStream.format("parquet")
        .partitionBy(*SILVER_PARTITIONS)
        .option("compression", "snappy")
        .option("path", silver_root)
        .option("checkpointLocation", checkpoint)
    )


def read_streamed_silver(spark: SparkSession, silver_root: str, days: list | None = None) -> DataFrame:
    """Silver as appended so far: one survivor per trip, of all days or the given pickup days."""
    arrived = spark.read.schema(SILVER).parquet(silver_root)
    if days is not None:
        arrived = arrived.filter(F.col("pickup_date").isin(days))
    return dedup_trips(arrived.select(*SILVER_COLUMNS), TRIP_KEY)


# ------------------------------------------------------------------ hourly rollup


def follow_silver(spark: SparkSession, silver_root: str, table_path: str, checkpoint: str,
                  summarise: Callable[[DataFrame], DataFrame], files_per_batch: int | None = None) -> None:
    """Keep a summary at ``table_path`` up to date with the trips appended to ``silver_root``.

    ``summarise`` gets all trips of the days that a batch touches.  A batch takes all that has
    arrived unless told otherwise, since a day whose files were split over several batches
    would be summarised anew in each.  Each batch writes its own ``batch_id=N`` folder, so a
    batch that runs again after a failure replaces only what it wrote itself.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Partition values: at most one per day of the year.
        days = [r["pickup_date"] for r in batch.select("pickup_date").distinct().collect()]
        touched = read_streamed_silver(batch.sparkSession, silver_root, days)
        summarise(touched).write.mode("overwrite").option("compression", "snappy").parquet(
            f"{table_path.rstrip('/')}/batch_id={batch_id}"
        )

    reader = spark.readStream.schema(SILVER)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arrivals = reader.parquet(silver_root)
    catch_up(arrivals.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))


def run_hourly_stream(spark: SparkSession, silver_root: str, table_path: str, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Bring the hourly fact at ``table_path`` up to date with the trips appended to ``silver_root``."""
    follow_silver(spark, silver_root, table_path, checkpoint, hourly_rollup, files_per_batch)


def run_spell_stream(spark: SparkSession, silver_root: str, table_path: str, checkpoint: str, gap: dt.timedelta,
                     files_per_batch: int | None = None) -> None:
    """Bring the busy spells of pickup zones at ``table_path`` up to date with the trips appended to ``silver_root``."""

    def daily(trips: DataFrame) -> DataFrame:
        return spells(trips, ["pu_location_id", "pickup_date"], F.col("pickup_datetime"), gap)

    follow_silver(spark, silver_root, table_path, checkpoint, daily, files_per_batch)


def read_spells(spark: SparkSession, table_path: str, gap: dt.timedelta) -> DataFrame:
    """Spells of each pickup zone (``start``, ``end``, ``events``): those of every day's latest batch, put together.

    A batch writes all spells of a day that it touches.
    """
    written = spark.read.parquet(table_path)
    latest = written.groupBy("pickup_date").agg(F.max("batch_id").alias("batch_id"))
    return joined(written.join(latest, ["pickup_date", "batch_id"]), ["pu_location_id"], gap)


def read_maintained(spark: SparkSession, table_path: str, grain: list[str] = FACT_GRAIN) -> DataFrame:
    """The maintained table: for every group, the value of the latest batch that changed it.

    One aggregation over the change folders (partial, per group), so it is
    bounded by the number of groups times batches, never by the trips.
    """
    changes = spark.read.parquet(table_path)
    values = [c for c in changes.columns if c not in grain and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return changes.groupBy(*grain).agg(latest).select(*grain, *[F.col(f"_v.{c}").alias(c) for c in values])


def final_hours(trips: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Hourly rollup of a trip stream, each hour given out once ``lateness`` has passed.

    Of repeated trips the first to arrive counts.
    """
    once = trips.withWatermark("pickup_datetime", lateness).dropDuplicatesWithinWatermark(TRIP_KEY)
    hours = once.groupBy(
        F.window("pickup_datetime", "1 hour").alias("_w"), "pu_location_id", "vendor_id", "trip_type"
    ).agg(*hourly_measures())
    return hours.withColumn("pickup_hour", F.col("_w.start")).select(*HOURLY.fieldNames())


def run_final_hours(raw_streams: dict[str, DataFrame], out_path: str, checkpoint: str, year: int = 2024,
                    lateness: str = LATENESS) -> int:
    """Append newly final hours to ``out_path``; returns how many trips came too late to count.

    Files must arrive in the order of their months: a later month moves the
    bound on for all feeds.
    """
    return catch_up(
        final_hours(clean_stream(raw_streams, year), lateness).writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )


# ------------------------------------------------------------------ quality counts


def quality_counts(trips: DataFrame, year: int) -> DataFrame:
    """Per feed: trips failing each rule, and trips checked."""
    return trips.groupBy("trip_type").agg(
        F.count(F.lit(1)).alias("checked_rows"),
        *[count_where(~is_true(r.predicate(year))).alias(r.name) for r in RULES],
    )


def run_quality_stream(raw_streams: dict[str, DataFrame], table_path: str, checkpoint: str,
                       year: int = 2024) -> None:
    """Add the per-rule counts of newly arrived feed files to those at ``table_path``.

    Each batch's counts go to their own ``batch_id=N`` folder, so a replayed
    batch rewrites only its own output; readers add the batches up.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        # One row per feed and rule.
        counts = unpivot_rule_counts(quality_counts(batch, year)).coalesce(1)
        counts.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")

    feeds = [conform(s.filter(F.col("year") == year), FEEDS[name]) for name, s in raw_streams.items()]
    catch_up(union_feeds(*feeds).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))


def read_running_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The counts over all batches so far."""
    return spark.read.parquet(table_path).groupBy("trip_type", "rule").agg(
        F.sum("failed_rows").alias("failed_rows"), F.sum("checked_rows").alias("checked_rows")
    )
