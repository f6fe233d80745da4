"""Streaming jobs against the batch results they must reach."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows
from farebox.catalog import common, gold, streams as catalog, trips
from farebox.session import work_dir
from farebox.sources import files
from farebox.streaming import jobs as streams


def landed(spark, tables, months):
    root = f"{work_dir(spark, 'test-streams')}/bronze"
    raws = common.raw_feeds(spark, tables)
    catalog._land(raws, root, months)
    return raws, root


def test_a_month_in_many_files_is_one_batch(spark, small_tables):
    raws = {feed: raw.repartition(3) for feed, raw in common.raw_feeds(spark, small_tables).items()}
    base = work_dir(spark, "test-stream-batches")
    catalog._land(raws, f"{base}/bronze", range(1, 3))
    streams.run_silver_stream(catalog._raw_streams(spark, raws, f"{base}/bronze"), f"{base}/silver", f"{base}/checkpoint")
    assert len(files.glob(spark, f"{base}/checkpoint/commits/[0-9]*")) == 2


def test_a_batch_writes_one_file_a_day(spark, small_tables):
    raws = {feed: raw.repartition(3) for feed, raw in common.raw_feeds(spark, small_tables).items()}
    base = work_dir(spark, "test-stream-days")
    catalog._land(raws, f"{base}/bronze", range(1, 2))
    streams.run_silver_stream(catalog._raw_streams(spark, raws, f"{base}/bronze"), f"{base}/silver", f"{base}/checkpoint")
    written = files.glob(spark, f"{base}/silver/*/*/*.parquet")
    assert len(written) == len({f.path.rsplit("/", 1)[0] for f in written}) > 0


def test_a_feed_by_month_keeps_its_rows_in_a_folder_a_month(spark, small_tables):
    raw = common.raw_feeds(spark, small_tables)["green"]
    sorted_in = common.by_month(raw)
    assert sorted_in.schema == raw.schema
    assert sorted_in.exceptAll(raw).isEmpty() and raw.exceptAll(sorted_in).isEmpty()
    assert all(f"/month={r['month']}/" in r["file"] for r in sorted_in.select("month", F.input_file_name().alias("file")).distinct().collect())


def test_a_large_month_is_written_in_several_files(spark, small_tables):
    raw = common.raw_feeds(spark, small_tables)["green"].coalesce(1)
    sorted_in = common.by_month(raw, rows_per_file=10)
    per_file = sorted_in.groupBy(F.input_file_name()).count()
    assert per_file.agg(F.max("count")).first()[0] == 10
    assert sorted_in.exceptAll(raw).isEmpty() and raw.exceptAll(sorted_in).isEmpty()


def test_quality_counts_are_one_row_per_batch_feed_and_rule(spark, small_tables):
    raws, bronze = landed(spark, small_tables, range(1, 3))
    base = work_dir(spark, "test-quality")
    for _ in range(2):  # the second run finds nothing new
        streams.run_quality_stream(catalog._raw_streams(spark, raws, bronze), f"{base}/counts", f"{base}/checkpoint")
    assert len(files.glob(spark, f"{base}/counts/batch_id=*/*.parquet")) == 2
    counted = streams.read_running_counts(spark, f"{base}/counts").groupBy("trip_type").agg(F.max("checked_rows").alias("n"))
    assert {r["trip_type"]: r["n"] for r in counted.collect()} == {f: raw.filter("year = 2024 AND month < 3").count() for f, raw in raws.items()}


def test_silver_stream_goes_on_after_a_stopped_write(spark, small_tables):
    raws, bronze = landed(spark, small_tables, range(1, 13))
    base = work_dir(spark, "test-stream-silver")
    arriving = catalog._raw_streams(spark, raws, bronze)
    # Made for the test: the write of the file of March stops in the middle of its rows.
    stops = {
        feed: s.filter(F.when((F.col("month") == 3) & (F.dayofmonth(s.columns[1]) > 15),
                              F.raise_error(F.lit("write stopped"))).otherwise(F.lit(True)))
        for feed, s in arriving.items()
    }
    with pytest.raises(Exception, match="write stopped"):
        streams.run_silver_stream(stops, f"{base}/silver", f"{base}/checkpoint")
    assert not streams.read_streamed_silver(spark, f"{base}/silver").isEmpty()
    streams.run_hourly_stream(spark, f"{base}/silver", f"{base}/fact", f"{base}/fact-checkpoint")
    streams.run_silver_stream(arriving, f"{base}/silver", f"{base}/checkpoint")
    streams.run_hourly_stream(spark, f"{base}/silver", f"{base}/fact", f"{base}/fact-checkpoint", files_per_batch=100)
    assert_same_rows(streams.read_streamed_silver(spark, f"{base}/silver").collect(),
                     duckdb_rows(small_tables, common.SILVER_TRIPS_SQL))
    assert_same_rows(streams.read_maintained(spark, f"{base}/fact").collect(),
                     duckdb_rows(small_tables, gold.HOURLY_FACTS_SQL))


def test_final_hours_hold_every_trip_that_came_in_time(spark, small_tables):
    raws, bronze = landed(spark, small_tables, range(1, 13))
    base = work_dir(spark, "test-final-hours")
    late = streams.run_final_hours(catalog._raw_streams(spark, raws, bronze), f"{base}/hours", f"{base}/checkpoint")
    hours = spark.read.parquet(f"{base}/hours")
    grain = ["pickup_hour", "pu_location_id", "vendor_id", "trip_type"]
    assert hours.groupBy(*grain).count().filter("count > 1").isEmpty()
    end = hours.agg(F.max("pickup_hour")).first()[0]
    # The last trips of the year are from 31 December, and the bound is 32 days.
    assert (end.month, end.day) >= (11, 28)
    due = gold.hourly(spark, small_tables).filter(F.col("pickup_hour") <= F.lit(end)).agg(F.sum("trip_count")).first()[0]
    counted = hours.agg(F.sum("trip_count")).first()[0]
    assert due - late <= counted <= due
    assert counted > 0.95 * due


def test_quality_counts_stream_matches_sql(spark, small_tables):
    assert_same_rows(catalog.stream_quality_counts(spark, small_tables).collect(),
                     duckdb_rows(small_tables, trips.REJECTS_PER_RULE_SQL))
