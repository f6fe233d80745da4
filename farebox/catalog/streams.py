"""Streaming jobs over the feed tables: Silver, the hourly fact and quality counts kept up to date.

The feed tables are landed into Bronze as monthly files, half a year at a time.
After each landing the jobs run again and go on from their checkpoints, as they
would on a schedule.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.catalog.common import YEAR, by_month, raw_feeds
from farebox.catalog.vehicles import SPELL_GAP, named_spells
from farebox.plans.landing import land_units
from farebox.session import work_dir
from farebox.streaming import jobs as streams

LANDINGS = (range(1, 7), range(7, 13))

log = logging.getLogger(__name__)


def _raw_schema(raw: DataFrame) -> T.StructType:
    return T.StructType([f for f in raw.schema.fields if f.name not in ("year", "month")])


def _monthly_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {feed: by_month(raw) for feed, raw in raw_feeds(spark, tables_dir).items()}


def _land(raws: dict[str, DataFrame], root: str, months) -> None:
    """Land the months one after the other, so that the streams meet them in this order."""
    results = land_units(raws, [(feed, YEAR, m) for m in months for feed in raws], root, parallelism=1)
    failed = [r for r in results if r.status == "failed"]
    if failed:
        raise RuntimeError(f"landing failed for {len(failed)} units: {failed[0].error}")


def _raw_streams(spark: SparkSession, raws: dict[str, DataFrame], bronze: str) -> dict[str, DataFrame]:
    return {feed: streams.raw_feed_stream(spark, bronze, feed, _raw_schema(raw)) for feed, raw in raws.items()}


def stream_silver_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver as the streaming job keeps it, after every 2024 file arrived."""
    base = work_dir(spark, "stream-silver")
    raws = _monthly_feeds(spark, tables_dir)
    for months in LANDINGS:
        _land(raws, f"{base}/bronze", months)
        streams.run_silver_stream(_raw_streams(spark, raws, f"{base}/bronze"), f"{base}/silver", f"{base}/checkpoint", YEAR)
    return streams.read_streamed_silver(spark, f"{base}/silver")


def stream_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly fact as it follows streaming Silver, after every 2024 file arrived."""
    base = work_dir(spark, "stream-hourly")
    raws = _monthly_feeds(spark, tables_dir)
    silver, fact = f"{base}/silver", f"{base}/fact"
    for months in LANDINGS:
        _land(raws, f"{base}/bronze", months)
        streams.run_silver_stream(_raw_streams(spark, raws, f"{base}/bronze"), silver, f"{base}/silver-checkpoint", YEAR)
        streams.run_hourly_stream(spark, silver, fact, f"{base}/fact-checkpoint")
    return streams.read_maintained(spark, fact)


def trip_sessions_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy spells of each pickup zone as they follow streaming Silver, after every 2024 file arrived."""
    base = work_dir(spark, "stream-spells")
    raws = _monthly_feeds(spark, tables_dir)
    silver, spells = f"{base}/silver", f"{base}/spells"
    for months in LANDINGS:
        _land(raws, f"{base}/bronze", months)
        streams.run_silver_stream(_raw_streams(spark, raws, f"{base}/bronze"), silver, f"{base}/silver-checkpoint", YEAR)
        streams.run_spell_stream(spark, silver, spells, f"{base}/spells-checkpoint", SPELL_GAP)
    return named_spells(streams.read_spells(spark, spells, SPELL_GAP))


def stream_hourly_rollup_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of 2024 that are final: no trip within the lateness bound can still change them."""
    base = work_dir(spark, "stream-final-hours")
    raws = _monthly_feeds(spark, tables_dir)
    for months in LANDINGS:
        _land(raws, f"{base}/bronze", months)
        late = streams.run_final_hours(_raw_streams(spark, raws, f"{base}/bronze"), f"{base}/hours",
                                       f"{base}/checkpoint", YEAR)
        if late:
            log.warning("%d trips came more than %s late and are in no hour", late, streams.LATENESS)
    return spark.read.parquet(f"{base}/hours")


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feed, per-rule rejection counts as the raw feed streams keep them."""
    base = work_dir(spark, "stream-quality")
    raws = _monthly_feeds(spark, tables_dir)
    for months in LANDINGS:
        _land(raws, f"{base}/bronze", months)
        streams.run_quality_stream(_raw_streams(spark, raws, f"{base}/bronze"), f"{base}/counts", f"{base}/checkpoint", YEAR)
    return streams.read_running_counts(spark, f"{base}/counts")
