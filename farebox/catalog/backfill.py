"""Fill Bronze, Silver and Gold with every published year."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.catalog.common import CLOCK, RUN_ID, YEAR, raw_feeds, table
from farebox.catalog.planning import EARLIER_FEEDS
from farebox.plans import jobs
from farebox.plans.landing import bronze_listing, land_units, missing_units
from farebox.plans.zones import publish_refresh
from farebox.session import work_dir
from farebox.sinks.gold_store import GoldTarget, read_fact
from farebox.sinks.ledger import Ledger
from farebox.sinks.silver_store import read_silver
from farebox.sinks.versions import new_version
from farebox.sources import files
from farebox.sources.bronze import read_bronze_feed
from farebox.sources.tables import table_path
from farebox.sources.zones import read_zone_table_text

YEARS = (YEAR - 1, YEAR)


def published_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All published rows of each feed, both years together."""
    return {
        feed: raw.unionByName(table(spark, tables_dir, EARLIER_FEEDS[feed]), allowMissingColumns=True)
        for feed, raw in raw_feeds(spark, tables_dir).items()
    }


def land_published(spark: SparkSession, raws: dict[str, DataFrame], bronze: str) -> int:
    """Land every published month that is not in ``bronze`` yet; returns how many that were."""
    months = [raw.filter(F.col("year").isin(*YEARS)).select(F.lit(feed).alias("trip_type"), "year", "month").distinct()
              for feed, raw in raws.items()]
    missing = missing_units(reduce(DataFrame.unionByName, months), bronze_listing(spark, bronze)).collect()
    results = land_units(raws, [tuple(r) for r in missing], bronze)
    failed = [r for r in results if r.status == "failed"]
    if failed:
        raise RuntimeError(f"{len(failed)} months failed to land: {failed[0].error}")
    return len(results)


def backfill_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly fact of both years, after filling an empty lake."""
    return backfill(spark, tables_dir, work_dir(spark, "lake"), RUN_ID, CLOCK)


def backfill(spark: SparkSession, tables_dir: str, root: str, run_id: str, clock: dt.datetime) -> DataFrame:
    """Land what is missing under ``root``, rebuild Silver from the landed files, then Gold from stored Silver."""
    bronze, silver = f"{root}/bronze", f"{root}/silver"
    with files.only_run(spark, root):
        raws = published_feeds(spark, tables_dir)
        land_published(spark, raws, bronze)
        for year in YEARS:
            jobs.run_build_silver(spark, {f: read_bronze_feed(spark, bronze, f, year) for f in raws}, silver, year)
        zone_text = read_zone_table_text(spark, table_path(tables_dir, "taxi_zones"))
        zones = publish_refresh(zone_text, table(spark, tables_dir, "dim_location"), clock, new_version(spark, f"{root}/dim_location"))
        target = GoldTarget(path=f"{root}/fact_trips_hourly")
        jobs.run_build_gold(
            spark, read_silver(spark, silver), spark.read.parquet(zones.path), target,
            Ledger(spark, f"{root}/pipeline_run"), run_id, clock, quarantine_path=f"{root}/fact_quarantine",
        )
    return read_fact(spark, target)
