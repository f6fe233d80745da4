"""Zone-dimension jobs: parse, clean, upsert, refresh and list zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.catalog.common import CLOCK, table
from farebox.operators.dimension import clean_zones, parse_zones, upsert_zones, zones_by_borough as by_borough
from farebox.plans.zones import publish_refresh
from farebox.schemas import DIM_LOCATION
from farebox.session import pin_utc, work_dir
from farebox.sources.tables import table_path
from farebox.sources.zones import read_zone_table_text


# Borough listed by the catalogue's zones_by_borough.
BOROUGH = "Dunmarsh"


def _zone_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_zone_table_text(spark, table_path(tables_dir, "taxi_zones"))


def parse_zone_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup parsed by header name, numbered in file order."""
    return parse_zones(_zone_text(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed zones with defaults applied and texts cut to their widths."""
    return clean_zones(parse_zone_csv(spark, tables_dir))


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after merging the cleaned lookup, with the action per zone id."""
    return upsert_zones(table(spark, tables_dir, "dim_location"), clean(spark, tables_dir), CLOCK)


def refresh_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the zone dimension into a new snapshot and return it."""
    snapshot = work_dir(spark, "dim_location")
    result = publish_refresh(_zone_text(spark, tables_dir), table(spark, tables_dir, "dim_location"), CLOCK, snapshot)
    return spark.read.schema(DIM_LOCATION).parquet(result.path)


def refreshed_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refreshed dimension as a plan (not written)."""
    return upsert(spark, tables_dir).select(*DIM_LOCATION.fieldNames())


def zones_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones of the borough 'Dunmarsh' in the refreshed dimension."""
    return by_borough(refreshed_zones(spark, tables_dir), BOROUGH)
