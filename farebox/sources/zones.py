"""The zone lookup: a CSV with header ``LocationID,Borough,Zone,service_zone``.

The lookup may also arrive already split into text columns (a Parquet copy of
the CSV); both are read as text, numbered in file order, and parsed by header
name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.dimension import parse_zones
from farebox.operators.rownum import with_file_row_number


def read_zone_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The CSV's rows as text with ``row_no``.

    Doubled quotes inside quoted values are the CSV escape, so ``escape='"'``.
    """
    text = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    return with_file_row_number(text)


def read_zone_table_text(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet copy of the lookup's text columns, with ``row_no``."""
    return with_file_row_number(spark.read.parquet(path))


def parse_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed zone rows (row_no, location_id, borough, zone, service_zone) of a zone CSV."""
    return parse_zones(read_zone_csv_text(spark, path))
