"""Profiles of raw columns, file by file, over files whose columns and types differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE = ["trip_type", "year", "month"]
# Doubles hold all whole numbers below this one.
EXACT = 2**53


def value_of(name: str, kind: T.DataType) -> Column:
    """A value as a number, and as text where a number can't tell it from all others."""
    c, none = F.col(f"`{name}`"), F.lit(None)
    number, text = none, none
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        number = F.unix_micros(c.cast("timestamp"))
    elif isinstance(kind, T.FractionalType) and not isinstance(kind, T.DecimalType):
        number = F.nanvl(c, none)
    elif isinstance(kind, T.NumericType):
        number, text = c, F.when(F.abs(c) >= EXACT, c.cast("string"))
    else:
        text = c.cast("string")
    return F.struct(
        F.lit(name.lower()).alias("column_name"), F.lit(kind.simpleString()).alias("data_type"),
        F.lit(isinstance(kind, T.NumericType)).alias("measured"),
        number.cast("double").alias("number"), text.cast("string").alias("text"),
    )


def profile_columns(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Counts, distinct values and range of every column of every monthly file.

    ``tables`` are raw rows with their file ``year`` and ``month``, each with the name of its feed.
    The values of a file's column are counted before they are shuffled, so only different
    ones travel, once for each task; all files and columns share that one shuffle.
    """
    values = []
    for feed, rows in tables:
        columns = [value_of(f.name, f.dataType) for f in rows.schema.fields if f.name not in ("year", "month")]
        values.append(rows.select(F.lit(feed).alias("trip_type"), "year", "month", F.inline(F.array(*columns))))
    counted = reduce(DataFrame.unionByName, values).groupBy(*FILE, "column_name", "number", "text").agg(
        F.count("*").alias("copies"), F.max("data_type").alias("data_type"), F.max("measured").alias("measured")
    )
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    number = F.when(F.col("measured"), F.col("number"))
    return counted.groupBy(*FILE, "column_name").agg(
        F.max("data_type").alias("data_type"), F.sum("copies").alias("row_count"),
        F.sum(F.when(present, 0).otherwise(F.col("copies"))).alias("nulls"), F.count_if(present).alias("distinct_values"),
        F.min(number).alias("min_value"), F.max(number).alias("max_value"),
        (F.sum(number * F.col("copies")) / F.sum(F.when(number.isNotNull(), F.col("copies")))).alias("mean_value"),
    )
