"""Consecutive 1-based row numbers in file order, without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Instead each file split is numbered locally
(``monotonically_increasing_id`` is consecutive within a task and rows of one
split are read in file order), split sizes are counted (one row per split),
turned into running offsets ordered by (file, split start), and broadcast back.
The offset table has one row per input split, so its size is bounded by the
number of tasks of the scan, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_file_row_number(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Add ``name``: the row's 1-based position across the input files, in file order.

    ``df`` must be a file scan (optionally with projections and filters on top),
    so that ``_metadata`` describes where each row came from.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), ["_file", "_block"])
    row_no = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    return numbered.select(*df.columns, row_no.alias(name))
