"""Preparing the Python workers of executors: the package at hand, and texts in small batches."""

from __future__ import annotations

from pyspark.sql import SparkSession

from farebox.workers import share_package

# Texts go to a worker in batches of about this size, so that long ones don't pile up in memory.
BATCH_BYTES = 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Hand the package to the executors once per application, and bound this session's Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    share_package(spark)
