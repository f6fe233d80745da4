"""Handing the package to the Python workers of executors, which may not have it installed."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import farebox

_shared: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send the package at hand to the executors, once per application."""
    application = spark.sparkContext.applicationId
    if application not in _shared:
        top = os.path.dirname(os.path.dirname(os.path.abspath(farebox.__file__)))
        name = os.path.join(tempfile.mkdtemp(prefix="farebox-"), "farebox-package")
        spark.sparkContext.addPyFile(shutil.make_archive(name, "zip", top, "farebox"))
        _shared.add(application)
