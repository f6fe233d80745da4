"""Session settings that the jobs rely on."""

from __future__ import annotations

from farebox.catalog import common

SHUFFLE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_larger_tables_get_more_tasks(spark, small_tables):
    session = spark.newSession()
    common.raw_feeds(session, small_tables)
    assert session.conf.get(SHUFFLE) == "16m"


def test_sizes_named_by_the_session_stay(spark, small_tables):
    session = spark.newSession()
    session.conf.set(SHUFFLE, "4m")
    common.raw_feeds(session, small_tables)
    assert session.conf.get(SHUFFLE) == "4m"


def test_larger_files_are_split_over_more_tasks(spark, small_tables):
    session = spark.newSession()
    common.raw_feeds(session, small_tables)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
