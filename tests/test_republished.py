"""Taking in republished months: every layer must equal one built from the new files."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from farebox.catalog import republished as catalog
from farebox.catalog.common import CLOCK, YEAR, table
from farebox.operators.aggregate import hourly_rollup
from farebox.plans import republish
from farebox.session import work_dir
from farebox.sinks.gold_store import read_fact
from farebox.sinks.silver_store import read_silver, year_path
from farebox.sinks.versions import current_version
from farebox.sources.bronze import read_bronze_feed

YELLOW = "SELECT * FROM ({}) WHERE trip_type = 'yellow'"


def apply(spark, tables, root, target, ledger, run_id):
    return republish.apply_republished(
        spark, table(spark, tables, "yellow_trips_revised"), "yellow", YEAR, root, table(spark, tables, "dim_location"),
        target, ledger, run_id, CLOCK,
    )


def test_all_layers_follow_and_a_second_run_changes_nothing(spark, small_tables, monkeypatch):
    root = work_dir(spark, "test-republished")
    target, ledger = catalog.fill_yellow_lake(spark, small_tables, root)
    old_silver = current_version(spark, year_path(f"{root}/silver", YEAR))

    # The first run stops before it has replaced the landed files: the next one finds all its work again.
    with monkeypatch.context() as stopped, pytest.raises(OSError, match="storage is gone"):
        def fail(*_):
            raise OSError("storage is gone")
        stopped.setattr(republish, "month_path", fail)
        apply(spark, small_tables, root, target, ledger, "manual-000000000001")
    assert spark.read.parquet(old_silver).count() > 0

    changes = apply(spark, small_tables, root, target, ledger, "manual-000000000002")
    assert_same_rows(changes.collect(), duckdb_rows(small_tables, catalog.TRIP_CHANGES_SQL))
    silver = read_silver(spark, f"{root}/silver")
    assert_same_rows(silver.collect(), duckdb_rows(small_tables, YELLOW.format(catalog.REPLACED_SILVER_SQL)))
    facts = read_fact(spark, target)
    hours = {(r["pickup_hour"], r["pu_location_id"], r["vendor_id"]): r["trip_count"] for r in hourly_rollup(silver).collect()}
    found = {(r["pickup_hour"], r["pu_location_id"], r["vendor_id"]): r["trip_count"] for r in facts.collect()}
    assert found.items() <= hours.items()
    zones = {r["location_id"] for r in table(spark, small_tables, "dim_location").collect()}
    # Facts without a vendor or with an unknown zone are set aside.
    assert all(vendor is None or zone not in zones for _, zone, vendor in hours.keys() - found.keys())
    landed = read_bronze_feed(spark, f"{root}/bronze", "yellow", YEAR)
    revised = table(spark, small_tables, "yellow_trips_revised")
    months = [r["month"] for r in revised.select("month").distinct().collect()]
    assert landed.filter(landed["month"].isin(months)).count() == revised.count()

    before = current_version(spark, year_path(f"{root}/silver", YEAR)), current_version(spark, target.path)
    assert apply(spark, small_tables, root, target, ledger, "manual-000000000003").isEmpty()
    assert before == (current_version(spark, year_path(f"{root}/silver", YEAR)), current_version(spark, target.path))
