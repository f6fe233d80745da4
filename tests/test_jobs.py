"""Jobs that write: the run ledger, Silver year replacement, landing reruns and Gold runs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.catalog import backfill, common, gold, landing, ledger, trips, zones
from farebox.plans import jobs
from farebox.plans.gold import checked_fact, valid_rows
from farebox.plans.jobs import run_build_gold
from farebox.plans.landing import land_units, missing_units, plan_units
from farebox.plans.silver import build_silver as silver_plan
from farebox.session import work_dir
from farebox.sinks.gold_store import GoldTarget, read_fact, write_fact
from farebox.sinks.ledger import ERROR_LIMIT, Ledger, LedgerError, RunRecord
from farebox.sinks.silver_store import read_silver, write_silver_year
from farebox.sources import files
from farebox.sources.bronze import read_bronze_feed, scan_raw_feed
from farebox.sources.tables import read_feed_table

CLOCK = dt.datetime(2025, 2, 1, 7, 0, 0)


def record(run_id="run-1", status="success", rows_in=10, rows_out=9, error=None):
    return RunRecord(
        run_id=run_id, dag_id="dag", task_id="task", job_name="job",
        started_at=dt.datetime(2025, 2, 1, 6, 0), finished_at=dt.datetime(2025, 2, 1, 6, 5),
        status=status, rows_in=rows_in, rows_out=rows_out, error=error,
    )


def test_ledger_appends_and_refuses_bad_rows(spark):
    book = Ledger(spark, work_dir(spark, "test-ledger"))
    # A made-up failure message, longer than the ledger keeps.
    book.append(record("run-1", status="failed", error="boom " * 200), CLOCK)
    book.append(record("run-2"), CLOCK)
    for bad in (record("run-1"), record("run-3", status="done"), record("run-4", rows_in=-1)):
        with pytest.raises(LedgerError):
            book.append(bad, CLOCK)
    rows = {r["run_id"]: r for r in book.read().collect()}
    assert set(rows) == {"run-1", "run-2"}
    assert len(rows["run-1"]["error_message"]) == ERROR_LIMIT
    assert rows["run-1"]["rows_out"] == 0
    assert rows["run-2"]["rows_out"] == 9 and rows["run-2"]["error_message"] is None
    assert rows["run-2"]["created_at"] == CLOCK


def test_append_run_ledger_keeps_history(spark, small_tables):
    history = common.table(spark, small_tables, "pipeline_runs")
    after = ledger.append_run_ledger(spark, small_tables)
    assert after.count() == history.count() + 1
    assert history.exceptAll(after).isEmpty()
    new = after.filter(F.col("run_id") == "manual-ledger-append-0001").first()
    assert new["rows_out"] == 0 and len(new["error_message"]) == ERROR_LIMIT


def shifted_year(raw, pickup: str, dropoff: str):
    """The same raw rows one year earlier, file year included."""
    return raw.select(
        *[
            (F.col(c) - F.expr("INTERVAL 1 YEAR")).alias(c) if c in (pickup, dropoff)
            else (F.col(c) - 1).cast(raw.schema[c].dataType).alias(c) if c == "year"
            else F.col(c)
            for c in raw.columns
        ]
    )


def test_silver_rebuild_replaces_only_its_year(spark, small_tables):
    raws = common.raw_feeds(spark, small_tables)
    # A second year of input, made for the test by moving the 2024 rows back one year.
    both = {
        "yellow": raws["yellow"].unionByName(
            shifted_year(read_feed_table(spark, small_tables, "yellow"), "tpep_pickup_datetime",
                         "tpep_dropoff_datetime")),
        "green": raws["green"].unionByName(
            shifted_year(read_feed_table(spark, small_tables, "green"), "lpep_pickup_datetime",
                         "lpep_dropoff_datetime")),
    }
    root = work_dir(spark, "test-silver")
    first_2023 = jobs.run_build_silver(spark, both, root, 2023)
    run_2024 = jobs.run_build_silver(spark, both, root, 2024)
    again = jobs.run_build_silver(spark, both, root, 2024)
    assert run_2024.rows_written == again.rows_written
    on_disk = read_silver(spark, root)
    per_year = {r["y"]: r["n"] for r in on_disk.groupBy(F.year("pickup_date").alias("y")).count()
                .withColumnRenamed("count", "n").collect()}
    assert per_year == {2023: first_2023.rows_written, 2024: run_2024.rows_written}
    expected_2024 = common.silver(spark, small_tables)
    assert read_silver(spark, root, [2024]).exceptAll(expected_2024).isEmpty()
    assert expected_2024.exceptAll(read_silver(spark, root, [2024])).isEmpty()


def test_landing_rerun_lands_each_unit_once(spark, small_tables):
    root = work_dir(spark, "test-bronze")
    feeds = common.raw_feeds(spark, small_tables)
    planned = plan_units(spark, landing.START, landing.END, landing.FEEDS, landing.TODAY)
    missing = missing_units(planned, common.table(spark, small_tables, "bronze_files").select("path"))
    # An earlier run that stopped after landing two units.
    first = [(r.trip_type, r.year, r.month) for r in missing.orderBy("year", "month", "trip_type").take(2)]
    land_units(feeds, first, root)
    units = landing.resumed_units(spark, small_tables, root).collect()
    keys = [(r["trip_type"], r["year"], r["month"]) for r in units]
    assert len(keys) == len(set(keys))
    assert set(first) <= set(keys)
    for r in units:
        if r["rows_in_bronze"] is None:
            continue
        raw = feeds[r["trip_type"]]
        expected = raw.filter((F.col("year") == r["year"]) & (F.col("month") == r["month"])).count()
        assert r["rows_in_bronze"] == expected
    # A third run lands nothing new.
    again = landing.resumed_units(spark, small_tables, root).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, units))


def test_strict_gold_run_records_one_row(spark, small_tables):
    rows = gold.quarterly_gold_run(spark, small_tables).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row["status"] in ("success", "failed")
    if row["status"] == "failed":
        assert row["rows_out"] == 0 and row["error_message"]
    else:
        assert row["rows_out"] == gold.hourly(spark, small_tables).count()


def test_landed_months_read_back_as_published(spark, small_tables):
    root = work_dir(spark, "test-bronze")
    raws = common.raw_feeds(spark, small_tables)
    land_units(raws, [("green", 2024, 1), ("green", 2024, 2)], root)
    landed = read_bronze_feed(spark, root, "green", 2024)
    published = scan_raw_feed(raws["green"].filter("month <= 2"), "green", 2024)
    assert landed.count() > 0
    assert landed.select(published.columns).exceptAll(published).isEmpty()
    assert published.exceptAll(landed.select(published.columns)).isEmpty()


def test_gold_run_takes_time(spark, small_tables):
    book = Ledger(spark, work_dir(spark, "test-ledger"))
    run = run_build_gold(
        spark, common.silver(spark, small_tables), common.table(spark, small_tables, "dim_location"),
        GoldTarget(path=f"{work_dir(spark, 'test-gold')}/fact"), book, "timed-run", CLOCK,
    )
    row = book.read().first()
    assert run.status == row["status"] == "success"
    assert row["started_at"] < row["finished_at"]


def test_write_gold_replaces_or_appends(spark, small_tables):
    target = f"{work_dir(spark, 'test-gold')}/fact"
    first = gold.write_gold(spark, small_tables, target)
    n = first.count()
    assert n > 0
    replaced = gold.write_gold(spark, small_tables, target)
    assert replaced.count() == n
    assert replaced.exceptAll(gold.stamp_created(spark, small_tables)).isEmpty()
    with pytest.raises(ValueError, match="already has a row"):
        gold.write_gold(spark, small_tables, target, mode="append")
    assert read_fact(spark, GoldTarget(path=target)).count() == n


def test_silver_rerun_after_stopped_attempt(spark, small_tables):
    root = work_dir(spark, "test-silver")
    stopped = silver_plan(common.raw_feeds(spark, small_tables), 2024, for_layout=True).filter(
        F.when((F.spark_partition_id() > 0) | (F.month("pickup_date") >= 7), F.raise_error(F.lit("attempt stopped")))
        .otherwise(F.lit(True))
    )
    with pytest.raises(Exception):
        write_silver_year(stopped, root, 2024)
    assert read_silver(spark, root).isEmpty()
    rebuilt = trips.build_silver_at(spark, small_tables, root)
    expected = common.silver(spark, small_tables)
    assert rebuilt.count() == expected.count()
    assert rebuilt.exceptAll(expected).isEmpty() and expected.exceptAll(rebuilt).isEmpty()


def test_backfill_from_landed_files_equals_the_tables(spark, small_tables):
    root = work_dir(spark, "test-lake")
    facts = backfill.backfill(spark, small_tables, root, "first-run", CLOCK).drop("source_run_id")
    raws = backfill.published_feeds(spark, small_tables)
    both = silver_plan(raws, 2023).unionByName(silver_plan(raws, 2024))
    dim = zones.refresh_zones(spark, small_tables)
    expected = valid_rows(checked_fact(both, dim, "first-run", CLOCK)).drop("source_run_id")
    first = facts.collect()
    assert Counter(first) == Counter(expected.collect())
    assert {r["pickup_hour"].year for r in first} == {2023, 2024}
    assert backfill.land_published(spark, raws, f"{root}/bronze") == 0
    again = backfill.backfill(spark, small_tables, root, "second-run", CLOCK).drop("source_run_id")
    assert Counter(again.collect()) == Counter(first)


def test_only_one_monthly_run_at_a_time(spark, small_tables):
    root = work_dir(spark, "test-monthly")
    with files.only_run(spark, root):
        with pytest.raises(RuntimeError, match="another run is active"):
            landing.ingest_previous_month(spark, small_tables, root, landing.LOGICAL_DATE)
    assert not files.exists(spark, f"{root}/bronze")
    rows = landing.ingest_previous_month(spark, small_tables, root, landing.LOGICAL_DATE).collect()
    assert sorted(r["trip_type"] for r in rows) == ["green", "yellow"]
    assert not files.exists(spark, f"{root}/_running")


def dying_in_last_stage(df):
    """The same rows, but every task fails while it writes."""
    return df.filter(F.when(F.rand(1) >= 0, F.raise_error(F.lit("write stopped"))).otherwise(F.lit(True)))


def test_stopped_rewrites_leave_the_earlier_rows(spark, small_tables):
    root = work_dir(spark, "test-silver")
    before = trips.build_silver_at(spark, small_tables, root).count()
    with pytest.raises(Exception, match="write stopped"):
        write_silver_year(dying_in_last_stage(common.silver(spark, small_tables)), root, 2024)
    assert read_silver(spark, root).count() == before > 0

    target = GoldTarget(path=f"{work_dir(spark, 'test-gold')}/fact")
    facts = gold.write_gold(spark, small_tables, target.path)
    before = facts.count()
    with pytest.raises(Exception, match="write stopped"):
        write_fact(dying_in_last_stage(facts), target)
    assert read_fact(spark, target).count() == before > 0
    # A later rewrite is not held up by the stopped one, and an append adds to it.
    some, rest = facts.filter("trip_type = 'green'"), facts.filter("trip_type = 'yellow'")
    write_fact(some, target)
    write_fact(rest, target, mode="append")
    assert read_fact(spark, target).exceptAll(facts).isEmpty()
    assert read_fact(spark, target).count() == before


@pytest.mark.parametrize("table_set", ["odd"])
def test_odd_tables_build_silver_without_repeated_keys(spark, data_dir, table_set):
    silver = common.silver(spark, os.path.join(data_dir, table_set))
    key = ["trip_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id",
           "total_amount"]
    assert silver.groupBy(*[F.col(k).cast("string") for k in key]).count().filter("count > 1").isEmpty()


def test_silver_partition_sizes_match_folders_on_disk(spark):
    from farebox.schemas import SILVER
    from farebox.sinks.silver_store import partition_sizes, year_path
    from farebox.sinks.versions import current_version

    def trip(i, trip_type, day):
        start = dt.datetime(2024, 1, day, 8, 0) + dt.timedelta(minutes=i)
        return (trip_type, 1, start, start + dt.timedelta(minutes=10), 1, None, 5, 6, None, None, None, 600,
                start.date())

    # A heavy yellow day (3rd), light days, and green only on 1 February (2024 is a leap year).
    rows = [trip(i, "yellow", 3) for i in range(300)] + [trip(i, "yellow", d) for i, d in enumerate([1, 1, 9])]
    rows += [("green", 2, dt.datetime(2024, 2, 1, 9), dt.datetime(2024, 2, 1, 9, 30), 1, None, 7, 8, None, None,
              None, 1800, dt.date(2024, 2, 1))]
    root = work_dir(spark, "test-silver-sizes")
    write_silver_year(spark.createDataFrame(rows, SILVER).repartition(3), root, 2024)
    got = {(r["trip_type"], r["pickup_date"]): r for r in partition_sizes(spark, root, 2024).collect()}
    assert len(got) == 2 * 366
    expected_rows = {}
    for r in rows:
        expected_rows[(r[0], r[12])] = expected_rows.get((r[0], r[12]), 0) + 1
    for key, row in got.items():
        year_folder = current_version(spark, year_path(root, 2024)).removeprefix("file:")
        folder = f"{year_folder}/trip_type={key[0]}/pickup_date={key[1].isoformat()}"
        parts = [f for f in os.listdir(folder) if f.endswith(".parquet")] if os.path.isdir(folder) else []
        size = sum(os.path.getsize(os.path.join(folder, f)) for f in parts)
        assert (row["rows"], row["files"], row["bytes"]) == (expected_rows.get(key, 0), len(parts), size)
        feed_total = sum(n for (feed, _), n in expected_rows.items() if feed == key[0])
        assert abs(row["share_of_feed"] - expected_rows.get(key, 0) / feed_total) < 1e-12


def test_fare_outliers_plan_reads_the_written_ranking_only(spark, small_tables, capsys):
    from farebox.catalog import reports

    # The ranking is written once while the plan is built; the returned plan
    # must read that copy and not plan Silver from the raw feeds again.
    reports.fare_per_mile_outliers(spark, small_tables).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    assert "yellow_trips" not in plan and "green_trips" not in plan
