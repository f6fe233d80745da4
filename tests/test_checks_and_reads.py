"""Table constraints, landing outcomes, the zone lookup and sorted reads, on small rows that the tests make up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from farebox.catalog import trips
from farebox.operators import constraints as C
from farebox.operators.dimension import ZoneParseError, parse_zones, zones_by_borough
from farebox.operators.serving import recent_hours, run_history, zone_history
from farebox.plans import jobs
from farebox.plans.landing import ingest_months, landing_summary
from farebox.session import work_dir
from farebox.sinks.ledger import Ledger
from farebox.sources.bronze import unit_path

HOUR = dt.datetime(2024, 5, 1, 10)
FACT = {
    "pickup_hour": HOUR, "pu_location_id": 7, "vendor_id": 1, "trip_type": "yellow", "trip_count": 3, "total_passengers": 4,
    "sum_fare_amount": Decimal("30.00"), "sum_tip_amount": Decimal("3.00"), "sum_trip_distance": Decimal("9.00"),
    "avg_trip_duration_s": 600.0, "source_run_id": "run-1",
}
FACT_TYPES = ("pickup_hour timestamp, pu_location_id smallint, vendor_id smallint, trip_type string, trip_count int, "
              "total_passengers int, sum_fare_amount decimal(22,2), sum_tip_amount decimal(22,2), sum_trip_distance decimal(24,2), "
              "avg_trip_duration_s double, source_run_id string")
RUN = {
    "run_id": "run-1", "dag_id": "dag", "task_id": "task", "job_name": "job", "started_at": HOUR, "finished_at": HOUR, "status": "success",
    "rows_in": 1, "rows_out": 1, "error_message": None, "created_at": HOUR,
}
RUN_TYPES = ("run_id string, dag_id string, task_id string, job_name string, started_at timestamp, finished_at timestamp, status string, "
             "rows_in bigint, rows_out bigint, error_message string, created_at timestamp")
ZONE = {"location_id": 7, "borough": "North", "zone": "Harbour", "service_zone": None, "created_at": HOUR}
ZONE_TYPES = "location_id int, borough string, zone string, service_zone string, created_at timestamp"
TABLES = {C.FACT: (FACT, FACT_TYPES), C.RUNS: (RUN, RUN_TYPES), C.DIM: (ZONE, ZONE_TYPES), C.ZONES_CSV: (ZONE, ZONE_TYPES)}


def with_changes(spark, table: str, changes: list[dict]):
    """A sound row, and one more for each set of changed values."""
    row, types = TABLES[table]
    return spark.createDataFrame([tuple((row | c).values()) for c in [{}, *changes]], types)


def violations(report) -> dict[tuple[str, str], int]:
    return {(r["table_name"], r["column_name"]): r["violations"] for r in report.collect()}


def test_each_missing_value_is_counted_once(spark):
    planted = {t: [{c: None} for c in C.NOT_NULL[t]] for t in (C.FACT, C.DIM, C.RUNS)}
    got = violations(C.not_null_report({t: with_changes(spark, t, rows) for t, rows in planted.items()}))
    assert got == {(t, c): 1 for t in planted for c in C.NOT_NULL[t]}
    # Columns that may be empty aren't listed.
    assert (C.RUNS, "finished_at") not in got and (C.DIM, "service_zone") not in got


def test_each_value_out_of_its_domain_is_counted_once(spark):
    broken = {
        C.FACT: [{"trip_count": -1}, {"total_passengers": -1}, {"avg_trip_duration_s": -0.5}],
        C.RUNS: [{"rows_in": -1}, {"rows_out": -1}, {"status": "done"}, {"rows_in": None}, {"rows_in": 0}, {"status": "running"}],
    }
    got = violations(C.domain_report({t: with_changes(spark, t, rows) for t, rows in broken.items()}))
    assert got == {(C.FACT, c): 1 for c in ("trip_count", "total_passengers", "avg_trip_duration_s")} | {
        (C.RUNS, c): 1 for c in ("rows_in", "rows_out", "status")}


def test_values_are_wide_only_beyond_their_width(spark):
    sums = {"sum_fare_amount": 10, "sum_tip_amount": 10, "sum_trip_distance": 12}
    texts = {C.FACT: {"trip_type": 10, "source_run_id": 64}, C.ZONES_CSV: {"borough": 50, "zone": 100, "service_zone": 50},
             C.RUNS: {"run_id": 64, "dag_id": 100, "task_id": 100, "job_name": 100, "status": 20}}
    rows = {t: [{c: "é" * (w + more)} for c, w in columns.items() for more in (0, 1)] for t, columns in texts.items()}
    rows[C.FACT] += [{c: Decimal(10) ** digits - more} for c, digits in sums.items() for more in (Decimal("0.01"), 0)]
    rows[C.FACT] += [{"avg_trip_duration_s": 99_999_999.0}, {"avg_trip_duration_s": 100_000_000.0}]
    got = violations(C.width_report({t: with_changes(spark, t, r) for t, r in rows.items()}))
    assert got == {(t, c): 1 for t, columns in texts.items() for c in columns} | {(C.FACT, c): 1 for c in (*sums, "avg_trip_duration_s")}


def test_repeated_keys_are_listed_with_their_count(spark):
    tables = {
        C.FACT: with_changes(spark, C.FACT, [{}, {"trip_count": 9}, {"vendor_id": None}, {"vendor_id": None}, {"pu_location_id": 8}]),
        C.RUNS: with_changes(spark, C.RUNS, [{"run_id": "run-2"}]),
        C.ZONES_CSV: with_changes(spark, C.ZONES_CSV, [{"zone": "other"}]),
    }
    got = {(r["table_name"], r["key_value"]): r["occurrences"] for r in C.primary_key_report(tables).collect()}
    assert got == {(C.FACT, "2024-05-01 10:00:00|7|1|yellow"): 3, (C.FACT, "2024-05-01 10:00:00|7||yellow"): 2, (C.ZONES_CSV, "7"): 2}


def landing_input(spark):
    """Two published months; January has landed, March was never published."""
    raw = spark.createDataFrame(
        [(dt.datetime(2024, m, 3), 2024, m) for m in (1, 2, 2)], "tpep_pickup_datetime timestamp_ntz, year int, month int")
    listing = spark.createDataFrame([(unit_path("bucket", "yellow", 2024, 1),), (unit_path("bucket", "yellow", 2024, 3) + ".tmp",)], "path string")
    return {"yellow": raw}, listing


def test_landing_reports_skipped_uploaded_and_failed_months(spark):
    raws, listing = landing_input(spark)
    root = work_dir(spark, "test-landing")
    report = ingest_months(spark, raws, listing, root, "2024-01", "2024-03", ("yellow",))
    assert {(r["month"], r["status"], r["rows_landed"]) for r in report.units.collect()} == {
        (1, "skipped", 0), (2, "uploaded", 2), (3, "failed", 0)}
    assert landing_summary(report.units).first().asDict() == {
        "planned": 3, "uploaded": 1, "skipped": 1, "failed": 1, "rows_uploaded": 2}
    assert spark.read.parquet(unit_path(root, "yellow", 2024, 2)).count() == 2


def test_a_failed_month_fails_the_landing_job_after_the_others(spark):
    raws, listing = landing_input(spark)
    root = work_dir(spark, "test-landing-job")
    ledger = Ledger(spark, f"{root}/ledger")
    with pytest.raises(RuntimeError, match="1 of 3 units failed"):
        jobs.run_ingest_months(spark, raws, listing, root, "2024-01", "2024-03", ledger, "ingest-1", feeds=("yellow",))
    assert spark.read.parquet(unit_path(root, "yellow", 2024, 2)).count() == 2
    jobs.run_ingest_months(spark, raws, listing, root, "2024-01", "2024-02", ledger, "ingest-2", feeds=("yellow",))
    assert {(r["run_id"], r["status"]) for r in ledger.read().collect()} == {("ingest-1", "failed"), ("ingest-2", "success")}


def test_zone_lookup_is_read_by_header_and_kept_as_it_is(spark):
    text = spark.createDataFrame([("N/A", " Harbour ", "7", 1), (None, "", "8", 2)], "Borough string, Zone string, LocationID string, row_no int")
    assert [tuple(r) for r in parse_zones(text).orderBy("row_no").collect()] == [(1, 7, "N/A", " Harbour ", ""), (2, 8, None, "", "")]
    with pytest.raises(ZoneParseError, match="7b"):
        parse_zones(text.replace("8", "7b"))


def test_zones_of_a_borough_match_exactly(spark):
    zones = with_changes(spark, C.DIM, [{"location_id": 8, "borough": "north"}, {"location_id": 9, "borough": "North "}, {"location_id": 10}])
    assert sorted(r["location_id"] for r in zones_by_borough(zones, "North").collect()) == [7, 10]
    assert zones_by_borough(zones, "Nowhere").collect() == []


def test_recent_hours_end_before_now_and_come_newest_first(spark):
    hours = [HOUR + dt.timedelta(hours=h) for h in (-5, -4, -1, 0)]
    facts = with_changes(spark, C.FACT, [{"pickup_hour": h} for h in hours[:3]])
    got = [r["pickup_hour"] for r in recent_hours(facts, HOUR, dt.timedelta(hours=4)).collect()]
    assert got == [hours[2], hours[1]]


def test_history_of_a_zone_takes_all_ids_of_its_name(spark):
    zones = with_changes(spark, C.DIM, [{"location_id": 8}, {"location_id": 9, "zone": "harbour"}])
    later = HOUR + dt.timedelta(hours=1)
    facts = with_changes(spark, C.FACT, [{"pu_location_id": 8, "pickup_hour": later}, {"pu_location_id": 9},
                                         {"pickup_hour": HOUR + dt.timedelta(hours=2)}, {"pickup_hour": HOUR - dt.timedelta(hours=1)}])
    got = zone_history(facts, zones, "Harbour", HOUR, HOUR + dt.timedelta(hours=2)).collect()
    assert [(r["pickup_hour"], r["pu_location_id"]) for r in got] == [(later, 8), (HOUR, 7)]
    assert zone_history(facts, zones, "Nowhere", HOUR, later).collect() == []


def test_run_history_breaks_ties_by_run_id(spark):
    runs = with_changes(spark, C.RUNS, [{"run_id": "run-0"}, {"run_id": "run-9", "started_at": HOUR + dt.timedelta(1)}, {"dag_id": "other"}])
    assert [r["run_id"] for r in run_history(runs, "dag").collect()] == ["run-9", "run-0", "run-1"]
    assert [r["run_id"] for r in run_history(runs, "dag", 1).collect()] == ["run-9"]


def test_rows_of_each_stage_agree_with_the_layers(spark, small_tables):
    got = {r["stage"]: r["row_count"] for r in trips.stage_row_counts(spark, small_tables).collect()}
    silver = trips.dedup(spark, small_tables)
    assert got["silver_out"] == got["gold_in"] == silver.count()
    assert got["gold_out"] == silver.selectExpr("date_trunc('hour', pickup_datetime)", "pu_location_id", "vendor_id", "trip_type").distinct().count()
    assert got["yellow_read"] == trips.scan_raw_yellow(spark, small_tables).count()
