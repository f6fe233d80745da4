"""Each catalog query against an independent SQL statement of what it returns.

The SQL runs in DuckDB over the same Parquet tables, so the check does not share
any code path with the Spark plan. Both the small scale-factor tables and the
odd tables (nulls, repeated rows, repeated keys) are used.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duckdb_rows
from farebox.catalog import audits, common, demand, gold, landing, ledger, planning, reports, republished, streams, trips, vehicles

CASES = {
    "conform_yellow": (trips.conform_yellow, trips.CONFORMED_YELLOW_SQL),
    "conform_green": (trips.conform_green, trips.CONFORMED_GREEN_SQL),
    "union_feeds": (trips.union_all_feeds, trips.UNION_FEEDS_SQL),
    "derive_duration": (trips.derive_duration, trips.TRIPS_WITH_DURATION_SQL),
    "derive_pickup_date": (trips.derive_pickup_date, trips.TRIPS_WITH_PICKUP_DATE_SQL),
    "filter_times_present": (trips.filter_times_present, trips.TRIPS_PASSING_RULE_SQL["times_present"]),
    "filter_time_order": (trips.filter_time_order, trips.TRIPS_PASSING_RULE_SQL["time_order"]),
    "filter_year": (trips.filter_year, trips.TRIPS_PASSING_RULE_SQL["year"]),
    "filter_passengers": (trips.filter_passengers, trips.TRIPS_PASSING_RULE_SQL["passengers"]),
    "filter_distance": (trips.filter_distance, trips.TRIPS_PASSING_RULE_SQL["distance"]),
    "filter_fare": (trips.filter_fare, trips.TRIPS_PASSING_RULE_SQL["fare"]),
    "filter_total": (trips.filter_total, trips.TRIPS_PASSING_RULE_SQL["total"]),
    "filter_locations": (trips.filter_locations, trips.TRIPS_PASSING_RULE_SQL["locations"]),
    "filter_duration": (trips.filter_duration, trips.TRIPS_PASSING_RULE_SQL["duration"]),
    "quality_rule_rejects": (trips.quality_rule_rejects, trips.REJECTS_PER_RULE_SQL),
    "dedup_trips": (trips.dedup, common.SILVER_TRIPS_SQL),
    "silver_projection": (trips.silver_columns, common.SILVER_TRIPS_SQL),
    "build_silver": (trips.build_silver, common.SILVER_TRIPS_SQL),
    "scan_silver": (trips.scan_silver, common.SILVER_TRIPS_SQL),
    "scan_raw_feed": (trips.scan_raw_yellow, trips.RAW_YELLOW_2024_SQL),
    "hourly_rollup": (gold.hourly, gold.HOURLY_FACTS_SQL),
    "gold_rebuild_diff": (gold.gold_rebuild_diff, gold.GOLD_REBUILD_DIFF_SQL),
    "stamp_run_id": (gold.stamp_run, gold.STAMPED_FACTS_SQL),
    "coerce_gold_types": (gold.coerce_types, gold.COERCED_FACTS_SQL),
    "stamp_created_at": (gold.stamp_created, gold.FACTS_WITH_CREATED_AT_SQL),
    "check_foreign_key": (gold.check_foreign_key, gold.FACTS_WITHOUT_ZONE_SQL),
    "missing_partitions": (landing.missing_partitions, landing.UNLANDED_UNITS_SQL),
    "failed_run_report": (ledger.failed_run_report, ledger.RUN_OUTCOMES_SQL),
    "latest_success_per_job": (ledger.latest_success_per_job, ledger.LATEST_SUCCESS_SQL),
    "run_duration_stats": (ledger.run_duration_stats, ledger.RUN_SECONDS_SQL),
    "run_history": (ledger.run_history, ledger.LATEST_QUARTERLY_RUNS_SQL),
    "late_rows_by_file_month": (reports.late_rows_by_file_month, reports.LATE_ROWS_SQL),
    "duplicate_rate_by_file_month": (reports.duplicate_rate_by_file_month, reports.COPY_RATE_SQL),
    "cross_file_repeats": (reports.cross_file_repeats, reports.CROSS_FILE_REPEATS_SQL),
    "top_pickup_zones_per_day": (reports.top_pickup_zones_per_day, reports.TOP_ZONES_PER_DAY_SQL),
    "hour_of_week_profile": (reports.hour_of_week_profile, reports.HOUR_OF_WEEK_SQL),
    "tip_rate_by_zone": (reports.tip_rate_by_zone, reports.TIP_RATE_SQL),
    "vendor_share_monthly": (reports.vendor_share_monthly, reports.VENDOR_SHARE_SQL),
    "top_routes": (reports.top_routes, reports.TOP_ROUTES_SQL),
    "avg_speed_by_zone_hour": (reports.avg_speed_by_zone_hour, reports.SPEED_SQL),
    "fare_per_mile_outliers": (reports.fare_per_mile_outliers, reports.FARE_PER_MILE_OUTLIERS_SQL),
    "rolling_zone_features": (reports.rolling_zone_features, reports.ROLLING_FEATURES_SQL),
    "route_fare_drift_monthly": (planning.route_fare_drift_monthly, planning.ROUTE_FARE_DRIFT_SQL),
    "zone_idle_hours": (planning.zone_idle_hours, planning.ZONE_IDLE_HOURS_SQL),
    "zone_year_over_year": (planning.zone_year_over_year, planning.ZONE_YEAR_OVER_YEAR_SQL),
    "vehicle_balance_by_zone_hour": (planning.vehicle_balance_by_zone_hour, planning.VEHICLE_BALANCE_SQL),
    "peak_trips_under_way": (planning.peak_trips_under_way, planning.PEAK_TRIPS_SQL),
    "gate_monthly_files": (audits.gate_monthly_files, audits.FILE_CHECKS_SQL),
    "account_for_every_row": (audits.account_for_every_row, audits.ROW_ACCOUNTS_SQL),
    "concurrent_runs_audit": (ledger.concurrent_runs_audit, ledger.CONCURRENT_RUNS_SQL),
    "apply_republished_months": (republished.apply_republished_months, republished.TRIP_CHANGES_SQL),
    "republished_file_diff": (republished.republished_file_diff, republished.RAW_COPIES_SQL),
    "poolable_trips": (vehicles.poolable_trips, vehicles.POOLABLE_TRIPS_SQL),
    "zone_spells": (vehicles.zone_spells, vehicles.ZONE_SPELLS_SQL),
    "trip_sessions_by_zone": (streams.trip_sessions_by_zone, vehicles.ZONE_SPELLS_SQL),
    "wait_since_last_dropoff": (vehicles.wait_since_last_dropoff, vehicles.LAST_DROPOFF_SQL),
    "files_changed_during_runs": (ledger.files_changed_during_runs, ledger.FILES_DURING_BUILDS_SQL),
    "zones_that_peak_together": (demand.zones_that_peak_together, demand.COMMON_PEAKS_SQL),
    "dense_hourly_series": (reports.dense_hourly_series, reports.DENSE_SERIES_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, table_set, name):
    query, sql = CASES[name]
    tables = os.path.join(data_dir, table_set)
    result = query(spark, tables)
    got = result.collect()
    want = duckdb_rows(tables, sql)
    assert len(result.columns) == len(want[0]) if want else True
    assert_same_rows(got, want)
