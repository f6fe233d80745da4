"""Checks of monthly files before they are loaded, and of the layers afterwards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.catalog.common import CLEAN_TRIPS_SQL, CLOCK, CONFORMED_TRIPS_SQL, RULES_SQL, RUN_ID, YEAR, raw_feeds, table
from farebox.catalog.planning import EARLIER_FEEDS
from farebox.operators.conform import FEEDS, conform
from farebox.operators.file_accounts import file_checks, row_outcomes
from farebox.plans import jobs
from farebox.plans.landing import land_units
from farebox.plans.silver import clean_trips, file_year_rows
from farebox.session import materialize, work_dir
from farebox.sinks.gold_store import GoldTarget, read_fact
from farebox.sinks.ledger import Ledger
from farebox.sinks.silver_store import read_silver
from farebox.sources.bronze import canonical_raw


def gate_monthly_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the files of two years that pass their checks, set the others aside, and report every file.

    Files land unchanged below ``root``, in ``bronze`` or in ``held-back``.  A file without
    a column that Silver needs has no usable row, so it is held back.
    """
    root = root or work_dir(spark, "gate")
    published = [raw_feeds(spark, tables_dir), {feed: table(spark, tables_dir, name) for feed, name in EARLIER_FEEDS.items()}]
    trips = [conform(canonical_raw(raw, feed, ("year", "month")), FEEDS[feed], ("year", "month")) for raws in published for feed, raw in raws.items()]
    report = materialize(file_checks(reduce(DataFrame.unionByName, trips)), "file-checks")
    # One row per file.
    files = report.select("trip_type", "year", "month", (F.size("failed_checks") == 0).alias("passed")).collect()
    for raws in published:
        years = {(feed, r["year"]) for feed, raw in raws.items() for r in raw.select("year").distinct().collect()}
        for folder, passed in (("bronze", True), ("held-back", False)):
            units = [(f["trip_type"], f["year"], f["month"]) for f in files if f["passed"] == passed and (f["trip_type"], f["year"]) in years]
            failed = [r for r in land_units(raws, units, f"{root}/{folder}") if r.status == "failed"]
            if failed:
                raise RuntimeError(f"{len(failed)} files could not be copied, the first because of: {failed[0].error}")
    return report


def account_for_every_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Silver and Gold, then tell for each monthly file what became of its rows.

    Fails when the accounts and the stored layers differ in their totals.
    """
    root, raws = work_dir(spark, "accounts"), raw_feeds(spark, tables_dir)
    jobs.run_build_silver(spark, raws, f"{root}/silver", YEAR)
    silver, target = read_silver(spark, f"{root}/silver"), GoldTarget(path=f"{root}/fact_trips_hourly")
    jobs.run_build_gold(spark, silver, table(spark, tables_dir, "dim_location"), target, Ledger(spark, f"{root}/ledger"), RUN_ID, CLOCK)
    facts = read_fact(spark, target)
    conformed = reduce(DataFrame.unionByName, [conform(file_year_rows(raw, YEAR), FEEDS[feed], ("month",)) for feed, raw in raws.items()])
    accounts = materialize(row_outcomes(conformed, clean_trips(raws, YEAR, ("month",)), facts, YEAR), "accounts")
    counted = accounts.agg(F.coalesce(F.sum("silver_trips"), F.lit(0)), F.coalesce(F.sum("gold_trips"), F.lit(0))).first()
    stored = silver.count(), facts.agg(F.coalesce(F.sum("trip_count"), F.lit(0))).first()[0]
    if tuple(counted) != stored:
        raise RuntimeError(f"the files account for {tuple(counted)} trips in Silver and Gold, which hold {stored}")
    return accounts


# Reference SQL (DuckDB over the input tables).  An hour whose tips are all missing has no total of them, which Gold requires.
_ALL_FILES_SQL = CONFORMED_TRIPS_SQL.replace(f"WHERE year = {YEAR}", "")
_USABLE_SQL = " AND ".join(f"coalesce(({rule}), false)" for name, rule in RULES_SQL.items() if name != "year")
FILE_CHECKS_SQL = f"""
WITH c AS ({_ALL_FILES_SQL} UNION ALL {_ALL_FILES_SQL.replace("_trips", "_trips_2023")}),
f AS (SELECT trip_type, year, month, count(*) AS n, count(*) FILTER (WHERE {_USABLE_SQL} AND year(pickup_datetime) = year) / count(*) AS share FROM c GROUP BY ALL),
t AS (SELECT *, median(n) OVER (PARTITION BY trip_type ORDER BY year, month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS typical FROM f)
SELECT trip_type, year, month, n, share, typical, list_filter(
  [CASE WHEN n < typical / 2 OR n > typical * 2 THEN 'rows' END, CASE WHEN share < 0.8 THEN 'usable' END], lambda x: x IS NOT NULL) FROM t
"""
ROW_ACCOUNTS_SQL = f"""
WITH r AS (SELECT trip_type, year, month, count(*) AS n FROM ({CONFORMED_TRIPS_SQL}) c GROUP BY ALL),
p AS (SELECT trip_type, month, count(*) AS n FROM ({CLEAN_TRIPS_SQL}) c GROUP BY ALL),
s AS (SELECT *, date_trunc('hour', pickup_datetime) AS hour FROM ({CLEAN_TRIPS_SQL}) c
  QUALIFY row_number() OVER (
    PARTITION BY trip_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, total_amount
    ORDER BY passenger_count NULLS LAST, trip_distance NULLS LAST, fare_amount NULLS LAST, tip_amount NULLS LAST, month) = 1),
g AS (SELECT *, vendor_id IS NOT NULL AND pu_location_id IN (SELECT location_id FROM dim_location)
  AND count(tip_amount) OVER (PARTITION BY hour, pu_location_id, vendor_id, trip_type) > 0 AS gold FROM s),
k AS (SELECT trip_type, month, count(*) AS n, count(*) FILTER (WHERE gold) AS gold FROM g GROUP BY ALL)
SELECT r.trip_type, r.year, r.month, r.n, r.n - coalesce(p.n, 0), coalesce(p.n, 0) - coalesce(k.n, 0), coalesce(k.n, 0), coalesce(k.gold, 0), coalesce(k.n - k.gold, 0)
FROM r LEFT JOIN p USING (trip_type, month) LEFT JOIN k USING (trip_type, month)
"""
