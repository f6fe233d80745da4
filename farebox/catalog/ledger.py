"""Run-ledger jobs: appending runs, wrapping jobs, and ledger reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farebox.catalog.common import CLOCK, YEAR, raw_feeds, table
from farebox.operators import ledger_reports
from farebox.operators.overlap import concurrent_runs
from farebox.operators.serving import run_history as history
from farebox.plans import jobs
from farebox.plans.landing import bronze_listing, ingest_months
from farebox.plans.zones import publish_refresh
from farebox.session import work_dir
from farebox.sinks.gold_store import GoldTarget
from farebox.sinks.ledger import Ledger, RunRecord
from farebox.sinks.silver_store import read_silver
from farebox.sources.tables import table_path
from farebox.sources.zones import read_zone_table_text

# DAG listed by the catalogue's run_history, and how many of its latest runs.
HISTORY_DAG = "quarterly_aggregate"
HISTORY_K = 10
# Job that reads Bronze and builds Silver.
SILVER_JOB = "bronze_to_silver"


def append_run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one failed run to a ledger whose history is the given runs; returns the ledger."""
    base = work_dir(spark, "ledger")
    ledger = Ledger(spark, f"{base}/pipeline_run", history=table(spark, tables_dir, "pipeline_runs"))
    record = RunRecord(
        run_id="manual-ledger-append-0001",
        dag_id="manual",
        task_id="silver_to_gold",
        job_name="silver_to_gold",
        started_at=dt.datetime(2025, 1, 1, 5, 0, 0),
        finished_at=dt.datetime(2025, 1, 1, 5, 30, 0),
        status="failed",
        rows_in=1000,
        rows_out=900,
        error="Job aborted: " + "x" * 700,
    )
    ledger.append(record, CLOCK)
    return ledger.read()


def run_ledger_for_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run landing, zone refresh, Silver and Gold, each appending one final ledger row.

    Returns the rows the four attempts appended.  A failed job is recorded
    and the jobs that do not depend on it still run; Gold runs only when both
    the zone refresh and Silver succeeded.
    """
    base = work_dir(spark, "jobs")
    ledger = Ledger(spark, f"{base}/pipeline_run", history=table(spark, tables_dir, "pipeline_runs"))
    raws = raw_feeds(spark, tables_dir)
    stamp = CLOCK.strftime("%Y%m%dT%H%M%S")
    done: dict[str, object] = {}

    def attempt(name: str, run_id: str, task_id: str, job_name: str, body) -> None:
        try:
            with jobs.recorded_run(ledger, run_id, "monthly_ingest", task_id, job_name) as counts:
                done[name] = body(counts)
        except Exception:  # recorded as a failed run; independent jobs go on
            done[name] = None

    def land(c):
        listing = table(spark, tables_dir, "bronze_files").select("path").unionByName(
            bronze_listing(spark, f"{base}/bronze").select("path"))
        report = ingest_months(spark, raws, listing, f"{base}/bronze", f"{YEAR}-01", f"{YEAR}-12")
        c.rows_in, c.rows_out = report.planned, report.rows_uploaded
        report.raise_on_failure()
        return report

    def zones(c):
        zone_text = read_zone_table_text(spark, table_path(tables_dir, "taxi_zones"))
        refresh = publish_refresh(zone_text, table(spark, tables_dir, "dim_location"), CLOCK, f"{base}/dim_location")
        c.rows_in, c.rows_out = zone_text.count(), refresh.rows
        return refresh

    def build(c):
        run = jobs.run_build_silver(spark, raws, f"{base}/silver", YEAR)
        c.rows_in, c.rows_out = sum(run.rows_read.values()), run.rows_written
        return run

    attempt("ingest", f"ingest-{stamp}", "ingest_tlc", "ingest", land)
    attempt("zones", f"zones-{stamp}", "ensure_dim_location", "load_dim_location", zones)
    attempt("silver", f"silver-{stamp}", "run_bronze_to_silver", "bronze_to_silver", build)
    if done.get("zones") is not None and done.get("silver") is not None:
        jobs.run_build_gold(
            spark, read_silver(spark, f"{base}/silver"), spark.read.parquet(done["zones"].path),
            GoldTarget(path=f"{base}/fact_trips_hourly"), ledger, f"gold-{stamp}", CLOCK,
            dag_id="quarterly_aggregate", task_id="run_silver_to_gold",
        )
    return ledger.appended()


def failed_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly run outcomes per DAG with the failure rate."""
    return ledger_reports.failed_run_report(table(spark, tables_dir, "pipeline_runs"))


def latest_success_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest successful run of each job."""
    return ledger_reports.latest_success_per_job(table(spark, tables_dir, "pipeline_runs"))


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time statistics per DAG and status for finished runs."""
    return ledger_reports.run_duration_stats(table(spark, tables_dir, "pipeline_runs"))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest ten runs of the quarterly aggregation DAG, newest first."""
    return history(table(spark, tables_dir, "pipeline_runs"), HISTORY_DAG, HISTORY_K)


def concurrent_runs_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of one DAG that were active at the same time, which its schedule forbids."""
    return concurrent_runs(table(spark, tables_dir, "pipeline_runs"))


def files_changed_during_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze files with the Silver builds that ran while they changed, and the next good build after."""
    changed = table(spark, tables_dir, "bronze_files").select("path", "modified_at")
    return ledger_reports.files_during_runs(changed, table(spark, tables_dir, "pipeline_runs"), SILVER_JOB)


# Reference SQL (DuckDB over the input tables) for the ledger reports.  Ledger
# times are UTC instants.
RUN_OUTCOMES_SQL = """
SELECT dag_id, CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month_start,
       count(*) AS runs, count_if(status = 'failed') AS failed, count_if(status = 'success') AS succeeded,
       count_if(status = 'running') AS running, count_if(status = 'failed') / count(*) AS failure_rate
FROM pipeline_runs GROUP BY ALL
"""
LATEST_SUCCESS_SQL = """
SELECT job_name, run_id, dag_id, finished_at, rows_out FROM (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY finished_at DESC NULLS LAST, run_id DESC) AS k
  FROM pipeline_runs WHERE status = 'success') WHERE k = 1
"""
RUN_SECONDS_SQL = """
SELECT dag_id, status, count(*) AS runs,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS avg_seconds,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS max_seconds
FROM pipeline_runs WHERE finished_at IS NOT NULL GROUP BY ALL
"""
LATEST_QUARTERLY_RUNS_SQL = f"""
SELECT * FROM pipeline_runs WHERE dag_id = '{HISTORY_DAG}' ORDER BY started_at DESC, run_id ASC LIMIT {HISTORY_K}
"""
CONCURRENT_RUNS_SQL = """
WITH r AS (SELECT dag_id, started_at AS a, finished_at AS b FROM pipeline_runs WHERE finished_at > started_at),
t AS (SELECT DISTINCT dag_id, unnest([a, b]) AS instant FROM r),
steps AS (SELECT dag_id, instant, lead(instant) OVER (PARTITION BY dag_id ORDER BY instant) AS until FROM t),
levels AS (SELECT s.dag_id, s.instant, s.until, count(r.a) AS n
           FROM steps s LEFT JOIN r ON r.dag_id = s.dag_id AND r.a <= s.instant AND s.instant < r.b GROUP BY ALL),
peaks AS (SELECT dag_id, max(n) AS peak, arg_min(instant, (-n, instant)) AS peak_from,
                 coalesce(sum(epoch_us(until) - epoch_us(instant)) FILTER (n > 1), 0) / 1e6 AS secs FROM levels GROUP BY ALL)
SELECT dag_id, count(*) AS runs, count_if(finished_at IS NULL) AS unfinished_runs, coalesce(any_value(peak), 0) AS peak_runs,
       any_value(peak_from) AS peak_from, coalesce(any_value(secs), 0) AS overlap_seconds
FROM pipeline_runs LEFT JOIN peaks USING (dag_id) GROUP BY dag_id
"""
FILES_DURING_BUILDS_SQL = f"""
WITH r AS (SELECT * FROM pipeline_runs WHERE job_name = '{SILVER_JOB}')
SELECT path, modified_at,
       coalesce((SELECT list(run_id ORDER BY run_id) FROM r WHERE started_at <= modified_at AND modified_at < finished_at), []),
       (SELECT arg_min(run_id, (started_at, run_id)) FROM r WHERE status = 'success' AND started_at >= modified_at)
FROM bronze_files
"""
