"""Gold-side jobs: the hourly fact, its stamps and checks, the Gold build and serving reads."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.catalog.common import CLOCK, RUN_ID, SILVER_TRIPS_SQL, YEAR, raw_feeds, silver, stamped_fact, table
from farebox.catalog.zones import refreshed_zones
from farebox.operators import constraints as C
from farebox.operators.aggregate import coerce_gold_types, hourly_diff, hourly_rollup, stamp_created_at, stamp_run_id
from farebox.operators.serving import recent_hours as recent, zone_history as history
from farebox.plans import jobs
from farebox.plans.silver import build_silver
from farebox.session import work_dir
from farebox.sinks.gold_store import GoldTarget, read_fact
from farebox.sinks.ledger import Ledger
from farebox.sources.zones import read_zone_table_text
from farebox.operators.dimension import parse_zones
from farebox.sources.tables import table_path


# Zone name served by the catalogue's zone_history.
HISTORY_ZONE = "Quinmore Village"


def hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trips rolled up per pickup hour, zone, vendor and feed."""
    return hourly_rollup(silver(spark, tables_dir))


def gold_rebuild_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly facts that landing the latest file month of 2024 added, removed or changed.

    The earlier build is Gold from the feed files of the months before the
    latest one; the later build is Gold from every file of the year.  Late
    rows in the newest files change hours of earlier months too, and this
    report shows each such grain with its measures before and after.
    """
    raws = raw_feeds(spark, tables_dir)
    latest = latest_file_month(raws, YEAR)
    earlier = {feed: raw.filter(F.col("month") < latest) for feed, raw in raws.items()}
    return hourly_diff(hourly_rollup(build_silver(earlier, YEAR)), hourly_rollup(build_silver(raws, YEAR)))


def latest_file_month(raws: dict[str, DataFrame], year: int) -> int:
    """The last file month of ``year`` across the feeds (0 when none): a one-row aggregate."""
    months = [raw.filter(F.col("year") == year).select("month") for raw in raws.values()]
    found = reduce(DataFrame.unionByName, months).agg(F.max("month")).first()[0]
    return int(found) if found is not None else 0


def stamp_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly facts with the producing run's id, in fact column order."""
    return stamp_run_id(hourly(spark, tables_dir), RUN_ID)


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly facts narrowed to the fact table's declared precisions."""
    return coerce_gold_types(stamped_fact(spark, tables_dir))


def stamp_created(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coerced hourly facts with the run's insertion time."""
    return stamp_created_at(coerce_types(spark, tables_dir), CLOCK)


def _zones_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_zones(read_zone_table_text(spark, table_path(tables_dir, "taxi_zones")))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per NOT NULL column of the fact, the zone dimension and the run ledger."""
    return C.not_null_report({
        C.FACT: stamped_fact(spark, tables_dir),
        C.DIM: table(spark, tables_dir, "dim_location"),
        C.RUNS: table(spark, tables_dir, "pipeline_runs"),
    })


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values breaking the CHECK rules of the fact and the run ledger."""
    return C.domain_report({
        C.FACT: stamped_fact(spark, tables_dir),
        C.RUNS: table(spark, tables_dir, "pipeline_runs"),
    })


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated key values of the fact grain, the zone lookup and the run ledger."""
    return C.primary_key_report({
        C.FACT: stamped_fact(spark, tables_dir),
        C.ZONES_CSV: _zones_csv(spark, tables_dir),
        C.RUNS: table(spark, tables_dir, "pipeline_runs"),
    })


def check_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values wider than declared in the fact, the uncut zone lookup and the run ledger."""
    return C.width_report({
        C.FACT: stamped_fact(spark, tables_dir),
        C.ZONES_CSV: _zones_csv(spark, tables_dir),
        C.RUNS: table(spark, tables_dir, "pipeline_runs"),
    })


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose pickup zone is not in the zone dimension."""
    return C.orphan_facts(stamped_fact(spark, tables_dir), table(spark, tables_dir, "dim_location"))


def _gold(spark: SparkSession, tables_dir: str, **kwargs) -> tuple[GoldTarget, jobs.GoldRun, Ledger]:
    base = work_dir(spark, "gold")
    target = GoldTarget(path=f"{base}/fact_trips_hourly")
    ledger = Ledger(spark, f"{base}/pipeline_run", history=kwargs.pop("history", None))
    run = jobs.run_build_gold(
        spark, silver(spark, tables_dir), table(spark, tables_dir, "dim_location"), target, ledger,
        kwargs.pop("run_id", RUN_ID), CLOCK, quarantine_path=f"{base}/fact_quarantine", **kwargs,
    )
    return target, run, ledger


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild, check and write the hourly fact; returns the rows written."""
    target, _, _ = _gold(spark, tables_dir)
    return read_fact(spark, target)


def write_gold(spark: SparkSession, tables_dir: str, target_path: str, mode: str = "overwrite") -> DataFrame:
    """Write build_gold's rows into the fact table at ``target_path``; returns the table afterwards.

    ``overwrite`` replaces the table's rows and keeps its definition; ``append``
    adds the new rows to the earlier ones.  A rejected write leaves the earlier
    rows as they were.
    """
    target = GoldTarget(path=target_path)
    ledger = Ledger(spark, work_dir(spark, "gold-ledger"))
    jobs.run_build_gold(spark, silver(spark, tables_dir), table(spark, tables_dir, "dim_location"), target,
                        ledger, RUN_ID, CLOCK, mode=mode)
    return read_fact(spark, target)


def quarterly_gold_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict scheduled rebuild; returns the ledger row the attempt appended."""
    dag_run = "scheduled__2025-01-01T06:00:00+00:00"
    run_id = f"airflow-{dag_run}"
    history = table(spark, tables_dir, "pipeline_runs")
    _, run, ledger = _gold(
        spark, tables_dir, run_id=run_id, history=history, dag_id="quarterly_aggregate",
        task_id="run_silver_to_gold", job_name="silver_to_gold", strict=True,
    )
    return ledger.appended().filter(F.col("run_id") == run_id).select(
        "run_id", "dag_id", "task_id", "job_name", "status", "rows_in", "rows_out", "error_message"
    )


def _gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, _, _ = _gold(spark, tables_dir)
    return read_fact(spark, target)


def recent_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of the 90 days before 2025-01-01, newest hour first."""
    return recent(_gold_rows(spark, tables_dir), as_of=dt.datetime(2025, 1, 1), window=dt.timedelta(days=90))


def zone_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All facts of the zone named 'Quinmore Village' in the first quarter of 2024, newest first."""
    return history(
        _gold_rows(spark, tables_dir), refreshed_zones(spark, tables_dir), HISTORY_ZONE,
        dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1),
    )


# Reference SQL (DuckDB over the input tables) for the hourly fact and its stamps.
def _hourly_sql(silver_sql: str) -> str:
    return f"""
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, pu_location_id, vendor_id, trip_type,
       TRY_CAST(count(*) AS INTEGER) AS trip_count,
       TRY_CAST(sum(passenger_count) AS INTEGER) AS total_passengers,
       sum(fare_amount) AS sum_fare_amount, sum(tip_amount) AS sum_tip_amount,
       sum(trip_distance) AS sum_trip_distance, avg(trip_duration_s) AS avg_trip_duration_s
FROM ({silver_sql}) s
GROUP BY ALL
"""


HOURLY_FACTS_SQL = _hourly_sql(SILVER_TRIPS_SQL)
STAMPED_FACTS_SQL = f"SELECT *, '{RUN_ID}' AS source_run_id FROM ({HOURLY_FACTS_SQL}) h"
COERCED_FACTS_SQL = f"""
SELECT pickup_hour, pu_location_id, vendor_id, trip_type, trip_count, total_passengers,
       TRY_CAST(sum_fare_amount AS DECIMAL(12,2)) AS sum_fare_amount,
       TRY_CAST(sum_tip_amount AS DECIMAL(12,2)) AS sum_tip_amount,
       TRY_CAST(sum_trip_distance AS DECIMAL(14,2)) AS sum_trip_distance,
       TRY_CAST(CAST(avg_trip_duration_s AS VARCHAR) AS DECIMAL(10,2)) AS avg_trip_duration_s,
       source_run_id
FROM ({STAMPED_FACTS_SQL}) f
"""
FACTS_WITH_CREATED_AT_SQL = (
    f"SELECT *, TIMESTAMP '{CLOCK:%Y-%m-%d %H:%M:%S}' AS created_at FROM ({COERCED_FACTS_SQL}) f"
)
FACTS_WITHOUT_ZONE_SQL = f"""
SELECT pickup_hour, pu_location_id, vendor_id, trip_type FROM ({HOURLY_FACTS_SQL}) f
WHERE pu_location_id IS NOT NULL
  AND pu_location_id NOT IN (SELECT location_id FROM dim_location WHERE location_id IS NOT NULL)
"""

# Silver from the feed files of the months before the latest 2024 file month.
_LATEST_FILE_MONTH_SQL = (
    "(SELECT max(month) FROM (SELECT year, month FROM yellow_trips UNION ALL SELECT year, month FROM green_trips) m "
    "WHERE m.year = 2024)"
)
_EARLIER_SILVER_SQL = SILVER_TRIPS_SQL
for _feed_table in ("yellow_trips", "green_trips"):
    _EARLIER_SILVER_SQL = _EARLIER_SILVER_SQL.replace(
        f"FROM {_feed_table} WHERE year = 2024", f"FROM {_feed_table} WHERE year = 2024 AND month < {_LATEST_FILE_MONTH_SQL}"
    )
_DIFF_MEASURES = ["trip_count", "total_passengers", "sum_fare_amount", "sum_tip_amount", "sum_trip_distance",
                  "avg_trip_duration_s"]
GOLD_REBUILD_DIFF_SQL = f"""
WITH b AS (SELECT *, 1 AS _in FROM ({_hourly_sql(_EARLIER_SILVER_SQL)}) x),
     a AS (SELECT *, 1 AS _in FROM ({HOURLY_FACTS_SQL}) y)
SELECT coalesce(a.pickup_hour, b.pickup_hour) AS pickup_hour,
       coalesce(a.pu_location_id, b.pu_location_id) AS pu_location_id,
       CASE WHEN a._in IS NULL THEN b.vendor_id ELSE a.vendor_id END AS vendor_id,
       coalesce(a.trip_type, b.trip_type) AS trip_type,
       CASE WHEN b._in IS NULL THEN 'added' WHEN a._in IS NULL THEN 'removed' ELSE 'changed' END AS change,
       {", ".join(f"b.{m} AS {m}_before, a.{m} AS {m}_after" for m in _DIFF_MEASURES)}
FROM b FULL OUTER JOIN a
  ON a.pickup_hour = b.pickup_hour AND a.pu_location_id = b.pu_location_id
 AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id AND a.trip_type = b.trip_type
WHERE b._in IS NULL OR a._in IS NULL
   OR {" OR ".join(f"b.{m} IS DISTINCT FROM a.{m}" for m in _DIFF_MEASURES)}
"""
