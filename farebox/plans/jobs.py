"""End-to-end jobs: Silver build, Gold build, and the run-ledger wrapper around any job."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.plans.gold import CHECK_ORDER, checked_fact, set_aside_rows, valid_rows, violation_summary
from farebox.plans.landing import IngestReport, ingest_months
from farebox.plans.silver import build_silver
from farebox.session import materialize, pin_utc
from farebox.sinks.gold_store import GoldTarget, write_fact
from farebox.sinks.ledger import Ledger, LedgerError, RunRecord
from farebox.sinks.silver_store import write_silver_year
from farebox.sources.bronze import NoFeedData


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# ---------------------------------------------------------------- Silver


@dataclass
class SilverRun:
    year: int
    rows_read: dict[str, int]
    rows_written: int
    root: str


def run_build_silver(spark: SparkSession, raws: dict[str, DataFrame], root: str, year: int = 2024) -> SilverRun:
    """Rebuild year ``year`` of Silver under ``root``; other years are left as they are.

    Fails with :class:`NoFeedData` when a feed has no rows for the year.  Rows
    read are plain counts of each feed's file-year rows (a count on the scan
    keeps the filters pushed down); rows written are observed during the write
    itself, so counting costs no extra pass over Silver.
    """
    pin_utc(spark)
    rows_read = {}
    for feed, raw in raws.items():
        n = raw.filter(F.col("year") == year).count()
        if n == 0:
            raise NoFeedData(f"{feed} has no rows for {year}")
        rows_read[feed] = n
    obs = Observation(f"silver-{year}")
    silver = build_silver(raws, year, for_layout=True)
    write_silver_year(silver.observe(obs, F.count(F.lit(1)).alias("rows")), root, year)
    return SilverRun(year, rows_read, int(obs.get["rows"]), root)


def write_quarantine(rejected: DataFrame, root: str, year: int) -> DataFrame:
    """Write rejected trips (with ``reason``) for one year beside Silver; returns them read back."""
    path = f"{root.rstrip('/')}/year={year:04d}"
    rejected.write.mode("overwrite").option("compression", "snappy").partitionBy("trip_type").parquet(path)
    spark = rejected.sparkSession
    back = spark.read.schema(rejected.schema).parquet(path)
    return back.select(*rejected.columns)


# ---------------------------------------------------------------- ledger wrapper


@dataclass
class RunCounts:
    rows_in: int | None = None
    rows_out: int | None = None
    extra: dict = field(default_factory=dict)


@contextmanager
def recorded_run(ledger: Ledger, run_id: str, dag_id: str, task_id: str, job_name: str,
                 clock=utc_now):
    """Run a job body and append exactly one final ledger row for the attempt.

    The run id is checked before the body runs, so a reused id fails without
    doing any work.  The body fills in the counts; an exception records a
    ``failed`` row (``rows_out`` 0, error cut to 500 characters) and is re-raised.
    """
    probe = RunRecord(run_id, dag_id, task_id, job_name, clock(), None, "running")
    ledger.validate(probe)
    started = probe.started_at
    counts = RunCounts()
    try:
        yield counts
    except Exception as exc:
        record = RunRecord(run_id, dag_id, task_id, job_name, started, clock(), "failed",
                           counts.rows_in, 0, f"{type(exc).__name__}: {exc}")
        ledger.append(record, clock())
        raise
    record = RunRecord(run_id, dag_id, task_id, job_name, started, clock(), "success",
                       counts.rows_in, counts.rows_out)
    ledger.append(record, clock())


# ---------------------------------------------------------------- landing


def run_ingest_months(spark: SparkSession, raws: dict[str, DataFrame], listing: DataFrame, root: str, start: str, end: str,
                      ledger: Ledger, run_id: str, dag_id: str = "manual", **options) -> IngestReport:
    """Land every missing month of a range and record the run.

    A month that fails doesn't stop the others, but the run then fails once all were tried.
    """
    with recorded_run(ledger, run_id, dag_id, "ingest", "ingest") as counts:
        report = ingest_months(spark, raws, listing, root, start, end, **options)
        counts.rows_in, counts.rows_out = report.planned, report.rows_uploaded
        report.raise_on_failure()
    return report


# ---------------------------------------------------------------- Gold


class ConstraintViolation(RuntimeError):
    """A strict Gold run found rows breaking the fact table's constraints."""


@dataclass
class GoldRun:
    run_id: str
    rows_in: int
    rows_out: int
    set_aside: int
    status: str
    error: str | None = None


def run_build_gold(
    spark: SparkSession,
    silver: DataFrame,
    dim: DataFrame,
    target: GoldTarget,
    ledger: Ledger,
    run_id: str,
    clock: dt.datetime,
    dag_id: str = "manual",
    task_id: str = "silver_to_gold",
    job_name: str = "silver_to_gold",
    strict: bool = False,
    quarantine_path: str | None = None,
    mode: str = "overwrite",
    carried: DataFrame | None = None,
) -> GoldRun:
    """Rebuild the hourly fact from Silver, check it, write it, and record the run.

    The run id is rejected before anything is read when it is already in the
    ledger.  The checked fact is written once to the checkpoint folder; then violating rows are set
    aside (or, with ``strict``, the run fails and the old facts stay as they
    are), valid rows replace the fact table's rows, and one ledger row is
    appended for the attempt.  ``carried`` holds facts that ``silver`` has no trips
    of and that stay in the table.
    """
    pin_utc(spark)
    result = GoldRun(run_id, 0, 0, 0, "failed")
    try:
        with recorded_run(ledger, run_id, dag_id, task_id, job_name) as counts:
            checked = materialize(checked_fact(silver, dim, run_id, clock), "gold-checked")
            totals = checked.agg(
                F.coalesce(F.sum(F.col("trip_count").cast("bigint")), F.lit(0)).alias("rows_in"),
                F.count(F.lit(1)).alias("facts"),
                F.count_if(F.size("reasons") > 0).alias("bad"),
            ).first()
            counts.rows_in = result.rows_in = int(totals["rows_in"])
            result.set_aside = int(totals["bad"])
            if strict and result.set_aside:
                by_check = {r["check"]: r["rows"] for r in violation_summary(checked).collect()}
                first = next(c for c in CHECK_ORDER if by_check.get(c))
                raise ConstraintViolation(
                    f"{first} check failed for {by_check[first]} fact rows; {result.set_aside} rows violate"
                )
            if quarantine_path and result.set_aside:
                set_aside_rows(checked).write.mode("overwrite").parquet(quarantine_path)
            facts = valid_rows(checked)
            write_fact(facts.unionByName(carried) if carried else facts, target, mode)
            counts.rows_out = result.rows_out = int(totals["facts"]) - result.set_aside
        result.status = "success"
    except ConstraintViolation as exc:
        result.error = str(exc)[:500]
        result.rows_out = 0
    except LedgerError:
        raise
    return result
