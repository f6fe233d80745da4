"""Reports over the run ledger: outcomes per month, freshness and run times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.asof import nearest


def failed_run_report(ledger: DataFrame) -> DataFrame:
    """Per DAG and UTC month of ``started_at``: runs by status and the failure rate."""
    month = F.trunc(F.to_date(F.col("started_at")), "month")
    out = ledger.groupBy(F.col("dag_id"), month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(F.col("status") == "running").alias("running"),
    )
    return out.withColumn("failure_rate", F.col("failed") / F.col("runs"))


def latest_success_per_job(ledger: DataFrame) -> DataFrame:
    """Per job, its successful run with the latest ``finished_at`` (ties: larger run id).

    ``max_by`` over an ordered struct is an aggregate, so each task reduces its
    rows to one per job before the shuffle.
    """
    ok = ledger.filter(F.col("status") == "success")
    best = F.max(
        F.struct(
            F.col("finished_at").isNotNull().alias("_has_finish"),
            F.col("finished_at").alias("finished_at"),
            F.col("run_id").alias("run_id"),
            F.col("dag_id").alias("dag_id"),
            F.col("rows_out").alias("rows_out"),
        )
    ).alias("_best")
    return ok.groupBy("job_name").agg(best).select(
        "job_name", "_best.run_id", "_best.dag_id", "_best.finished_at", "_best.rows_out"
    )


def run_seconds() -> F.Column:
    """``finished_at - started_at`` in seconds as a double, microseconds included."""
    return (F.unix_micros(F.col("finished_at")) - F.unix_micros(F.col("started_at"))) / F.lit(1_000_000.0)


def run_duration_stats(ledger: DataFrame) -> DataFrame:
    """Per DAG and status, for finished runs: count, mean and maximum seconds."""
    done = ledger.filter(F.col("finished_at").isNotNull()).withColumn("_s", run_seconds())
    return done.groupBy("dag_id", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("_s").alias("avg_seconds"),
        F.max("_s").cast("double").alias("max_seconds"),
    )


def files_during_runs(files: DataFrame, ledger: DataFrame, job: str) -> DataFrame:
    """Per file (``path``, ``modified_at``): the runs of ``job`` active when it changed, and the next successful one.

    A run is active from its start up to, but not including, its end; without an end it
    never is.  Files meet only the runs of the same day, to which a longer run is entered once for each.
    """
    runs = ledger.filter(F.col("job_name") == job)
    active = runs.filter("started_at < finished_at").select(
        "run_id", "started_at", "finished_at", F.explode(F.sequence(F.to_date("started_at"), F.to_date("finished_at"))).alias("day")
    )
    during = (active["day"] == F.to_date(files["modified_at"])) & (F.col("started_at") <= F.col("modified_at")) & (
        F.col("modified_at") < F.col("finished_at"))
    builds = files.join(active, during).groupBy("path").agg(F.sort_array(F.collect_set("run_id")).alias("active_builds"))

    good = runs.filter("status = 'success'").select(F.col("started_at").alias("at"), F.struct("started_at", "run_id").alias("candidate"))
    changes = files.select(F.col("modified_at").alias("at"), "path")
    events = good.unionByName(changes, allowMissingColumns=True).withColumn("job", F.lit(job))
    following = nearest(events, ["job"], forward=True).filter("path is not null").select("path", F.col("nearest.run_id").alias("next_good_build"))
    none = F.array().cast("array<string>")
    return files.join(builds, "path", "left").join(following, "path").select(
        "path", "modified_at", F.coalesce("active_builds", none).alias("active_builds"), "next_good_build"
    )
