"""The run ledger: one append-only row per job run.

The ledger is a Parquet folder that is only ever appended to; each run adds one
small file and no existing file is rewritten.  A history kept elsewhere (for
example a table exported from a database) can be passed as ``history``; it is
read, never written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import PIPELINE_RUN, PIPELINE_RUN_COLUMNS, RUN_STATUSES
from farebox.sources import files

ERROR_LIMIT = 500
RUN_ID_LIMIT = 64


class LedgerError(ValueError):
    """A ledger row that may not be appended."""


@dataclass
class RunRecord:
    run_id: str
    dag_id: str
    task_id: str
    job_name: str
    started_at: dt.datetime
    finished_at: dt.datetime | None
    status: str
    rows_in: int | None = None
    rows_out: int | None = None
    error: str | None = None

    def normalised(self, clock: dt.datetime) -> tuple:
        """The stored row: errors cut to 500 characters, rows_out 0 on failure."""
        err = None if self.error is None else str(self.error)[:ERROR_LIMIT]
        rows_out = 0 if self.status == "failed" else self.rows_out
        return (
            self.run_id, self.dag_id, self.task_id, self.job_name, _naive_utc(self.started_at),
            _naive_utc(self.finished_at), self.status, self.rows_in, rows_out, err, _naive_utc(clock),
        )


def _naive_utc(value: dt.datetime | None) -> dt.datetime | None:
    if value is None or value.tzinfo is None:
        return value
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


class Ledger:
    """An append-only ledger folder, optionally on top of a read-only history."""

    def __init__(self, spark: SparkSession, path: str, history: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.history = history

    def appended(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], PIPELINE_RUN)
        return self.spark.read.schema(PIPELINE_RUN).parquet(self.path)

    def read(self) -> DataFrame:
        """Every ledger row: the history, then the appended rows."""
        rows = self.appended()
        if self.history is not None:
            rows = self.history.select(*PIPELINE_RUN_COLUMNS).unionByName(rows)
        return rows

    def has_run(self, run_id: str) -> bool:
        return not self.read().filter(F.col("run_id") == run_id).isEmpty()

    def validate(self, record: RunRecord) -> None:
        if not record.run_id or len(record.run_id) > RUN_ID_LIMIT:
            raise LedgerError(f"run id must have 1 to {RUN_ID_LIMIT} characters: {record.run_id!r}")
        if record.status not in RUN_STATUSES:
            raise LedgerError(f"unknown run status {record.status!r}")
        for name in ("rows_in", "rows_out"):
            value = getattr(record, name)
            if value is not None and value < 0:
                raise LedgerError(f"{name} must not be negative: {value}")
        if self.has_run(record.run_id):
            raise LedgerError(f"run id {record.run_id!r} is already in the ledger")

    def append(self, record: RunRecord, clock: dt.datetime) -> None:
        """Validate and append one row; nothing is written when validation fails."""
        self.validate(record)
        row = self.spark.createDataFrame([record.normalised(clock)], PIPELINE_RUN)
        row.coalesce(1).write.mode("append").parquet(self.path)
