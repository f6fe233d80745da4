"""Table constraints of the Gold tables, as data-quality checks.

Parquet enforces none of NOT NULL, CHECK, PRIMARY KEY, VARCHAR(n) or
NUMERIC(p, s); these operators report violations so a job can refuse (or set
aside) rows before it writes.  Following SQL, a CHECK passes on null, while
NOT NULL is its own check.

Each report is one global aggregation per table (partial aggregates, one tiny
shuffle), except the key check, which groups on the key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import count_where, key_text

FACT = "fact_trips_hourly"
DIM = "dim_location"
RUNS = "pipeline_run"
ZONES_CSV = "zones_csv"

# NOT NULL columns of each Gold table.
NOT_NULL = {
    FACT: [
        "pickup_hour", "pu_location_id", "vendor_id", "trip_type", "trip_count", "total_passengers",
        "sum_fare_amount", "sum_tip_amount", "sum_trip_distance", "avg_trip_duration_s", "source_run_id",
    ],
    DIM: ["location_id", "borough", "zone", "created_at"],
    RUNS: ["run_id", "dag_id", "task_id", "job_name", "started_at", "status", "created_at"],
}

RUN_STATUSES = ("running", "success", "failed")

# CHECK rules: (table, column) -> predicate that must not be FALSE.
DOMAIN = {
    (FACT, "trip_count"): lambda: F.col("trip_count") >= 0,
    (FACT, "total_passengers"): lambda: F.col("total_passengers") >= 0,
    (FACT, "avg_trip_duration_s"): lambda: F.col("avg_trip_duration_s") >= 0,
    (RUNS, "rows_in"): lambda: F.col("rows_in") >= 0,
    (RUNS, "rows_out"): lambda: F.col("rows_out") >= 0,
    (RUNS, "status"): lambda: F.col("status").isin(*RUN_STATUSES),
}

# Declared widths: VARCHAR(n) as an int, NUMERIC(p, s) as a (p, s) tuple.
WIDTH = {
    FACT: {
        "trip_type": 10, "source_run_id": 64, "sum_fare_amount": (12, 2), "sum_tip_amount": (12, 2),
        "sum_trip_distance": (14, 2), "avg_trip_duration_s": (10, 2),
    },
    ZONES_CSV: {"borough": 50, "zone": 100, "service_zone": 50},
    RUNS: {"run_id": 64, "dag_id": 100, "task_id": 100, "job_name": 100, "status": 20},
}

# Primary keys.
PRIMARY_KEY = {
    FACT: ["pickup_hour", "pu_location_id", "vendor_id", "trip_type"],
    ZONES_CSV: ["location_id"],
    RUNS: ["run_id"],
    DIM: ["location_id"],
}


def width_violation(column: str, width) -> Column:
    """TRUE for a non-null value that does not fit its declared width."""
    c = F.col(column)
    if isinstance(width, tuple):
        precision, scale = width
        return c.isNotNull() & c.try_cast(T.DecimalType(precision, scale)).isNull()
    return c.isNotNull() & (F.char_length(c) > width)


def _report(table: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One global pass counting each check; one row per (table, column)."""
    wide = df.agg(*[count_where(cond).alias(name) for name, cond in checks.items()])
    stacked = wide.unpivot([], list(checks), "column_name", "violations")
    return stacked.select(
        F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("bigint").alias("violations")
    )


def not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls per required column of each given table; zero rows included."""
    parts = [_report(t, df, {c: F.col(c).isNull() for c in NOT_NULL[t]}) for t, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def domain_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Values breaking each CHECK rule (a null passes); zero rows included."""
    parts = []
    for t, df in tables.items():
        checks = {col: ~rule() for (tab, col), rule in DOMAIN.items() if tab == t}
        parts.append(_report(t, df, checks))
    return reduce(DataFrame.unionByName, parts)


def width_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null values longer or wider than declared; zero rows included."""
    parts = [_report(t, df, {c: width_violation(c, w) for c, w in WIDTH[t].items()}) for t, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(table: str, df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Key values occurring more than once, as ``a|b|c`` text (null as empty)."""
    key = key or PRIMARY_KEY[table]
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
    return counts.select(
        F.lit(table).alias("table_name"),
        key_text(*[F.col(k) for k in key]).alias("key_value"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_keys(t, df) for t, df in tables.items()])


def zone_keys(dim: DataFrame) -> DataFrame:
    """Distinct zone ids of the dimension.

    The id is a smallint, so this is at most 65,536 rows whatever the input
    size: safe to broadcast.
    """
    return dim.select(F.col("location_id").cast(T.ShortType()).alias("location_id")).dropDuplicates()


def orphan_facts(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose (non-null) pickup zone is not in the dimension; returns the grain."""
    keys = F.broadcast(zone_keys(dim))
    facts = fact.filter(F.col("pu_location_id").isNotNull())
    orphans = facts.join(keys, facts["pu_location_id"] == keys["location_id"], "left_anti")
    return orphans.select(*PRIMARY_KEY[FACT])


@dataclass(frozen=True)
class RowChecks:
    """Row-level reasons a fact row may not be written."""

    not_null: Column
    width: Column
    domain: Column


def fact_row_checks(stamped_col_names: list[str]) -> RowChecks:
    """Row-level checks on the uncoerced (stamped) fact columns."""
    nn = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NOT_NULL[FACT] if c in stamped_col_names])
    wd = reduce(lambda a, b: a | b, [width_violation(c, w) for c, w in WIDTH[FACT].items()])
    dm = reduce(
        lambda a, b: a | b,
        [F.coalesce(~rule(), F.lit(False)) for (tab, _), rule in DOMAIN.items() if tab == FACT],
    )
    return RowChecks(nn, wd, dm)
