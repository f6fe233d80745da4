"""Gold: the hourly trip fact, checked against its table constraints before it is written.

Plan::

    Silver -> hourly rollup -> stamp run id -> row checks (not null, width,
    domain, key, zone foreign key) -> narrow types -> stamp created_at

Rows failing a check are set aside with their reasons instead of failing the
insert half-way (the strict variant fails the run and writes nothing).  The
checked fact is written once as a table in the shared checkpoint
folder, so the write, the quarantine and the counts read it instead of
recomputing Silver, and a lost executor does not send the job back to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.aggregate import coerce_gold_types, hourly_rollup, stamp_created_at, stamp_run_id
from farebox.operators.constraints import FACT, PRIMARY_KEY, fact_row_checks, zone_keys
from farebox.schemas import FACT_COLUMNS

# Check names in the order a violation is reported.
CHECK_ORDER = ("not_null", "width", "domain", "primary_key", "foreign_key")


def checked_fact(silver: DataFrame, dim: DataFrame, run_id: str, clock: dt.datetime) -> DataFrame:
    """The fact in table types plus ``reasons``, the checks each row fails (empty when none)."""
    stamped = stamp_run_id(hourly_rollup(silver), run_id)
    checks = fact_row_checks(stamped.columns)
    grain = PRIMARY_KEY[FACT]
    # The rollup output is already hash-partitioned on the grain, so this window
    # adds no shuffle.
    repeats = F.count(F.lit(1)).over(Window.partitionBy(*grain))
    # Zone ids are smallint: the key set is bounded by 65,536 rows.
    keys = F.broadcast(zone_keys(dim).withColumnRenamed("location_id", "_dim_id"))
    flagged = stamped.withColumn("_repeats", repeats)
    flagged = flagged.join(keys, flagged["pu_location_id"] == keys["_dim_id"], "left")
    reasons = F.filter(
        F.array(
            F.when(checks.not_null, F.lit("not_null")),
            F.when(checks.width, F.lit("width")),
            F.when(checks.domain, F.lit("domain")),
            F.when(F.col("_repeats") > 1, F.lit("primary_key")),
            F.when(F.col("pu_location_id").isNotNull() & F.col("_dim_id").isNull(), F.lit("foreign_key")),
        ),
        lambda r: r.isNotNull(),
    )
    with_reasons = flagged.withColumn("reasons", reasons).select(*stamped.columns, "reasons")
    return stamp_created_at(coerce_gold_types(with_reasons), clock)


def valid_rows(checked: DataFrame) -> DataFrame:
    """Rows with no violation, in table columns."""
    return checked.filter(F.size("reasons") == 0).select(*FACT_COLUMNS)


def set_aside_rows(checked: DataFrame) -> DataFrame:
    """Rows with at least one violation, with their reasons."""
    return checked.filter(F.size("reasons") > 0)


def violation_summary(checked: DataFrame) -> DataFrame:
    """Rows per violated check (a row failing two checks counts under both)."""
    return (
        set_aside_rows(checked)
        .select(F.explode("reasons").alias("check"))
        .groupBy("check")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
