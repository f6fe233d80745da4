"""Zone refresh: parse and clean the lookup, upsert it into the dimension, publish a snapshot.

The refreshed dimension is written as a new snapshot folder and never over the
folder it was read from (overwriting a path the same plan reads deletes the
input before it is read).  Key uniqueness, not-null and widths are checked
before the snapshot is published.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.constraints import DIM, duplicate_keys, not_null_report, width_violation
from farebox.operators.dimension import clean_zones, parse_zones, upsert_zones
from farebox.schemas import DIM_LOCATION


class DimensionCheckError(RuntimeError):
    """The refreshed dimension breaks a table constraint."""


def refreshed_dimension(zone_text: DataFrame, old_dim: DataFrame, clock: dt.datetime) -> DataFrame:
    """The dimension after upserting the cleaned lookup (with the action per id)."""
    return upsert_zones(old_dim, clean_zones(parse_zones(zone_text)), clock)


@dataclass
class ZoneRefresh:
    path: str
    rows: int


def check_dimension(dim: DataFrame) -> None:
    """Raise when ids repeat, required columns are null or texts exceed their widths."""
    dupes = duplicate_keys(DIM, dim).limit(1).collect()
    if dupes:
        raise DimensionCheckError(f"zone id repeated: {dupes[0]['key_value']}")
    nulls = [r for r in not_null_report({DIM: dim}).collect() if r["violations"]]
    if nulls:
        raise DimensionCheckError(f"null {nulls[0]['column_name']} in {nulls[0]['violations']} rows")
    wide = dim.agg(
        *[F.count_if(width_violation(c, w)).alias(c) for c, w in {"borough": 50, "zone": 100, "service_zone": 50}.items()]
    ).first()
    over = [c for c in wide.asDict() if wide[c]]
    if over:
        raise DimensionCheckError(f"{over[0]} wider than declared")


def publish_refresh(zone_text: DataFrame, old_dim: DataFrame, clock: dt.datetime, snapshot_path: str) -> ZoneRefresh:
    """Refresh, check, and write the dimension as a new snapshot; returns its row count."""
    dim = refreshed_dimension(zone_text, old_dim, clock).select(*DIM_LOCATION.fieldNames())
    check_dimension(dim)
    # At most 65,536 rows (smallint key): one file.
    dim.coalesce(1).write.mode("errorifexists").parquet(snapshot_path)
    rows = dim.sparkSession.read.parquet(snapshot_path).count()
    return ZoneRefresh(snapshot_path, rows)
