"""The Gold fact table target: a Parquet folder or a database table over JDBC.

Replacing the fact keeps the table's definition: over JDBC the rows are
truncated, not the table dropped, so keys, constraints and indexes survive; a
Parquet target gets a new version with the declared schema, which readers see
once it is complete (:mod:`farebox.sinks.versions`).  Parquet output is
range-partitioned and sorted by hour and zone, so min/max statistics let time
and zone reads skip most files, the role indexes play in a database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import FACT, FACT_COLUMNS, FACT_GRAIN
from farebox.sinks.versions import current_version, new_version


@dataclass(frozen=True)
class GoldTarget:
    """Where the fact table lives: a Parquet ``path`` or a JDBC ``url`` + ``table``."""

    path: str | None = None
    url: str | None = None
    table: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def is_jdbc(self) -> bool:
        return self.url is not None


def write_fact(fact: DataFrame, target: GoldTarget, mode: str = "overwrite") -> None:
    """Replace (``overwrite``) or extend (``append``) the fact table's rows.

    An append whose keys the table already holds is refused before anything is written.
    A Parquet write that stops part-way leaves the earlier rows readable.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported save mode {mode!r}")
    rows = fact.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT.fields])
    if mode == "append":
        present = read_fact(rows.sparkSession, target).select(*FACT_GRAIN)
        taken = rows.join(present, FACT_GRAIN, "left_semi").first()
        if taken:
            raise ValueError(f"the fact table already has a row for {[taken[c] for c in FACT_GRAIN]}")
    if target.is_jdbc:
        (
            rows.write.mode(mode)
            .option("truncate", "true")
            .option("batchsize", target.properties.get("batchsize", "1000"))
            .jdbc(target.url, target.table, properties=dict(target.properties))
        )
        return
    ordered = rows.repartitionByRange("pickup_hour", "pu_location_id").sortWithinPartitions(
        "pickup_hour", "pu_location_id"
    )
    spark = rows.sparkSession
    folder = current_version(spark, target.path) if mode == "append" else None
    save_mode = "append" if folder else "errorifexists"
    ordered.write.mode(save_mode).option("compression", "snappy").parquet(folder or new_version(spark, target.path))


def read_fact(spark: SparkSession, target: GoldTarget) -> DataFrame:
    """The fact table's rows in declared column order."""
    if target.is_jdbc:
        return spark.read.jdbc(target.url, target.table, properties=dict(target.properties)).select(*FACT_COLUMNS)
    folder = current_version(spark, target.path)
    if folder is None:
        return spark.createDataFrame([], FACT)
    return spark.read.schema(FACT).parquet(folder).select(*FACT_COLUMNS)
