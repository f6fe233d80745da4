"""What differs between two states of the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.schemas import SURVIVOR_ORDER, TRIP_KEY


def differing_groups(before: DataFrame, after: DataFrame, by: list[str]) -> DataFrame:
    """The ``by`` values whose rows are not the same on both sides, copies counted and order ignored.

    Each side is summed up first, to a count and a checksum of its row hashes for each
    group, so that only those meet.  A hash leaves out nulls, so which values are null is hashed too.
    """

    def sums(rows: DataFrame) -> DataFrame:
        columns = sorted(set(rows.columns) - set(by))
        hashed = F.xxhash64(*columns, *[F.isnull(c) for c in columns]).cast("decimal(20,0)")
        return rows.groupBy(*by).agg(F.count("*").alias("_rows"), F.sum(hashed).alias("_checksum"))

    sides = sums(before).unionByName(sums(after))
    return sides.groupBy(*by, "_rows", "_checksum").count().filter("count = 1").select(*by).distinct()


def trip_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips that only one of two Silver states has, or that have other values there.

    One aggregation on the trip key, in which nulls are equal; each side has a trip at most once.
    """
    values = F.struct(*SURVIVOR_ORDER)
    sides = before.select(*TRIP_KEY, values.alias("before"), F.lit(None).cast(before.select(values).schema[0].dataType).alias("after"))
    sides = sides.unionByName(after.select(*TRIP_KEY, values.alias("after")), allowMissingColumns=True)
    trips = sides.groupBy(*TRIP_KEY).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return trips.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        *TRIP_KEY, change.alias("change"), F.col("before.fare_amount").alias("fare_before"), F.col("after.fare_amount").alias("fare_after")
    )


def copy_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Different rows with another number of copies on the two sides, and both numbers.

    Copies are counted on each task first, so a row repeated very often is shuffled once for
    each.  Nulls are equal to each other, as are NaNs, and 0 and -0.
    """
    sides = before.withColumn("_after", F.lit(0)).unionByName(after.withColumn("_after", F.lit(1)))
    copies = sides.groupBy(*before.columns).agg(
        F.count_if(F.col("_after") == 0).alias("copies_before"), F.count_if(F.col("_after") == 1).alias("copies_after")
    )
    return copies.filter("copies_before <> copies_after")
