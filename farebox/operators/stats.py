"""Exact per-group medians without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.ranking import with_group_rank


def _middle() -> Column:
    """True for the one or two middle ranks of a group, whose mean is its median."""
    return F.col("_rank").isin(F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1)


def group_medians(df: DataFrame, group: list[str], value: str, name: str = "median") -> DataFrame:
    """Per group: ``trips``, its rows with a non-null ``value``, and their exact median.

    Ranks come from :func:`with_group_rank`, which splits a large group across
    tasks; only its one or two middle rows reach the final aggregation.
    """
    ranked = with_group_rank(df.filter(F.col(value).isNotNull()), group, [value])
    return ranked.filter(_middle()).groupBy(*group).agg(F.first("_total").alias("trips"), F.avg(value).alias(name))


def with_group_median(df: DataFrame, group: str, value: str, name: str = "median") -> DataFrame:
    """Rows of ``df`` with a non-null ``value``, each with its group's exact median of ``value``.

    One ranking pass serves both sides: the ranked rows are written once to
    the shared checkpoint folder, the medians come from their middle rows and
    are joined back to the same written rows, so ``df`` is computed once.
    The medians are one row per group; callers pass a bounded group key (such
    as a zone id) so they broadcast.
    """
    ranked = with_group_rank(df.filter(F.col(value).isNotNull()), [group], [F.col(value).cast("double")])
    medians = ranked.filter(_middle()).groupBy(F.col(group).alias("_median_group")).agg(F.avg(value).alias(name))
    joined = ranked.join(F.broadcast(medians), ranked[group].eqNullSafe(F.col("_median_group")))
    return joined.select(*df.columns, name)


def fare_per_mile_outliers(silver: DataFrame, factor: float = 5.0) -> DataFrame:
    """Trips whose fare per mile exceeds ``factor`` times their pickup zone's median.

    Silver distances are positive, so every trip has a ratio.  Only the
    reported columns go through the ranking, and Silver is planned once.
    """
    with_ratio = silver.select(
        "trip_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id",
        "total_amount",
        (F.col("fare_amount").cast("double") / F.col("trip_distance").cast("double")).alias("ratio"),
    )
    # The median's key is the zone id (smallint): a bounded broadcast.
    ranked = with_group_median(with_ratio, "pu_location_id", "ratio", "zone_median")
    return ranked.filter(F.col("ratio") > F.lit(factor) * F.col("zone_median"))
