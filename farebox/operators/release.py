"""Counts fit for publication: as fine as the trips allow, with no small group.

Trips are grouped ever more coarsely.  A group that is large enough is released at
once, and only the trips of small groups go on to the next level, so no trip is
counted twice and small groups can't be worked out from larger ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import hour_of
from farebox.session import materialize

ZONES = ("pu_location_id", "do_location_id")
BOROUGHS = ("pu_borough", "do_borough")
# Period and area of each level, finest first.
LEVELS = (("hour", ZONES), ("day", ZONES), ("day", BOROUGHS), ("month", BOROUGHS))


def release_counts(silver: DataFrame, zones: DataFrame, smallest: int = 10) -> DataFrame:
    """Released groups of at least ``smallest`` trips; what is left in the end forms one row of a last level.

    ``zones`` names the borough of each ``location_id``; zones it lacks share a null borough.
    Trips collapse to counts per route and hour before anything else happens.
    """
    left = silver.groupBy(*ZONES, hour_of(F.col("pickup_datetime")).alias("period_start")).agg(F.count("*").alias("trips"))
    for zone, borough in zip(ZONES, BOROUGHS):
        # Zone ids are smallint, so the dimension is bounded.
        names = zones.select(F.col("location_id").alias(zone), F.col("borough").alias(borough))
        left = left.join(F.broadcast(names), zone, "left")
    types = dict(left.dtypes)

    def rows(groups: DataFrame, level: int, shown: tuple[str, ...]) -> DataFrame:
        columns = [(F.col(c) if c in shown else F.lit(None).cast(types[c])).alias(c) for c in ("period_start", *ZONES, *BOROUGHS)]
        return groups.select(F.lit(level).alias("level"), *columns, F.col("trips").cast("long").alias("trips"))

    released = []
    for level, (period, areas) in enumerate(LEVELS, 1):
        # A zone's borough goes with it to the coarser levels.
        kept = (*ZONES, *BOROUGHS) if areas == ZONES else areas
        groups = left.groupBy(F.date_trunc(period, "period_start").alias("period_start"), *kept).agg(F.sum("trips").alias("trips"))
        groups = materialize(groups, "release-groups")
        released.append(rows(groups.filter(F.col("trips") >= smallest), level, ("period_start", *areas)))
        left = groups.filter(F.col("trips") < smallest)
    rest = left.agg(F.sum("trips").alias("trips")).filter("trips > 0")
    return reduce(DataFrame.unionByName, [*released, rows(rest, len(LEVELS) + 1, ())])
