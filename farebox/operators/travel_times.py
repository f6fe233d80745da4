"""Expected travel times between zones, over other zones where no trip leads straight on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.stats import group_medians
from farebox.session import materialize

ROUTE = ["pu_location_id", "do_location_id"]


def travel_times(silver: DataFrame) -> DataFrame:
    """Per ordered pair of zones: the median time of its own trips, and the shortest sum of medians over any chain.

    Each turn joins the best chains found so far end to end, so chains double in length
    and a few turns reach all of them.  It works on at most one row for each pair of zone
    ids, however many trips there are.  Medians are halves of seconds, whose sums are
    exact, so the turns end when the total stays as it is.
    """
    others = silver.filter(F.col("pu_location_id") != F.col("do_location_id"))
    direct = materialize(group_medians(others, ROUTE, "trip_duration_s", "direct_s").select(*ROUTE, "direct_s"), "travel-times")
    best, before = direct.withColumnRenamed("direct_s", "travel_s"), None
    while True:
        now = best.agg(F.count("*"), F.sum("travel_s")).first()
        if now == before:
            break
        before = now
        first = best.select("pu_location_id", F.col("do_location_id").alias("over"), F.col("travel_s").alias("first_s"))
        second = best.select(F.col("pu_location_id").alias("over"), "do_location_id", F.col("travel_s").alias("second_s"))
        chains = first.join(second, "over").filter(F.col("pu_location_id") != F.col("do_location_id")).select(
            *ROUTE, (F.col("first_s") + F.col("second_s")).alias("travel_s")
        )
        best = materialize(best.unionByName(chains).groupBy(*ROUTE).agg(F.min("travel_s").alias("travel_s")), "travel-times")
    return best.join(direct, ROUTE, "left").select(*ROUTE, "direct_s", "travel_s")
