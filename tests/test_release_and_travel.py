"""Counts for release and travel times, against plain loops over small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from farebox.operators.release import release_counts
from farebox.operators.travel_times import travel_times


def test_no_small_group_is_released_and_no_trip_lost(spark):
    rng = random.Random(2)
    borough = {1: "A", 2: "A", 3: "B", 4: None}
    trips = [(rng.choice((1, 1, 1, 2, 3, 4, 5)), rng.choice((1, 1, 2, 4)), dt.datetime(2024, rng.choice((1, 1, 2)), rng.randint(1, 3), rng.randint(0, 3), 59)) for _ in range(400)]
    silver = spark.createDataFrame(trips, "pu_location_id short, do_location_id short, pickup_datetime timestamp")
    zones = spark.createDataFrame(list(borough.items()), "location_id short, borough string")

    def group(level, trip):
        pu, do, at = trip
        hour = at.replace(minute=0)
        day, month = hour.replace(hour=0), hour.replace(day=1, hour=0)
        areas = (borough.get(pu), borough.get(do))
        return {1: (hour, pu, do, None, None), 2: (day, pu, do, None, None), 3: (day, None, None, *areas), 4: (month, None, None, *areas)}[level]

    want, left = {}, trips
    for level in (1, 2, 3, 4):
        sizes = Counter(group(level, t) for t in left)
        want |= {(level, *g): n for g, n in sizes.items() if n >= 6}
        left = [t for t in left if sizes[group(level, t)] < 6]
    assert {row[0] for row in want} == {1, 2, 3, 4} and left
    want[5, None, None, None, None, None] = len(left)
    got = [tuple(r) for r in release_counts(silver, zones, 6).collect()]
    assert {r[:-1]: r[-1] for r in got} == want and len(got) == len(want)
    assert release_counts(silver.filter("false"), zones).collect() == []


def test_travel_times_equal_relaxing_every_pair(spark):
    rng = random.Random(5)
    # A long one-way chain, a dense part and a zone that only has trips to itself.
    trips = [(i, i + 1, 60 + i) for i in range(1, 12)] + [(rng.randint(20, 26), rng.randint(20, 26), rng.randint(30, 900)) for _ in range(60)] + [(40, 40, 99), (12, 20, 45)]
    found = {}
    for pu, do, seconds in trips:
        if pu != do:
            found.setdefault((pu, do), []).append(seconds)
    direct = {pair: (sorted(s)[(len(s) - 1) // 2] + sorted(s)[len(s) // 2]) / 2 for pair, s in found.items()}
    best = dict(direct)
    zones = sorted({z for pair in direct for z in pair})
    for over in zones:
        for a in zones:
            for b in zones:
                if a != b and (a, over) in best and (over, b) in best:
                    best[a, b] = min(best.get((a, b), 1e9), best[a, over] + best[over, b])
    silver = spark.createDataFrame(trips, "pu_location_id short, do_location_id short, trip_duration_s int")
    got = {(r[0], r[1]): (r[2], r[3]) for r in travel_times(silver).collect()}
    assert got == {pair: (direct.get(pair), seconds) for pair, seconds in best.items()}
    assert travel_times(silver.filter("false")).collect() == []
