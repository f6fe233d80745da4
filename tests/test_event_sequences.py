"""Spells, as-of joins and item sets on small dense rows, against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from farebox.operators.asof import nearest
from farebox.operators.itemsets import frequent_sets
from farebox.operators.spells import joined, spells

START = dt.datetime(2024, 3, 1, 22, 0)


def moments(rng: random.Random, count: int, hours: int) -> list[dt.datetime]:
    return [START + dt.timedelta(seconds=rng.randrange(hours * 3600)) for _ in range(count)]


def plain_spells(times: list[dt.datetime], gap: dt.timedelta) -> list[tuple]:
    found: list[list] = []
    for at in sorted(times):
        if found and at - found[-1][1] <= gap:
            found[-1][1:] = [at, found[-1][2] + 1]
        else:
            found.append([at, at, 1])
    return [tuple(f) for f in found]


def most_pairs(times: list[dt.datetime], wait: dt.timedelta) -> int:
    """Tries every way to pair."""
    if len(times) < 2:
        return 0
    first, *rest = times
    paired = [1 + most_pairs(rest[:i] + rest[i + 1:], wait) for i, at in enumerate(rest) if abs(at - first) <= wait]
    return max([most_pairs(rest, wait), *paired])


@pytest.mark.parametrize("count,hours,gap_s", [(400, 90, 600), (3000, 20, 60), (50, 1, 1)])
def test_spells_equal_a_loop(spark, count, hours, gap_s):
    rng, gap = random.Random(count), dt.timedelta(seconds=gap_s)
    zones = {z: moments(rng, count, hours) for z in (1, 2, None)}
    # Exactly one gap apart, over the edge of a chunk and of a day.
    zones[3] = [START + i * gap for i in range(130)]
    events = spark.createDataFrame([(z, at) for z, times in zones.items() for at in times], "zone int, at timestamp")
    got = spells(events, ["zone"], F.col("at"), gap).collect()
    expected = [(z, *spell) for z, times in zones.items() for spell in plain_spells(times, gap)]
    assert Counter((r["zone"], r["start"], r["end"], r["events"]) for r in got) == Counter(expected)

    # Spells of events that came in two deliveries are the same once put together.
    parts = [spells(events.filter(F.crc32(F.col("at").cast("string")) % 2 == i), ["zone"], F.col("at"), gap) for i in (0, 1)]
    again = joined(parts[0].unionByName(parts[1]), ["zone"], gap).collect()
    assert Counter((r["zone"], r["start"], r["end"], r["events"]) for r in again) == Counter(expected)


def test_pairs_in_a_spell_are_the_most_possible():
    rng, wait = random.Random(4), dt.timedelta(minutes=5)
    for _ in range(60):
        times = moments(rng, rng.randrange(9), 1)
        assert sum(n // 2 for _, _, n in plain_spells(times, wait)) == most_pairs(times, wait)


@pytest.mark.parametrize("forward", [False, True])
def test_nearest_equals_a_nested_loop(spark, forward):
    rng = random.Random(9)
    asks = [(z, at, i) for i, (z, at) in enumerate((rng.choice([1, 2, 5, None]), at) for at in moments(rng, 200, 60))]
    known = [(rng.choice([1, 2, None]), at) for at in moments(rng, 60, 50)] + [(z, at) for z, at, _ in asks[:5]]
    events = spark.createDataFrame(
        [(z, at, None, i) for z, at, i in asks] + [(z, at, at, None) for z, at in known],
        "zone int, at timestamp, candidate timestamp, id int",
    )
    got = {r["id"]: r["nearest"] for r in nearest(events, ["zone"], forward).filter("id is not null").collect()}
    for zone, at, i in asks:
        there = [k for z, k in known if z == zone and (k >= at if forward else k <= at)]
        assert got[i] == (min(there) if forward else max(there)) if there else got[i] is None


def test_frequent_sets_equal_a_count_of_all(spark):
    rng = random.Random(2)
    baskets = {b: {i for i in range(9) if rng.random() < 0.5} for b in range(40)}
    rows = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "basket int, item int")
    counts = Counter(s for items in baskets.values() for k in (2, 3, 4) for s in combinations(sorted(items), k))
    got = {tuple(r["items"]): r["baskets"] for r in frequent_sets(rows, 8, 4).collect()}
    assert got == {s: n for s, n in counts.items() if n >= 8}
