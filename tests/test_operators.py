"""Operators on small, hand-built rows, each checked against a plain-Python brute force.

The rows include the awkward cases: nulls in ordering columns, repeated keys,
a stratum holding most rows, strata too small for their quota, dangling graph
nodes and self-loops.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.catalog import common
from farebox.operators import graph, models, sketches, trip_reports
from farebox.operators.dedup import dedup_trips
from farebox.operators.dimension import clean_zones, upsert_zones
from farebox.operators.ranking import with_group_rank
from farebox.schemas import SILVER, SURVIVOR_ORDER, TRIP_KEY

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def dec(value):
    return None if value is None else Decimal(value)


def silver_row(i: int, zone: int, dest: int = 1, passengers=1, distance="1.00", fare="10.00", tip="1.00",
               total="12.00", trip_type="yellow", vendor=1, start=None):
    start = start or T0 + dt.timedelta(minutes=i)
    end = start + dt.timedelta(minutes=10)
    return (trip_type, vendor, start, end, passengers, dec(distance), zone, dest, dec(fare), dec(tip), dec(total),
            600, start.date())


def silver_df(spark, rows):
    return spark.createDataFrame(rows, SILVER)


def test_dedup_keeps_smallest_survivor_with_nulls_last(spark):
    rows = [
        silver_row(0, 5, passengers=None, distance="3.00"),
        silver_row(0, 5, passengers=2, distance="1.00"),
        silver_row(0, 5, passengers=2, distance="0.50"),
        silver_row(0, 5, passengers=2, distance="0.50"),
        silver_row(1, 5, passengers=None, distance="9.00"),
        silver_row(2, 6, total=None, passengers=3),
        silver_row(2, 6, total=None, passengers=1),
        silver_row(3, 7, trip_type="green", passengers=4),
        # The ends of what clean trips can hold.
        silver_row(4, 8, passengers=8, distance="199.99", fare="999.99", tip=None),
        silver_row(4, 8, passengers=8, distance="199.99", fare="999.99", tip="9999999999.99"),
        silver_row(5, 8, passengers=8, distance="199.99", fare="999.99", tip="-0.01"),
        silver_row(5, 8, passengers=8, distance="199.99", fare="999.99", tip="-9999999999.99"),
        silver_row(6, 8, passengers=8, distance="0.01", fare="0.01", tip=None),
    ]
    got = dedup_trips(silver_df(spark, rows)).collect()

    names = SILVER.fieldNames()
    key_idx = [names.index(k) for k in TRIP_KEY]
    order_idx = [names.index(k) for k in SURVIVOR_ORDER]
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[i] for i in key_idx)].append(r)

    def order(r):
        return tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in order_idx)

    want = [min(g, key=order) for g in groups.values()]
    assert Counter(tuple(r) for r in got) == Counter(want)


def test_group_rank_matches_sorted_positions(spark):
    rng = random.Random(3)
    # One group holds most rows; a null group forms a group of its own.
    data = [(1 if rng.random() < 0.7 else rng.choice([2, 3, None]), rng.randint(0, 50), i) for i in range(800)]
    df = spark.createDataFrame(data, "g int, v int, id int").repartition(7)
    got = {r["id"]: (r["_rank"], r["_total"]) for r in with_group_rank(df, ["g"], ["v", "id"]).collect()}
    want = {}
    by_group = defaultdict(list)
    for g, v, i in data:
        by_group[g].append((v, i))
    for members in by_group.values():
        for pos, (_, i) in enumerate(sorted(members), start=1):
            want[i] = (pos, len(members))
    assert got == want


def test_stratified_sample_takes_exact_quota_per_stratum(spark):
    rows = [silver_row(i, 1) for i in range(3000)]
    rows += [silver_row(i, 2) for i in range(150)]
    rows += [silver_row(i, 3) for i in range(40)]
    rows += [silver_row(0, 4)]
    df = silver_df(spark, rows)
    for fraction in (0.01, 0.1):
        got = sketches.stratified_sample(df, fraction).collect()
        per_zone = Counter(r["pu_location_id"] for r in got)
        sizes = Counter(r[6] for r in rows)
        for zone, n in sizes.items():
            # Half-up rounding of n * fraction.
            assert per_zone.get(zone, 0) == int(Decimal(n * fraction).quantize(Decimal(1), "ROUND_HALF_UP"))
        # Each returned row is an input row, at most once.
        assert len(set(tuple(r) for r in got)) == len(got)
        assert set(tuple(r) for r in got) <= set(rows)


def test_stratified_sample_is_reproducible(spark):
    df = silver_df(spark, [silver_row(i, 1 + i % 3) for i in range(900)])
    first = sorted(tuple(r) for r in sketches.stratified_sample(df, 0.05).collect())
    second = sorted(tuple(r) for r in sketches.stratified_sample(df.repartition(5), 0.05).collect())
    assert first == second


def test_heavy_routes_match_exact_counts(spark):
    rng = random.Random(11)
    rows = []
    for i in range(2000):
        if rng.random() < 0.4:
            pu, do = 10, 20
        else:
            pu, do = rng.randint(1, 30), rng.randint(1, 30)
        rows.append(silver_row(i, pu, do))
    got = {(r[0], r[1]): r[2] for r in sketches.heavy_routes(silver_df(spark, rows), 0.01).collect()}
    counts = Counter((r[6], r[7]) for r in rows)
    want = {k: v for k, v in counts.items() if v >= 0.01 * len(rows)}
    assert got == want


def brute_pagerank(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for u, _, w in edges:
        out[u] += w
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[index[v], index[u]] += w / out[u]
    dangling = np.array([out[x] == 0 for x in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - damping) / n + damping * (m @ r + r[dangling].sum() / n)
    return {x: r[index[x]] for x in nodes}


def test_pagerank_matches_power_iteration(spark):
    # Zone 9 has no out-edges (dangling); zone 1 has a self-loop; weights are trip counts.
    edges = [(1, 1, 3.0), (1, 2, 1.0), (2, 3, 2.0), (3, 1, 1.0), (3, 9, 4.0), (4, 2, 1.0), (2, 9, 1.0)]
    df = spark.createDataFrame(edges, "src smallint, dst smallint, w double")
    got = {r["location_id"]: r["rank"] for r in graph.pagerank(df).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_pagerank_reports_ranks_that_do_not_settle(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (3, 1, 1.0)], "src smallint, dst smallint, w double")
    with pytest.raises(RuntimeError, match="still change"):
        graph.pagerank(edges, max_iter=2)


def test_missing_tip_counts_as_no_tip(spark, small_tables):
    yellow = common.raw_feeds(spark, small_tables)["yellow"].withColumn("tip_amount", F.lit(None).cast("double"))
    labels = {r["label"] for r in models.tip_training_rows(yellow).select("label").distinct().collect()}
    assert labels == {0.0}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    rows = [silver_row(i, rng.randint(1, 40), rng.randint(1, 40)) for i in range(60)]
    rows += [silver_row(100, 50, 50)]  # a zone only reached by a self-loop: its own component
    df = silver_df(spark, rows)
    nodes = graph.flow_nodes(graph.flow_edges(df))
    got = {r["location_id"]: r["component"] for r in
           graph.connected_components(graph.undirected_strong_edges(graph.flow_edges(df), 1), nodes).collect()}

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for r in rows:
        a, b = find(r[6]), find(r[7])
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in {r[6] for r in rows} | {r[7] for r in rows}:
        members[find(x)].append(x)
    want = {x: min(group) for group in members.values() for x in group}
    assert got == want


ZONE_TEXT = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])


def test_clean_zones_defaults_and_cuts(spark):
    long_zone = "Z" * 140
    rows = [(1, "1", "", None, ""), (2, "2", " Quay ", long_zone, "N/A"), (3, "3", None, "", None)]
    got = {r["location_id"]: r for r in clean_zones(spark.createDataFrame(rows, ZONE_TEXT)).collect()}
    assert (got["1"]["borough"], got["1"]["zone"], got["1"]["service_zone"]) == ("Unknown", "Unknown", None)
    assert (got["2"]["borough"], got["2"]["zone"], got["2"]["service_zone"]) == (" Quay ", "Z" * 100, "N/A")
    assert (got["3"]["borough"], got["3"]["zone"], got["3"]["service_zone"]) == ("Unknown", "Unknown", None)


def test_upsert_zones_updates_inserts_and_keeps(spark):
    created = dt.datetime(2024, 1, 1)
    clock = dt.datetime(2025, 1, 1, 6)
    old = spark.createDataFrame(
        [(1, "A", "One", "Boro", created), (2, "B", "Two", "Yellow", created), (3, "C", "Three", "Boro", created)],
        "location_id smallint, borough string, zone string, service_zone string, created_at timestamp",
    )
    # Zone 2 appears twice in the file: the later row wins, and its null service zone is applied.
    new = spark.createDataFrame(
        [(1, "1", "A", "One", "Boro"), (2, "2", "B", "Two", "Old"), (3, "2", "B", "Two", None),
         (4, "4", "D", "Four", "Boro")],
        ZONE_TEXT,
    )
    got = {r["location_id"]: tuple(r) for r in upsert_zones(old, new, clock).collect()}
    assert got == {
        1: (1, "A", "One", "Boro", created, "unchanged"),
        2: (2, "B", "Two", None, created, "updated"),
        3: (3, "C", "Three", "Boro", created, "kept"),
        4: (4, "D", "Four", "Boro", clock, "inserted"),
    }


def test_approx_distinct_routes_close_to_exact(spark):
    rng = random.Random(2)
    rows = [silver_row(i, rng.randint(1, 60), rng.randint(1, 60), start=T0 + dt.timedelta(hours=i % 48))
            for i in range(3000)]
    got = {r["pickup_date"]: r["routes"] for r in sketches.approx_distinct_routes(silver_df(spark, rows)).collect()}
    exact = defaultdict(set)
    for r in rows:
        exact[r[12]].add((r[6], r[7]))
    assert set(got) == set(exact)
    for day, routes in exact.items():
        assert abs(got[day] - len(routes)) <= 0.05 * len(routes)


def test_fare_quantiles_are_fares_near_the_rank(spark):
    rng = random.Random(9)
    rows = [silver_row(i, 1 + i % 2, fare=f"{rng.uniform(3, 80):.2f}") for i in range(1000)]
    got = {r["pu_location_id"]: r for r in sketches.approx_fare_quantiles(silver_df(spark, rows)).collect()}
    for zone in (1, 2):
        fares = sorted(r[8] for r in rows if r[6] == zone)
        assert got[zone]["n"] == len(fares)
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90"), (0.99, "fare_p99")):
            pos = fares.index(got[zone][col])
            assert abs(pos + 1 - q * len(fares)) <= 2


def test_rank_filter_keeps_columns(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = with_group_rank(df, ["a"], [F.col("b")])
    assert out.columns == ["a", "b", "_rank", "_total"]


def test_zone_share_of_borough_matches_counts(spark):
    rng = random.Random(4)
    # Zone 99 is missing from the dimension: it falls under a null borough.
    rows = [silver_row(i, rng.choice([1, 2, 3, 99]), start=T0 + dt.timedelta(days=rng.randint(0, 60)))
            for i in range(400)]
    dim = spark.createDataFrame([(1, "North"), (2, "North"), (3, "South")], "location_id smallint, borough string")
    got = {(r["month_start"], r["pu_location_id"]): r for r in
           trip_reports.zone_share_of_borough(silver_df(spark, rows), dim).collect()}
    borough_of = {1: "North", 2: "North", 3: "South", 99: None}
    zone_trips = Counter((r[2].date().replace(day=1), r[6]) for r in rows)
    borough_trips = Counter()
    for (month, zone), n in zone_trips.items():
        borough_trips[(month, borough_of[zone])] += n
    assert set(got) == set(zone_trips)
    for (month, zone), n in zone_trips.items():
        row = got[(month, zone)]
        total = borough_trips[(month, borough_of[zone])]
        assert (row["borough"], row["trips"], row["borough_trips"]) == (borough_of[zone], n, total)
        assert abs(row["share"] - n / total) < 1e-12


def test_with_group_median_matches_brute_force(spark):
    from farebox.operators.stats import with_group_median

    rng = random.Random(11)
    # Group 1 is large and even-sized, group 2 odd-sized, group None has its own median; null values drop out.
    rows = [(1, i, float(rng.randint(0, 50))) for i in range(400)]
    rows += [(2, 1000 + i, float(rng.randint(0, 9))) for i in range(7)]
    rows += [(None, 2000 + i, float(i)) for i in range(4)] + [(2, 3000, None)]
    df = spark.createDataFrame(rows, "g int, id int, v double")
    got = {r["id"]: (r["g"], r["v"], r["median"]) for r in with_group_median(df, "g", "v").collect()}
    by_group = {}
    for g, _, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    assert set(got) == {i for _, i, v in rows if v is not None}
    for g, i, v in rows:
        if v is not None:
            assert got[i] == (g, v, float(np.median(by_group[g])))


def test_hourly_diff_reports_added_removed_and_changed_grains(spark):
    from farebox.operators.aggregate import HOURLY_GRAIN, HOURLY_MEASURES, hourly_diff
    from farebox.schemas import HOURLY

    h = dt.datetime(2024, 3, 1, 8)

    def fact(hour, zone, vendor, trips, passengers=1, fare="10.00", tip=None, dist="1.00", dur=600.0):
        return (h + dt.timedelta(hours=hour), zone, vendor, "yellow", trips, passengers, dec(fare), dec(tip),
                dec(dist), dur)

    before = [fact(0, 1, 1, 3), fact(0, 1, None, 2, tip="1.00"), fact(1, 2, 2, 5), fact(2, 3, 1, 1),
              fact(3, 4, None, 7, passengers=None)]
    after = [fact(0, 1, 1, 3), fact(0, 1, None, 2, tip="1.50"), fact(1, 2, 2, 6), fact(4, 5, 2, 1),
             fact(3, 4, None, 7, passengers=None)]
    got = hourly_diff(spark.createDataFrame(before, HOURLY), spark.createDataFrame(after, HOURLY)).collect()
    old = {r[:4]: r[4:] for r in before}
    new = {r[:4]: r[4:] for r in after}
    expected = {}
    for key in set(old) | set(new):
        if key not in old:
            expected[key] = "added"
        elif key not in new:
            expected[key] = "removed"
        elif old[key] != new[key]:
            expected[key] = "changed"
    assert {tuple(r[c] for c in HOURLY_GRAIN): r["change"] for r in got} == expected
    for r in got:
        key = tuple(r[c] for c in HOURLY_GRAIN)
        for i, m in enumerate(HOURLY_MEASURES):
            assert r[f"{m}_before"] == (old[key][i] if key in old else None)
            assert r[f"{m}_after"] == (new[key][i] if key in new else None)


def test_training_rows_are_spread_over_enough_tasks(spark):
    rows = spark.range(1000).coalesce(1)
    parts = models.spread(rows, 300)
    sizes = parts.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 4 and max(r["count"] for r in sizes) <= 300
    assert parts.distinct().count() == 1000
    assert models.spread(rows, 1000).rdd.getNumPartitions() == 1
