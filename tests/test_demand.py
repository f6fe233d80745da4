"""Cubes, route summaries, change points and file profiles on the tables and on small rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction

import duckdb
import numpy as np
import pytest

from compare import assert_same_rows, duckdb_rows
from farebox.catalog import demand, landing
from farebox.catalog.zones import refreshed_zones
from farebox.operators.change_points import best_periods


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_cube_holds_every_subtotal(spark, data_dir, table_set):
    tables = f"{data_dir}/{table_set}"
    zones = ", ".join(f"({r['location_id']}, '{r['borough']}')" for r in refreshed_zones(spark, tables).collect())
    sql = demand.DEMAND_CUBE_SQL.replace("refreshed_zones z", f"(VALUES {zones}) z(location_id, borough)")
    assert_same_rows(demand.demand_cube(spark, tables).collect(), duckdb_rows(tables, sql))


def test_routes_of_any_period_lie_within_5_percent(spark, small_tables):
    exact = {(a, b): n for a, b, n in duckdb_rows(small_tables, demand.EXACT_ROUTES_SQL)}
    got = {(r["first_date"], r["last_date"]): r["routes"] for r in demand.distinct_routes_any_period(spark, small_tables).collect()}
    assert got.keys() == exact.keys() and len(got) == 78
    assert all(abs(got[p] - n) <= 0.05 * n for p, n in exact.items())
    empty, day = (dt.date(1999, 1, 1), dt.date(1999, 1, 3)), (dt.date(2024, 5, 1), dt.date(2024, 5, 1))
    few = {(r["first_date"], r["last_date"]): r["routes"]
           for r in demand.distinct_routes_any_period(spark, small_tables, [empty, day, day]).collect()}
    assert few[empty] == 0 and few[day] > 0 and len(few) == 2


def exhaustive(values: list[int], least: int, penalty: int) -> list[int]:
    """The best first places by trying every way to cut, in exact numbers."""
    mean = Fraction(sum(values), len(values))
    cost = penalty * sum((v - mean) ** 2 for v in values) / len(values)

    def spread(part: list[int]) -> Fraction:
        return sum(v * v for v in part) - Fraction(sum(part) ** 2, len(part))

    def ways(start: int):
        yield [start]
        for cut in range(start + least, len(values) - least + 1):
            for rest in ways(cut):
                yield [start, *rest]

    def total(starts: list[int]):
        ends = [*starts[1:], len(values)]
        return sum(spread(values[a:b]) for a, b in zip(starts, ends)) + cost * (len(starts) - 1), len(starts), starts

    return min(ways(0), key=total)


def test_change_points_equal_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(150):
        values = [rng.choice([0, 1, 5]) + (rng.choice([0, 30]) if i > 6 else 0) for i in range(rng.randrange(3, 13))]
        assert best_periods(np.array(values), 3, 1.0) == exhaustive(values, 3, 1)
    assert best_periods(np.full(366, 7)) == [0]
    shifted = np.array([20, 21, 19] * 40 + [60, 61, 59] * 50 + [5, 6] * 48)
    assert best_periods(shifted) == best_periods(shifted * 1000) == [0, 120, 270]


def test_periods_cover_the_year(spark, small_tables):
    zones: dict[int, list] = {}
    for r in demand.zone_demand_change_points(spark, small_tables).orderBy("period_from").collect():
        zones.setdefault(r["pu_location_id"], []).append((r["period_from"], r["period_to"]))
    for periods in zones.values():
        assert periods[0][0] == dt.date(2024, 1, 1) and periods[-1][1] == dt.date(2024, 12, 31)
        assert all(a[1] + dt.timedelta(1) == b[0] for a, b in zip(periods, periods[1:]))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_profile_of_every_file_and_column(spark, data_dir, table_set):
    tables = f"{data_dir}/{table_set}"
    got = {(r["trip_type"], r["year"], r["month"], r["column_name"]): tuple(r)[5:] for r in landing.profile_feed_columns(spark, tables).collect()}
    seen = 0
    for feed in ("yellow", "green"):
        for name in (f"{feed}_trips", f"{feed}_trips_2023"):
            path = f"{tables}/{name}.parquet"
            for column, kind in duckdb.sql(f"SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM '{path}')").fetchall():
                if column in ("year", "month"):
                    continue
                value = f"CASE WHEN isnan({column}) THEN NULL ELSE {column} + 0.0 END" if kind == "DOUBLE" else column
                number = value if kind in ("DOUBLE", "BIGINT", "INTEGER") else "NULL::DOUBLE"
                for year, month, *expected in duckdb.sql(f"""SELECT year, month, count(*), count(*) - count({value}), count(DISTINCT {value}),
                        min({number}), max({number}), avg({number}) FROM '{path}' GROUP BY ALL""").fetchall():
                    found = got[feed, year, month, column.lower()]
                    assert found[:3] == tuple(expected[:3]), (feed, year, month, column)
                    assert all(a == b or math.isclose(a, b, rel_tol=1e-9) for a, b in zip(found[3:], expected[3:]))
                    seen += 1
    assert seen == len(got)
