"""Silver: one year of clean, de-duplicated trips from the raw feeds.

Plan, all lazy until the write::

    raw feed (file year Y) -> conform -> union -> rules (both times, order,
    year, passengers, distance, fare, total, zones) -> duration, pickup date ->
    duration rule -> dedup -> 13 Silver columns

The rules run before deduplication on purpose: an invalid copy of a trip must
never displace a valid one.  For the written layout the deduplicated rows are
rebalanced on (feed, pickup day) so each day folder gets few, well-sized files.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import ntz_lit
from farebox.operators.conform import FEEDS, conform, union_feeds
from farebox.operators.dedup import dedup_trips
from farebox.operators.derive import with_duration, with_pickup_date
from farebox.operators.quality import RULE_NAMES, apply_rules
from farebox.schemas import SILVER, SILVER_COLUMNS, SILVER_PARTITIONS, TRIP_KEY

DEFAULT_YEAR = 2024


def file_year_rows(raw: DataFrame, year: int) -> DataFrame:
    """The raw rows whose file (Bronze partition) year is ``year``."""
    return raw.filter(F.col("year") == year)


def conformed_feeds(raws: dict[str, DataFrame], year: int) -> dict[str, DataFrame]:
    """Each feed's rows of file year ``year``, conformed."""
    return {name: conform(file_year_rows(raw, year), FEEDS[name]) for name, raw in raws.items()}


def conformed_trips(raws: dict[str, DataFrame], year: int) -> DataFrame:
    """All conformed trips of file year ``year``, feeds in the given order."""
    return union_feeds(*conformed_feeds(raws, year).values())


def _pickup_range_hint(raw: DataFrame, feed: str, year: int) -> DataFrame:
    """Restate the year rule on the raw pickup column so the scan can skip row groups.

    Equivalent to the year rule in the UTC session the jobs pin (the conversion
    keeps wall-clock values), so it removes only rows the rules reject anyway.
    """
    col = F.col(FEEDS[feed].pickup)
    return raw.filter((col >= ntz_lit(dt.datetime(year, 1, 1))) & (col < ntz_lit(dt.datetime(year + 1, 1, 1))))


def clean_trips(raws: dict[str, DataFrame], year: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Conformed trips passing every rule, with duration and pickup date; repeats kept.

    ``carry`` lists raw columns (such as the file ``year`` and ``month``) kept
    after the trip columns.
    """
    hinted = {
        name: _pickup_range_hint(file_year_rows(raw, year), name, year) for name, raw in raws.items()
    }
    trips = union_feeds(*[conform(raw, FEEDS[name], carry) for name, raw in hinted.items()])
    pre = [n for n in RULE_NAMES if n != "duration"]
    trips = apply_rules(trips, year, pre)
    trips = with_pickup_date(with_duration(trips))
    return apply_rules(trips, year, ["duration"])


def build_silver(raws: dict[str, DataFrame], year: int = DEFAULT_YEAR, for_layout: bool = False) -> DataFrame:
    """One year of Silver trips in the fixed 13-column shape.

    Deduplication is an aggregation with a map-side partial step, so even a
    group of copies holding a large share of all rows collapses before the
    shuffle.  ``for_layout=True`` then asks adaptive execution to rebalance the
    rows on (feed, pickup day): rows of one day folder meet in as few tasks as
    their size allows (few files per folder), while a day that is too large is
    split over several tasks instead of landing in one.
    """
    silver = silver_projection(dedup_trips(clean_trips(raws, year), TRIP_KEY))
    if for_layout:
        silver = silver.hint("rebalance", *SILVER_PARTITIONS)
    return silver


def silver_of_days(raws: dict[str, DataFrame], year: int, days: list[dt.date]) -> DataFrame:
    """Silver trips picked up on ``days``, built from the raw rows of those days only.

    Neighbouring days are joined to spans of the raw pickup time, by which the scan skips row groups.
    """
    firsts = [d for d in days if d - dt.timedelta(1) not in days]
    lasts = [d for d in days if d + dt.timedelta(1) not in days]
    midnight = dt.time()

    def in_spans(pickup: str):
        spans = [(F.col(pickup) >= ntz_lit(dt.datetime.combine(a, midnight)))
                 & (F.col(pickup) < ntz_lit(dt.datetime.combine(b + dt.timedelta(1), midnight))) for a, b in zip(sorted(firsts), sorted(lasts))]
        return reduce(or_, spans, F.lit(False))

    return build_silver({feed: raw.filter(in_spans(FEEDS[feed].pickup)) for feed, raw in raws.items()}, year)


def silver_projection(df: DataFrame) -> DataFrame:
    """Exactly the 13 Silver columns, in order, with their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER.fields])


def empty_silver(spark) -> DataFrame:
    return spark.createDataFrame([], SILVER)


__all__ = ["build_silver", "clean_trips", "conformed_trips", "conformed_feeds", "silver_projection",
           "SILVER_COLUMNS", "DEFAULT_YEAR", "empty_silver"]
