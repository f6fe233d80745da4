"""Declarative quality rules for conformed trips.

A rule is a named predicate over the conformed columns (plus the derived
``trip_duration_s``).  A trip is kept only when every predicate is TRUE, so a
null in a tested value rejects the trip.  Rules are tested on converted values:
a raw distance of 0.004 is 0.00 after conversion to cents and fails.

The same rule list drives the Silver filter, the per-rule reject report and the
quarantine of rejected trips, so the three can never disagree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import count_where, is_true, timestamp_lit, whole_seconds_between


@dataclass(frozen=True)
class Rule:
    name: str
    # Builds the keep-predicate for a job year.
    predicate: Callable[[int], Column]


def _pickup_in_year(year: int) -> Column:
    start = timestamp_lit(dt.datetime(year, 1, 1))
    end = timestamp_lit(dt.datetime(year + 1, 1, 1))
    # A range, not year(): a range on the timestamp can reach the scan.
    return (F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end)


def duration_column() -> Column:
    """Trip duration in whole seconds, as Silver derives it."""
    return whole_seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))


# Rule names in the order a rejected trip's first failure is reported.
RULES: tuple[Rule, ...] = (
    Rule(
        "times_present",
        lambda y: F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull(),
    ),
    Rule("time_order", lambda y: F.col("pickup_datetime") < F.col("dropoff_datetime")),
    Rule("year", _pickup_in_year),
    Rule("passengers", lambda y: F.col("passenger_count").between(1, 8)),
    Rule("distance", lambda y: (F.col("trip_distance") > 0) & (F.col("trip_distance") < 200)),
    Rule("fare", lambda y: (F.col("fare_amount") > 0) & (F.col("fare_amount") < 1000)),
    Rule("total", lambda y: (F.col("total_amount") > 0) & (F.col("total_amount") < 1000)),
    Rule(
        "locations",
        lambda y: F.col("pu_location_id").between(1, 265) & F.col("do_location_id").between(1, 265),
    ),
    Rule("duration", lambda y: duration_column().between(30, 21600)),
)

RULE_NAMES = tuple(r.name for r in RULES)
RULES_BY_NAME = {r.name: r for r in RULES}


def keep(rule_names: tuple[str, ...] | list[str], year: int) -> Column:
    """TRUE when every named rule holds; a null result counts as failure."""
    return reduce(lambda a, b: a & b, [is_true(RULES_BY_NAME[n].predicate(year)) for n in rule_names])


def apply_rules(df: DataFrame, year: int, rule_names=RULE_NAMES) -> DataFrame:
    """Keep the trips passing every named rule."""
    return df.filter(keep(rule_names, year))


def filter_rule(df: DataFrame, name: str, year: int = 2024) -> DataFrame:
    """Keep the trips passing one rule."""
    return df.filter(is_true(RULES_BY_NAME[name].predicate(year)))


def first_failed_rule(year: int) -> Column:
    """Name of the first rule a trip fails, in rule order; null when it passes all."""
    expr = F.lit(None).cast("string")
    for rule in reversed(RULES):
        expr = F.when(~is_true(rule.predicate(year)), F.lit(rule.name)).otherwise(expr)
    return expr


def rejects_by_rule(conformed_feeds: dict[str, DataFrame], year: int) -> DataFrame:
    """Per feed and rule: trips failing that rule on its own, and trips checked.

    One global aggregation per feed with one conditional count per rule, so every
    feed gets a row even when it has no trips; the partial aggregates keep the
    shuffle to one row per task.  The wide row is then unpivoted to one row per
    rule.
    """
    per_feed = [
        df.agg(
            F.count(F.lit(1)).alias("checked_rows"),
            *[count_where(~is_true(r.predicate(year))).alias(r.name) for r in RULES],
        ).select(F.lit(name).alias("trip_type"), "*")
        for name, df in conformed_feeds.items()
    ]
    return unpivot_rule_counts(reduce(DataFrame.unionByName, per_feed))


def unpivot_rule_counts(counts: DataFrame) -> DataFrame:
    """(trip_type, checked_rows, one column per rule) -> one row per (trip_type, rule)."""
    long = counts.unpivot(
        ["trip_type", "checked_rows"], list(RULE_NAMES), "rule", "failed_rows"
    )
    return long.select(
        "trip_type",
        "rule",
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
        F.col("checked_rows").cast("bigint").alias("checked_rows"),
    )


def quarantine(conformed: DataFrame, year: int) -> DataFrame:
    """Every trip failing a rule, with ``reason`` = the first rule it fails."""
    return conformed.withColumn("reason", first_failed_rule(year)).filter(F.col("reason").isNotNull())
