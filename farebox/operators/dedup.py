"""Collapse repeated trips to one survivor per natural trip key.

The survivor is chosen by value, not by arrival: the row with the smallest
``(passenger_count, trip_distance, fare_amount, tip_amount)``, ascending with
nulls last.  Rows that tie on all four are identical in every Silver column, so
the result is fully determined and independent of partitioning or row order.

It is written as an aggregation with a partial (map-side) step, so a key that is
repeated millions of times collapses before the shuffle instead of being sorted in
one task.  The minimum of a struct would make Spark sort all trips on both sides of the
shuffle, since its hash aggregation only takes values of fixed size.  The quality rules
bound the ordering values of a clean trip, so all four fit into one number, and the
minimum of that needs no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schemas import SURVIVOR_ORDER, TRIP_KEY

# Each ordering value as a whole number of a fixed number of digits; a null is all nines.
# Clean trips have at most 8 passengers, less than 200 miles and a fare below 1000.
DIGITS = {"passenger_count": 1, "trip_distance": 5, "fare_amount": 6}
# Tips have no rule: in cents, any decimal(12,2) fits once it is made positive.
TIP_DIGITS = 13
LOWEST_TIP = 10**12


def _coded(value: Column, digits: int) -> Column:
    return F.coalesce(value.cast("long"), F.lit(10**digits - 1))


def survivor_number() -> Column:
    """A number whose order is the survivor order of clean trips."""
    first = F.lit(0).cast("long")
    for name, digits in DIGITS.items():
        value = F.col(name) if name == "passenger_count" else F.col(name) * 100
        first = first * 10**digits + _coded(value, digits)
    tip = _coded(F.col("tip_amount") * 100 + LOWEST_TIP, TIP_DIGITS)
    return first.cast("decimal(12,0)") * F.lit(10**TIP_DIGITS).cast("decimal(14,0)") + tip.cast("decimal(13,0)")


def survivor_values(number: Column, types: dict[str, str]) -> dict[str, Column]:
    """The ordering values that ``number`` was made of."""
    shift = F.lit(10**TIP_DIGITS).cast("decimal(14,0)")
    tip = (number % shift).cast("long")
    values = {"tip_amount": F.when(tip != 10**TIP_DIGITS - 1, (tip - LOWEST_TIP).cast("decimal(14,0)") / 100)}
    rest = F.call_function("div", number, shift)
    for name, digits in reversed(DIGITS.items()):
        value = rest % 10**digits
        amount = value if name == "passenger_count" else value.cast("decimal(14,0)") / 100
        values[name] = F.when(value != 10**digits - 1, amount)
        rest = F.call_function("div", rest, F.lit(10**digits))
    return {name: value.cast(types[name]).alias(name) for name, value in values.items()}


def dedup_trips(df: DataFrame, key: list[str] = TRIP_KEY) -> DataFrame:
    """One row per ``key`` value (nulls equal), keeping the survivor row.

    ``df`` holds clean trips: rows that pass the quality rules.  Columns beside the key and
    the ordering values must follow from the key, as the duration and the pickup date do.
    """
    derived = [c for c in df.columns if c not in key and c not in SURVIVOR_ORDER]
    kept = df.groupBy(*key).agg(F.min(survivor_number()).alias("_number"), *[F.first(c).alias(c) for c in derived])
    values = survivor_values(F.col("_number"), dict(df.dtypes))
    return kept.select(*[values.get(c, F.col(c)) for c in df.columns])
