"""Scalar column helpers shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_cents(c: Column, precision: int) -> Column:
    """Round a number half up to two decimals; null when it does not fit."""
    return c.try_cast(T.DecimalType(precision, 2))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, each end floored to a whole second first.

    Null when the difference does not fit an int.
    """
    return (F.unix_seconds(end) - F.unix_seconds(start)).try_cast(T.IntegerType())


def hour_of(ts: Column) -> Column:
    """The timestamp truncated to its hour."""
    return F.date_trunc("hour", ts)


def month_start(ts: Column) -> Column:
    """The first day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def year_start(year: int) -> dt.datetime:
    return dt.datetime(year, 1, 1)


def timestamp_lit(value: dt.datetime) -> Column:
    """A timestamp literal from a naive wall-clock value (read in the UTC session)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampType())


def ntz_lit(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, comparable with raw feed timestamps."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def key_text(*cols: Column) -> Column:
    """Key columns as text joined by ``|``, a null written as empty."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def count_where(cond: Column) -> Column:
    """Number of rows where the condition is true (null counts as not true)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def is_true(cond: Column) -> Column:
    """The condition with null read as false."""
    return F.coalesce(cond, F.lit(False))
