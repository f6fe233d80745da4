"""The zone dimension: parse the zone lookup, clean it, and upsert it by zone id.

The dimension is keyed by a smallint zone id, so every frame here is bounded by
65,536 rows whatever the size of the inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import timestamp_lit

# Header names of the zone lookup and the parsed column each becomes.
ZONE_HEADERS = {"LocationID": "location_id", "Borough": "borough", "Zone": "zone", "service_zone": "service_zone"}

# Declared widths of the dimension's text columns.
BOROUGH_WIDTH = 50
ZONE_WIDTH = 100
SERVICE_ZONE_WIDTH = 50

UNKNOWN = "Unknown"


class ZoneParseError(ValueError):
    """The zone lookup has an id that is not an integer."""


def parse_zones(text: DataFrame) -> DataFrame:
    """Typed zone rows from the lookup's text columns (selected by header name).

    ``text`` carries ``row_no`` and the header columns as strings.  A header
    column that is missing reads as empty text.  Values are kept exactly: no
    trimming, no case change, nulls stay null.  Raises
    :class:`ZoneParseError` when any id is not an integer.
    """
    cols = {h: (F.col(h) if h in text.columns else F.lit("")).cast("string") for h in ZONE_HEADERS}
    bad = text.select(cols["LocationID"].alias("id")).filter(
        F.col("id").isNotNull() & F.col("id").try_cast(T.IntegerType()).isNull()
    )
    sample = bad.limit(1).collect()
    if sample:
        raise ZoneParseError(f"LocationID is not an integer: {sample[0]['id']!r}")
    return text.select(
        F.col("row_no").cast("bigint").alias("row_no"),
        cols["LocationID"].cast(T.IntegerType()).alias("location_id"),
        cols["Borough"].alias("borough"),
        cols["Zone"].alias("zone"),
        cols["service_zone"].alias("service_zone"),
    )


def _name_or_unknown(c, width: int):
    return F.substring(F.when(c.isNull() | (c == ""), F.lit(UNKNOWN)).otherwise(c), 1, width)


def clean_zones(parsed: DataFrame) -> DataFrame:
    """Default and cut zone texts to the dimension's widths.

    Empty or null borough and zone become ``Unknown``; an empty service zone
    becomes null.  Then the three are cut to 50, 100 and 50 characters.
    Nothing is trimmed; ``N/A`` and spaces stay as they are.
    """
    sz = F.col("service_zone")
    return parsed.select(
        "row_no",
        "location_id",
        _name_or_unknown(F.col("borough"), BOROUGH_WIDTH).alias("borough"),
        _name_or_unknown(F.col("zone"), ZONE_WIDTH).alias("zone"),
        F.when(sz.isNull() | (sz == ""), F.lit(None).cast("string"))
        .otherwise(F.substring(sz, 1, SERVICE_ZONE_WIDTH))
        .alias("service_zone"),
    )


def latest_per_zone(cleaned: DataFrame) -> DataFrame:
    """One row per zone id: the one latest in file order (highest ``row_no``)."""
    best = F.max_by(F.struct("borough", "zone", "service_zone"), F.col("row_no")).alias("_latest")
    return cleaned.groupBy("location_id").agg(best).select(
        F.col("location_id").try_cast(T.ShortType()).alias("location_id"),
        "_latest.borough",
        "_latest.zone",
        "_latest.service_zone",
    )


def upsert_zones(old: DataFrame, cleaned: DataFrame, clock: dt.datetime) -> DataFrame:
    """Merge cleaned zones into the dimension by id, with the action taken per id.

    A matching id takes all three new attributes (even a null service zone) and
    keeps its ``created_at``; a new id is inserted with ``created_at`` = clock;
    an id only in the old dimension is kept.  Presence flags choose the side, so
    a null update is applied rather than lost to ``coalesce``.
    """
    new = latest_per_zone(cleaned).select(
        "location_id",
        F.col("borough").alias("_n_borough"),
        F.col("zone").alias("_n_zone"),
        F.col("service_zone").alias("_n_service_zone"),
        F.lit(True).alias("_is_new"),
    )
    cur = old.select(
        F.col("location_id").cast(T.ShortType()).alias("location_id"),
        F.col("borough").alias("_o_borough"),
        F.col("zone").alias("_o_zone"),
        F.col("service_zone").alias("_o_service_zone"),
        F.col("created_at").alias("_o_created_at"),
        F.lit(True).alias("_is_old"),
    )
    both = cur.join(new, "location_id", "full_outer")
    is_new = F.coalesce(F.col("_is_new"), F.lit(False))
    is_old = F.coalesce(F.col("_is_old"), F.lit(False))
    changed = (
        ~F.col("_o_borough").eqNullSafe(F.col("_n_borough"))
        | ~F.col("_o_zone").eqNullSafe(F.col("_n_zone"))
        | ~F.col("_o_service_zone").eqNullSafe(F.col("_n_service_zone"))
    )

    def pick(name: str):
        return F.when(is_new, F.col(f"_n_{name}")).otherwise(F.col(f"_o_{name}")).alias(name)

    action = (
        F.when(is_new & is_old, F.when(changed, F.lit("updated")).otherwise(F.lit("unchanged")))
        .when(is_new, F.lit("inserted"))
        .otherwise(F.lit("kept"))
    )
    return both.select(
        F.col("location_id").cast(T.ShortType()).alias("location_id"),
        pick("borough"),
        pick("zone"),
        pick("service_zone"),
        F.when(is_old, F.col("_o_created_at")).otherwise(timestamp_lit(clock)).alias("created_at"),
        action.alias("action"),
    )


def zones_by_borough(dim: DataFrame, borough: str) -> DataFrame:
    """Zones of one borough, matched exactly (case and spaces count)."""
    return dim.filter(F.col("borough") == F.lit(borough)).select("location_id", "borough", "zone", "service_zone")
