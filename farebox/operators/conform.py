"""Conform raw feeds to the common trip shape.

Each feed is described by data (:class:`FeedShape`): which raw column feeds each
conformed column, and the raw types the feed publishes.  A third feed with the
same meaning is one more ``FeedShape``.

Raw values go through ``try_cast`` so that one value that does not fit (a zone
id of 65636, a distance of 1e20) becomes null and is rejected by the quality
rules, instead of wrapping to a valid-looking value or aborting the job.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import to_cents
from farebox.schemas import CONFORMED


@dataclass(frozen=True)
class FeedShape:
    """How one feed's raw columns map onto the conformed trip columns."""

    name: str
    pickup: str
    dropoff: str
    # Raw column name -> Spark SQL type the feed publishes it as.
    raw_types: dict[str, str] = field(default_factory=dict)

    def source_columns(self) -> dict[str, str]:
        """Conformed column -> raw column."""
        return {
            "vendor_id": "VendorID",
            "pickup_datetime": self.pickup,
            "dropoff_datetime": self.dropoff,
            "passenger_count": "passenger_count",
            "trip_distance": "trip_distance",
            "pu_location_id": "PULocationID",
            "do_location_id": "DOLocationID",
            "fare_amount": "fare_amount",
            "tip_amount": "tip_amount",
            "total_amount": "total_amount",
        }

    @property
    def used_columns(self) -> list[str]:
        return list(self.source_columns().values())


YELLOW = FeedShape(
    name="yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    raw_types={
        "VendorID": "int",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "PULocationID": "int",
        "DOLocationID": "int",
        "fare_amount": "double",
        "tip_amount": "double",
        "total_amount": "double",
    },
)

GREEN = FeedShape(
    name="green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    raw_types={
        "VendorID": "int",
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "double",
        "trip_distance": "double",
        "PULocationID": "int",
        "DOLocationID": "int",
        "fare_amount": "double",
        "tip_amount": "double",
        "total_amount": "double",
    },
)

FEEDS = {YELLOW.name: YELLOW, GREEN.name: GREEN}

# Money and distance columns: conformed column -> decimal precision (scale 2).
_CENTS = {"trip_distance": 14, "fare_amount": 12, "tip_amount": 12, "total_amount": 12}


def conform(raw: DataFrame, feed: FeedShape, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rename and type one raw feed into the common trip shape, tagged with the feed name.

    One output row per input row; repeats are kept and nothing fails.  A feed
    column that happens to be called ``trip_type`` (the green hail kind) is never
    used: the tag is always the feed name.  ``carry`` lists raw columns (such as
    the file ``year`` and ``month``) passed through after the trip columns.
    """
    sources = feed.source_columns()
    cols = [F.lit(feed.name).alias("trip_type")]
    for fld in CONFORMED.fields[1:]:
        src = F.col(sources[fld.name])
        if fld.name in _CENTS:
            value = to_cents(src, _CENTS[fld.name])
        elif fld.name in ("pickup_datetime", "dropoff_datetime"):
            # Zone-less wall-clock values; the UTC session keeps them unchanged.
            value = src.cast("timestamp")
        else:
            value = src.try_cast(fld.dataType)
        cols.append(value.alias(fld.name))
    return raw.select(*cols, *[F.col(c) for c in carry])


def union_feeds(*conformed: DataFrame) -> DataFrame:
    """UNION ALL of conformed feeds, matched by column name."""
    return reduce(DataFrame.unionByName, conformed)
