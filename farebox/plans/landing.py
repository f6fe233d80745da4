"""Landing monthly feed files into Bronze.

``plan_units`` expands an inclusive month range across feeds, ``missing_units``
keeps the units with no landed object, and ``land_units`` copies each missing
unit's published rows into its zero-padded Bronze folder.  Existence is the
only test, so a republished month is never refreshed.

A unit is one monthly file: its rows are written by one Spark job whose output
becomes visible only when the job commits (the ``_SUCCESS`` marker), so a
failed or stopped unit leaves nothing a later run mistakes for a landed one.
Units are independent; several are submitted at once from a small thread pool
and one failure does not stop the others.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import ntz_lit
from farebox.sources import files
from farebox.sources.bronze import unit_path

KNOWN_FEEDS = ("yellow", "green")
FIRST_YEAR = 2009

UNIT = T.StructType(
    [T.StructField("trip_type", T.StringType()), T.StructField("year", T.IntegerType()),
     T.StructField("month", T.IntegerType())]
)


class LandingInputError(ValueError):
    """A month range or feed list the landing job refuses."""


def parse_year_month(value: str, today: dt.date | None = None) -> tuple[int, int]:
    """``YYYY-MM`` with month 1-12 and year 2009 to the current year."""
    today = today or dt.date.today()
    parts = value.strip().split("-")
    if len(parts) != 2 or not all(p.isdigit() for p in parts) or len(parts[0]) != 4:
        raise LandingInputError(f"expected YYYY-MM, got {value!r}")
    year, month = int(parts[0]), int(parts[1])
    if not 1 <= month <= 12:
        raise LandingInputError(f"month out of range in {value!r}")
    if not FIRST_YEAR <= year <= today.year:
        raise LandingInputError(f"year must be {FIRST_YEAR} to {today.year}: {value!r}")
    return year, month


def parse_feeds(feeds) -> list[str]:
    """Trimmed, lower-cased, known feed names, in the given order without repeats."""
    items = feeds.split(",") if isinstance(feeds, str) else list(feeds)
    names = [f.strip().lower() for f in items if f.strip()]
    unknown = [f for f in names if f not in KNOWN_FEEDS]
    if unknown or not names:
        raise LandingInputError(f"unknown feed(s): {unknown or feeds!r}")
    return list(dict.fromkeys(names))


def validate_range(start: str, end: str, feeds, today: dt.date | None = None):
    s, e = parse_year_month(start, today), parse_year_month(end, today)
    if s > e:
        raise LandingInputError(f"start {start} is after end {end}")
    return s, e, parse_feeds(feeds)


def plan_units(spark: SparkSession, start: str, end: str, feeds=KNOWN_FEEDS, today: dt.date | None = None) -> DataFrame:
    """One row per (feed, year, month) of the inclusive range; months via ``sequence``."""
    (sy, sm), (ey, em), names = validate_range(start, end, feeds, today)
    months = F.sequence(
        F.make_date(F.lit(sy), F.lit(sm), F.lit(1)),
        F.make_date(F.lit(ey), F.lit(em), F.lit(1)),
        F.expr("INTERVAL 1 MONTH"),
    )
    feeds_arr = F.array(*[F.lit(n) for n in names])
    grid = spark.range(1).select(F.explode(months).alias("m")).select(
        "m", F.explode(feeds_arr).alias("trip_type")
    )
    return grid.select(
        "trip_type", F.year("m").cast("int").alias("year"), F.month("m").cast("int").alias("month")
    )


# A landed object: .../{feed}/year=YYYY/month=MM/{feed}_tripdata_YYYY-MM.parquet at the end
# of the path, zero-padded and case-sensitive.
LANDED_PATTERN = r"/([a-z]+)/year=([0-9]{4})/month=([0-9]{2})/\1_tripdata_\2-\3\.parquet$"


def landed_units(listing: DataFrame) -> DataFrame:
    """Units with a landed object in a Bronze listing (a ``path`` column)."""
    p = F.col("path")
    ok = listing.filter(p.rlike(LANDED_PATTERN))
    return ok.select(
        F.regexp_extract(p, LANDED_PATTERN, 1).alias("trip_type"),
        F.regexp_extract(p, LANDED_PATTERN, 2).cast("int").alias("year"),
        F.regexp_extract(p, LANDED_PATTERN, 3).cast("int").alias("month"),
    ).dropDuplicates()


def missing_units(units: DataFrame, listing: DataFrame) -> DataFrame:
    """Planned units without a landed object."""
    return units.join(landed_units(listing), ["trip_type", "year", "month"], "left_anti")


def bronze_listing(spark: SparkSession, root: str) -> DataFrame:
    """Committed unit objects under a Bronze root written by :func:`land_units`.

    A unit folder counts only once its job committed (``_SUCCESS`` present).
    The listing is one entry per monthly unit, so it is built on the driver.
    """
    entries = files.glob(spark, f"{root.rstrip('/')}/*/year=*/month=*/*_tripdata_*.parquet")
    rows = []
    for e in entries:
        if e.is_dir and not files.exists(spark, f"{e.path}/_SUCCESS"):
            continue
        rows.append((e.path, e.size_bytes, dt.datetime.fromtimestamp(e.modified_ms / 1000, dt.timezone.utc).replace(tzinfo=None)))
    schema = "path string, size_bytes bigint, modified_at timestamp"
    return spark.createDataFrame(rows, schema)


@dataclass
class UnitResult:
    trip_type: str
    year: int
    month: int
    status: str
    rows_written: int
    off_month_rows: int
    error: str | None = None


def _off_month(pickup: F.Column, year: int, month: int) -> F.Column:
    start = dt.datetime(year, month, 1)
    nxt = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    lo, hi = ntz_lit(start), ntz_lit(nxt)
    p = pickup.cast(T.TimestampNTZType())
    return p.isNull() | (p < lo) | (p >= hi)


PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}


def land_unit(feed_raw: DataFrame, feed: str, year: int, month: int, root: str) -> UnitResult:
    """Copy one unit's published rows, unchanged, into its Bronze folder.

    Rows land in the file's nominal month whatever their timestamps say;
    ``off_month_rows`` counts those whose pickup is null or outside the month.
    The year and month are the folder names, not columns of the file.
    """
    source = feed_raw.filter((F.col("year") == year) & (F.col("month") == month)).drop("year", "month")
    try:
        if source.isEmpty():
            return UnitResult(feed, year, month, "failed", 0, 0, "no published rows")
        obs = Observation(f"land-{feed}-{year}-{month}")
        observed = source.observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(_off_month(F.col(PICKUP_COLUMN[feed]), year, month)).alias("off_month"),
        )
        observed.write.mode("overwrite").option("compression", "snappy").parquet(unit_path(root, feed, year, month))
        got = obs.get
        return UnitResult(feed, year, month, "uploaded", int(got["rows"]), int(got["off_month"]))
    except Exception as exc:  # one failed unit must not stop the others
        return UnitResult(feed, year, month, "failed", 0, 0, f"{type(exc).__name__}: {exc}"[:500])


def land_units(raws: dict[str, DataFrame], units: list[tuple[str, int, int]], root: str,
               parallelism: int = 4) -> list[UnitResult]:
    """Land each unit; up to ``parallelism`` units run as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(land_unit, raws[f], f, y, m, root) for f, y, m in units]
        return [f.result() for f in futures]


def unit_results_frame(spark: SparkSession, results: list[UnitResult]) -> DataFrame:
    schema = ("trip_type string, year int, month int, status string, rows_written bigint, "
              "off_month_rows bigint")
    return spark.createDataFrame(
        [(r.trip_type, r.year, r.month, r.status, r.rows_written, r.off_month_rows) for r in results], schema
    )


@dataclass
class IngestReport:
    units: DataFrame  # trip_type, year, month, status, rows_landed
    planned: int
    uploaded: int
    skipped: int
    failed: int
    rows_uploaded: int

    def raise_on_failure(self) -> None:
        if self.failed:
            raise RuntimeError(f"{self.failed} of {self.planned} units failed to land")


def ingest_months(spark: SparkSession, raws: dict[str, DataFrame], listing: DataFrame, root: str,
                  start: str, end: str, feeds=KNOWN_FEEDS, today: dt.date | None = None,
                  parallelism: int = 4) -> IngestReport:
    """Plan the range, skip landed units, land the rest, and report every unit.

    The plan is (months x feeds) rows, so the missing units are collected to
    drive one landing job each.
    """
    planned = plan_units(spark, start, end, feeds, today)
    missing = missing_units(planned, listing).orderBy("year", "month", "trip_type").collect()
    results = land_units(raws, [(r.trip_type, r.year, r.month) for r in missing], root, parallelism)
    landed = unit_results_frame(spark, results)
    report = (
        planned.join(landed, ["trip_type", "year", "month"], "left")
        .select(
            "trip_type", "year", "month",
            F.coalesce(F.col("status"), F.lit("skipped")).alias("status"),
            F.when(F.col("status") == "uploaded", F.col("rows_written")).otherwise(F.lit(0)).cast("bigint")
            .alias("rows_landed"),
        )
    )
    n_planned = planned.count()
    uploaded = sum(r.status == "uploaded" for r in results)
    failed = sum(r.status == "failed" for r in results)
    return IngestReport(
        units=report,
        planned=n_planned,
        uploaded=uploaded,
        skipped=n_planned - len(results),
        failed=failed,
        rows_uploaded=sum(r.rows_written for r in results if r.status == "uploaded"),
    )


def landing_summary(units: DataFrame) -> DataFrame:
    """One row totalling a landing run's units by outcome and the rows landed."""
    return units.agg(
        F.count(F.lit(1)).alias("planned"),
        F.count_if(F.col("status") == "uploaded").alias("uploaded"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.coalesce(F.sum("rows_landed"), F.lit(0)).cast("bigint").alias("rows_uploaded"),
    )
