"""Fixed schemas of the trip layers, the Gold tables and the run ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# Common trip shape every feed is conformed to, in order.
CONFORMED = T.StructType(
    [
        T.StructField("trip_type", T.StringType()),
        T.StructField("vendor_id", T.ShortType()),
        T.StructField("pickup_datetime", T.TimestampType()),
        T.StructField("dropoff_datetime", T.TimestampType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DecimalType(14, 2)),
        T.StructField("pu_location_id", T.ShortType()),
        T.StructField("do_location_id", T.ShortType()),
        T.StructField("fare_amount", T.DecimalType(12, 2)),
        T.StructField("tip_amount", T.DecimalType(12, 2)),
        T.StructField("total_amount", T.DecimalType(12, 2)),
    ]
)

# Silver: the conformed shape plus the two derived columns, in order.
SILVER = T.StructType(
    list(CONFORMED.fields)
    + [
        T.StructField("trip_duration_s", T.IntegerType()),
        T.StructField("pickup_date", T.DateType()),
    ]
)
SILVER_COLUMNS = SILVER.fieldNames()

# Natural trip key: one Silver row per value, nulls equal to each other.
TRIP_KEY = [
    "trip_type",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "total_amount",
]

# Survivor order among repeats of a trip key, ascending with nulls last.
SURVIVOR_ORDER = ["passenger_count", "trip_distance", "fare_amount", "tip_amount"]

# Silver folders: one per feed and pickup day.
SILVER_PARTITIONS = ["trip_type", "pickup_date"]

# Grain of the hourly fact.
FACT_GRAIN = ["pickup_hour", "pu_location_id", "vendor_id", "trip_type"]

# Hourly fact straight out of the aggregate.
HOURLY = T.StructType(
    [
        T.StructField("pickup_hour", T.TimestampType()),
        T.StructField("pu_location_id", T.ShortType()),
        T.StructField("vendor_id", T.ShortType()),
        T.StructField("trip_type", T.StringType()),
        T.StructField("trip_count", T.IntegerType()),
        T.StructField("total_passengers", T.IntegerType()),
        T.StructField("sum_fare_amount", T.DecimalType(22, 2)),
        T.StructField("sum_tip_amount", T.DecimalType(22, 2)),
        T.StructField("sum_trip_distance", T.DecimalType(24, 2)),
        T.StructField("avg_trip_duration_s", T.DoubleType()),
    ]
)

# The Gold fact table as declared.
FACT = T.StructType(
    [
        T.StructField("pickup_hour", T.TimestampType()),
        T.StructField("pu_location_id", T.ShortType()),
        T.StructField("vendor_id", T.ShortType()),
        T.StructField("trip_type", T.StringType()),
        T.StructField("trip_count", T.IntegerType()),
        T.StructField("total_passengers", T.IntegerType()),
        T.StructField("sum_fare_amount", T.DecimalType(12, 2)),
        T.StructField("sum_tip_amount", T.DecimalType(12, 2)),
        T.StructField("sum_trip_distance", T.DecimalType(14, 2)),
        T.StructField("avg_trip_duration_s", T.DecimalType(10, 2)),
        T.StructField("source_run_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
FACT_COLUMNS = FACT.fieldNames()

# The zone dimension.
DIM_LOCATION = T.StructType(
    [
        T.StructField("location_id", T.ShortType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# The run ledger, one row per job run.
PIPELINE_RUN = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
PIPELINE_RUN_COLUMNS = PIPELINE_RUN.fieldNames()

RUN_STATUSES = ("running", "success", "failed")
