"""Models trained with Spark MLlib on trip data: tipping, demand, zone profiles, fare anomalies.

Features are built with DataFrame expressions and assembled with
``VectorAssembler``; training and scoring are distributed MLlib estimators.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import timestamp_lit
from farebox.session import materialize

# Training rows that one task keeps in memory and reads again for every level of every tree.
TASK_ROWS = 1_000_000


# ----------------------------------------------------------------- tipping


def tip_training_rows(yellow: DataFrame) -> DataFrame:
    """Card and cash trips with a plausible fare, labelled ``tipped`` (tip > 0; a missing tip counts as none), with model features.

    The tip and the total (which includes the tip) are never features.
    """
    rows = yellow.filter(F.col("payment_type").isin(1, 2) & (F.col("fare_amount") > 0) & (F.col("fare_amount") < 1000))
    pickup = F.col("tpep_pickup_datetime").cast("timestamp")
    dropoff = F.col("tpep_dropoff_datetime").cast("timestamp")
    return rows.select(
        F.col("month").cast("int").alias("month"),
        F.coalesce(F.col("tip_amount") > 0, F.lit(False)).cast("double").alias("label"),
        F.col("payment_type").cast("double").alias("payment_type"),
        F.coalesce(F.col("VendorID").cast("double"), F.lit(0.0)).alias("vendor"),
        F.coalesce(F.col("passenger_count").cast("double"), F.lit(-1.0)).alias("passengers"),
        F.coalesce(F.col("RatecodeID").cast("double"), F.lit(-1.0)).alias("ratecode"),
        F.col("trip_distance").cast("double").alias("distance"),
        F.col("fare_amount").cast("double").alias("fare"),
        F.coalesce(F.col("extra"), F.lit(0.0)).alias("extra"),
        F.coalesce(F.col("tolls_amount"), F.lit(0.0)).alias("tolls"),
        F.coalesce(F.col("congestion_surcharge"), F.lit(-1.0)).alias("congestion"),
        F.coalesce(F.col("Airport_fee"), F.lit(-1.0)).alias("airport_fee"),
        F.col("PULocationID").cast("double").alias("pu"),
        F.col("DOLocationID").cast("double").alias("do"),
        F.coalesce(F.hour(pickup), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce((F.unix_seconds(dropoff) - F.unix_seconds(pickup)).cast("double"), F.lit(0.0)).alias("seconds"),
    )


TIP_FEATURES = ["payment_type", "vendor", "passengers", "ratecode", "distance", "fare", "extra", "tolls",
                "congestion", "airport_fee", "pu", "do", "hour", "seconds"]


def spread(rows: DataFrame, per_task: int) -> DataFrame:
    """The rows in partitions of about ``per_task`` at most; a compact file may hold far more in one."""
    parts = math.ceil(rows.count() / per_task)
    return rows.repartition(parts) if parts > rows.rdd.getNumPartitions() else rows


def tip_classifier(yellow: DataFrame, train_months=range(1, 10), test_months=range(10, 13)) -> DataFrame:
    """Train on the earlier file months, score the later ones; one row: test rows and accuracy."""
    rows = tip_training_rows(yellow)
    train = rows.filter(F.col("month").isin(list(train_months)))
    test = rows.filter(F.col("month").isin(list(test_months)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=TIP_FEATURES, outputCol="features", handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=11),
    ]).fit(spread(train, TASK_ROWS))
    scored = model.transform(test)
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


# ----------------------------------------------------------------- demand


def demand_features(dense: DataFrame) -> DataFrame:
    """Per (zone, hour) of a dense hourly series: lagged counts known one hour ahead.

    Windows are per zone over a calendar-bounded series (8,784 rows a year).
    """
    w = Window.partitionBy("pu_location_id").orderBy("pickup_hour")

    def lag(k: int):
        return F.coalesce(F.lag("trips", k).over(w), F.lit(0)).cast("double")

    def trailing(a: int, b: int):
        return F.coalesce(F.avg("trips").over(w.rowsBetween(-a, -b)), F.lit(0.0))

    return dense.select(
        "pu_location_id", "pickup_hour", "trips",
        lag(1).alias("lag_1"), lag(2).alias("lag_2"), lag(24).alias("lag_24"), lag(168).alias("lag_168"),
        lag(336).alias("lag_336"), lag(504).alias("lag_504"),
        trailing(24, 1).alias("mean_24"), trailing(168, 1).alias("mean_168"),
    )


DEMAND_FEATURES = ["lag_1", "lag_2", "lag_24", "lag_168", "lag_336", "lag_504", "mean_24", "mean_168"]


def weekly_median() -> F.Column:
    """The median of the counts one, two and three weeks earlier."""
    a, b, c = F.col("lag_168"), F.col("lag_336"), F.col("lag_504")
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def _mae(df: DataFrame, forecast: F.Column) -> float:
    value = df.agg(F.avg(F.abs(F.col("label") - forecast))).first()[0]
    return float("inf") if value is None else float(value)


def demand_forecast(dense: DataFrame, cutoff: dt.datetime, validation: dt.timedelta = dt.timedelta(days=28)) -> DataFrame:
    """Next-hour forecasts for every (zone, hour) from ``cutoff`` on, from a model chosen before it.

    Every feature of an hour is known at the end of the hour before it.  Two
    forecasters are compared on the ``validation`` weeks before the cutoff by
    mean absolute error: a least-squares model on the lag features (fit on
    the hours before the validation weeks) and the median of the same hour in
    the three weeks before (robust to one odd week, and the better choice
    when counts are sparse).  The winner, refit on every hour before the
    cutoff when it is the model, forecasts the hours from the cutoff on.  The
    features are written once; each fit is one distributed pass (normal
    equations over eight features).
    """
    feats = VectorAssembler(inputCols=DEMAND_FEATURES, outputCol="features").transform(demand_features(dense))
    feats = feats.select("pu_location_id", "pickup_hour", F.col("trips").cast("double").alias("label"),
                         "features", "lag_168", "lag_336", "lag_504")
    feats = materialize(feats, "demand-features")
    hour = F.col("pickup_hour")
    # Skip the first weeks of the series, whose lags reach before its start.
    warm = timestamp_lit(cutoff.replace(month=1, day=1) + dt.timedelta(days=21))
    cut, val_start = timestamp_lit(cutoff), timestamp_lit(cutoff - validation)
    history = feats.filter((hour >= warm) & (hour < cut))
    valid = feats.filter((hour >= val_start) & (hour < cut))

    def fit(rows: DataFrame):
        return LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0).fit(rows)

    early = fit(history.filter(hour < val_start))
    model_error = _mae(early.transform(valid), F.greatest(F.col("prediction"), F.lit(0.0)))
    median_error = _mae(valid, weekly_median())
    future = feats.filter(hour >= cut)
    if model_error < median_error:
        forecast = fit(history).transform(future).withColumn("forecast", F.greatest(F.col("prediction"), F.lit(0.0)))
    else:
        forecast = future.withColumn("forecast", weekly_median())
    return forecast.select(
        "pu_location_id", "pickup_hour", F.col("label").cast("bigint").alias("trips"),
        F.col("forecast").cast("double").alias("forecast"),
    )


# ----------------------------------------------------------------- zone profiles


def zone_profile_clusters(profile: DataFrame, k: int = 4, seed: int = 5) -> DataFrame:
    """Cluster pickup zones by the shape of their 168-slot weekly demand profile.

    ``profile`` is hour_of_week_profile's rows.  Each zone's slots are gathered
    into one ordered array (168 values per zone, a fixed bound), scaled to
    shares of the zone's week so busy and quiet zones with the same rhythm
    group together, and clustered with k-means.  The feature table is
    checkpointed first, so the k-means iterations read it instead of
    recomputing the profile.
    """
    slot = ((F.col("day_of_week") - 1) * 24 + F.col("hour_of_day")).alias("slot")
    per_zone = profile.select("pu_location_id", slot, F.col("avg_trips").cast("double").alias("v")).groupBy(
        "pu_location_id"
    ).agg(F.sort_array(F.collect_list(F.struct("slot", "v"))).alias("_slots"))
    values = F.transform(F.col("_slots"), lambda e: e["v"])
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    shares = per_zone.select(
        "pu_location_id",
        total.alias("avg_weekly_trips"),
        array_to_vector(F.transform(values, lambda x: x / F.greatest(total, F.lit(1e-12)))).alias("features"),
    )
    shares = materialize(shares, "zone-profiles")
    n_zones = shares.count()
    model = KMeans(k=max(1, min(k, n_zones)), seed=seed, featuresCol="features", predictionCol="cluster").fit(shares)
    return model.transform(shares).select(
        "pu_location_id", F.col("cluster").cast("int").alias("cluster"), "avg_weekly_trips"
    )


# ----------------------------------------------------------------- fare anomalies


def fare_model_rows(trips: DataFrame) -> DataFrame:
    """Conformed trips with the features of the expected-fare model."""
    secs = (F.unix_seconds(F.col("dropoff_datetime")) - F.unix_seconds(F.col("pickup_datetime"))).cast("double")
    return trips.select(
        "*",
        F.col("trip_distance").cast("double").alias("_miles"),
        (secs / 60.0).alias("_minutes"),
        F.hour("pickup_datetime").alias("_hour"),
        F.col("fare_amount").cast("double").alias("_fare"),
    )


def fare_anomaly_scores(conformed: DataFrame, clean: DataFrame) -> DataFrame:
    """Score conformed raw trips by how far their fare is from the fare expected for them.

    An expected-fare model (miles, minutes and hour of day) is fit on clean trips
    and shifted by the median residual of the pickup zone; each raw trip's residual
    is divided by the zone's typical absolute residual.  Trips without the inputs
    (missing times, distance, fare or zone) are returned with a null score.
    """
    feats = ["_miles", "_minutes", "_hour_vec"]
    prep = Pipeline(stages=[
        OneHotEncoder(inputCols=["_hour"], outputCols=["_hour_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=feats, outputCol="_x", handleInvalid="skip"),
    ])
    # Written once: the encoder, the model and the residuals each read it.
    train = materialize(fare_model_rows(clean).filter(F.col("_minutes").between(0.5, 360)).select(
        "pu_location_id", "_miles", "_minutes", "_hour", "_fare"), "fare-model-rows")
    fitted_prep = prep.fit(train)
    lr = LinearRegression(featuresCol="_x", labelCol="_fare", loss="huber").fit(fitted_prep.transform(train))
    resid = lr.transform(fitted_prep.transform(train)).select(
        "pu_location_id", (F.col("_fare") - F.col("prediction")).alias("_r")
    )
    scale = resid.groupBy("pu_location_id").agg(
        F.percentile_approx("_r", 0.5, 1000).alias("_shift"), F.percentile_approx(F.abs("_r"), 0.5, 1000).alias("_mad")
    )
    rows = fare_model_rows(conformed)
    usable = (
        F.col("_miles").isNotNull() & F.col("_minutes").isNotNull() & F.col("_fare").isNotNull()
        & F.col("pu_location_id").isNotNull()
    )
    scored = lr.transform(fitted_prep.transform(rows.filter(usable)))
    # One row per zone id (smallint): bounded, broadcast.
    out = scored.join(F.broadcast(scale), "pu_location_id", "left")
    typical = F.greatest(F.coalesce(F.col("_mad"), F.lit(1.0)), F.lit(0.5))
    expected = F.col("prediction") + F.coalesce(F.col("_shift"), F.lit(0.0))
    trip = ["trip_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id",
            "trip_distance", "fare_amount", "total_amount"]
    unscored = F.lit(None).cast("double")
    return out.select(*trip, expected.alias("expected_fare"), ((F.col("_fare") - expected) / typical).alias("score")).union(
        rows.filter(~usable).select(*trip, unscored.alias("expected_fare"), unscored.alias("score"))
    )

