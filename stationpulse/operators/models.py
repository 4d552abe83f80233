"""Learned models over station readings: forecasting, clustering, gap filling, scoring.

Features come from distributed aggregations (station-hours, station profiles)
and models are Spark MLlib estimators, so training and scoring run on the
executors.  Training uses screened values only: sentinels and physically
impossible readings would otherwise dominate a least-squares fit.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions.time import MICROS_PER_HOUR, utc_day, utc_hour_of_day

PLAUSIBLE_TEMPERATURE = (-80.0, 60.0)
PLAUSIBLE_HUMIDITY = (0.0, 100.0)


def plausible_temperature(t: Column) -> Column:
    return t.between(*PLAUSIBLE_TEMPERATURE) & ~F.isnan(t)


def plausible_humidity(h: Column) -> Column:
    return h.between(*PLAUSIBLE_HUMIDITY) & ~F.isnan(h)


def _cyclic(hour: Column):
    angle = hour.cast("double") * F.lit(2 * math.pi / 24.0)
    return F.sin(angle), F.cos(angle)


# ---- next-hour temperature forecast ------------------------------------------

def hourly_temperatures(obs: DataFrame) -> DataFrame:
    """Per station and hour index: mean of plausible temperatures."""
    t = F.col("temperature")
    return (
        obs.where(t.isNotNull() & plausible_temperature(t))
        .groupBy("station_id", F.floor(F.unix_micros(F.col("timestamp")) / F.lit(MICROS_PER_HOUR)).cast("long").alias("hour"))
        .agg(F.avg(t).alias("temp"))
    )


def forecast_features(hourly: DataFrame) -> DataFrame:
    """Features of each station-hour from the hours before it (window over station-hours).

    ``prev_temp`` is the latest earlier hourly mean, ``gap`` how many hours back
    it is, ``day_ago`` the mean 24 hours earlier (else ``prev_temp``), and
    ``trend`` the change between the two latest earlier hours.
    """
    w = Window.partitionBy("station_id").orderBy("hour")
    f = hourly.select(
        "station_id", "hour", "temp",
        F.lag("temp").over(w).alias("prev_temp"),
        F.lag("hour").over(w).alias("prev_hour"),
        F.lag("temp", 2).over(w).alias("prev2_temp"),
        F.avg("temp").over(w.rangeBetween(-24, -24)).alias("day_ago"),
        F.avg("temp").over(w.rangeBetween(Window.unboundedPreceding, -1)).alias("station_mean"),
    )
    return with_forecast_columns(f)


def with_forecast_columns(f: DataFrame) -> DataFrame:
    s, c = _cyclic(F.pmod(F.col("hour"), F.lit(24)))
    return f.withColumns({
        "gap": (F.col("hour") - F.col("prev_hour")).cast("double"),
        "day_ago_f": F.coalesce(F.col("day_ago"), F.col("prev_temp")),
        "trend": F.coalesce(F.col("prev_temp") - F.col("prev2_temp"), F.lit(0.0)),
        "hod_sin": s,
        "hod_cos": c,
    })


FORECAST_FEATURES = ["prev_temp", "gap", "day_ago_f", "trend", "station_mean", "hod_sin", "hod_cos"]


def fit_forecaster(features: DataFrame):
    train = features.where(F.col("prev_temp").isNotNull() & F.col("station_mean").isNotNull())
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="temp", regParam=0.01, elasticNetParam=0.0),
    ])
    return pipe.fit(train)


def next_hour_forecast(obs: DataFrame) -> DataFrame:
    """Train on all station-hours and forecast each station's next hourly mean.

    Rows without a station id train the model but get no forecast of their own.
    """
    hourly = hourly_temperatures(obs)
    model = fit_forecaster(forecast_features(hourly))
    w = Window.partitionBy("station_id").orderBy(F.col("hour").desc())
    last = hourly.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    latest = last.groupBy("station_id").agg(
        F.max("hour").alias("prev_hour"),
        F.max_by("temp", "hour").alias("prev_temp"),
        F.min_by("temp", "hour").alias("prev2_temp"),
        F.count(F.lit(1)).alias("_n"),
    ).withColumn("prev2_temp", F.when(F.col("_n") == 2, F.col("prev2_temp")))
    stats = hourly.groupBy("station_id").agg(F.avg("temp").alias("station_mean"))
    day_ago = hourly.select("station_id", (F.col("hour") + 24).alias("hour"), F.col("temp").alias("day_ago"))
    nxt = latest.where(F.col("station_id").isNotNull()).join(stats, "station_id").withColumn("hour", F.col("prev_hour") + 1)
    nxt = nxt.join(day_ago, ["station_id", "hour"], "left")
    scored = model.transform(with_forecast_columns(nxt))
    return scored.select(
        "station_id",
        F.timestamp_micros(F.col("hour") * F.lit(MICROS_PER_HOUR)).alias("forecast_hour"),
        F.col("prediction").alias("predicted_avg_temperature"),
        F.col("prev_temp").alias("last_hour_avg_temperature"),
        F.timestamp_micros(F.col("prev_hour") * F.lit(MICROS_PER_HOUR)).alias("last_hour"),
    )


# ---- station climate clusters -------------------------------------------------

def station_profiles(obs: DataFrame) -> DataFrame:
    t, h = F.col("temperature"), F.col("humidity")
    clean = obs.where(t.isNotNull() & plausible_temperature(t))
    daily = clean.groupBy("station_id", utc_day(F.col("timestamp")).alias("day")).agg(
        (F.max(t) - F.min(t)).alias("range"))
    ranges = daily.groupBy("station_id").agg(F.avg("range").alias("diurnal_range"))
    hum = F.when(h.isNotNull() & plausible_humidity(h), h)
    base = clean.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.avg(t).alias("mean_temperature"), F.stddev_pop(t).alias("sd_temperature"),
        F.avg(hum).alias("mean_humidity"), F.stddev_pop(hum).alias("sd_humidity"),
        F.count(F.lit(1)).alias("readings"),
    )
    return base.join(ranges, "station_id").na.fill(0.0, ["sd_temperature", "sd_humidity"]).where(
        F.col("mean_humidity").isNotNull())


CLUSTER_FEATURES = ["mean_temperature", "sd_temperature", "mean_humidity", "sd_humidity", "diurnal_range"]


def climate_clusters(obs: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group stations into ``k`` climate types by k-means on standardised profiles.

    Profiles (one row per station) are laid out by a fixed hash partitioning and
    sorted, so the seeded initialisation, and the clusters, repeat run to run.
    """
    profiles = station_profiles(obs).repartition(8, "station_id").sortWithinPartitions("station_id")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipe.fit(profiles)
    return model.transform(profiles).select("station_id", F.col("cluster").cast("int").alias("cluster"), *CLUSTER_FEATURES)


# ---- humidity gap fill ----------------------------------------------------------

GAP_FEATURES = ["usable_temperature", "hod_sin", "hod_cos", "station_humidity", "station_hour_humidity", "nearby_humidity"]


def humidity_features(obs: DataFrame, known: DataFrame) -> DataFrame:
    """Features for every reading, learned from the ``known`` humidity readings.

    Nearby readings are the station's other known readings in the same clock
    hour; profiles are the station's mean and its mean at that hour of day.
    """
    ts = F.col("timestamp")
    hour = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long")
    rows = obs.withColumn("_hour", hour).withColumn("_hod", utc_hour_of_day(ts))
    # One aggregation of the known readings per station-hour; the station and
    # hour-of-day profiles and the overall mean are rolled up from it.
    pane = known.groupBy("station_id", hour.alias("_hour")).agg(
        F.sum("humidity").alias("_ps"), F.count(F.lit(1)).alias("_pn"))
    station = pane.groupBy("station_id").agg((F.sum("_ps") / F.sum("_pn")).alias("station_humidity"))
    station_hour = pane.groupBy("station_id", F.pmod(F.col("_hour"), F.lit(24)).cast("int").alias("_hod")).agg(
        (F.sum("_ps") / F.sum("_pn")).alias("station_hour_humidity"))
    global_mean = pane.agg(F.sum("_ps") / F.sum("_pn")).scalar()
    own = F.when(F.col("_known"), F.col("humidity"))
    f = (rows.join(station, "station_id", "left").join(station_hour, ["station_id", "_hod"], "left")
         .join(pane, ["station_id", "_hour"], "left"))
    others_n = F.coalesce(F.col("_pn"), F.lit(0)) - F.when(F.col("_known"), 1).otherwise(0)
    others_s = F.coalesce(F.col("_ps"), F.lit(0.0)) - F.coalesce(own, F.lit(0.0))
    s, c = _cyclic(F.col("_hod"))
    t = F.col("temperature")
    f = f.withColumns({"hod_sin": s, "hod_cos": c, "usable_temperature": F.when(plausible_temperature(t), t).otherwise(F.lit(0.0))})
    f = f.withColumn("station_humidity", F.coalesce(F.col("station_humidity"), global_mean))
    f = f.withColumn("station_hour_humidity", F.coalesce(F.col("station_hour_humidity"), F.col("station_humidity")))
    return f.withColumn(
        "nearby_humidity",
        F.when(others_n > 0, others_s / others_n).otherwise(F.col("station_hour_humidity")),
    )


def fit_humidity_model(features: DataFrame):
    """Train on the known readings, whose joined features are computed once and kept for all passes of the fit."""
    train = features.where("_known").select(*GAP_FEATURES, "humidity").persist()
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=GAP_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="humidity", regParam=0.01),
    ])
    try:
        return pipe.fit(train)
    finally:
        train.unpersist()


def humidity_gap_fill(obs: DataFrame) -> DataFrame:
    """Fill every missing humidity from a trained model.

    Readings without a plausible temperature, which the model needs, get the
    mean of the nearby readings (``nearby_humidity``) instead.
    """
    t, h = F.col("temperature"), F.col("humidity")
    usable = F.coalesce(plausible_temperature(t), F.lit(False))
    marked = obs.withColumns({"_usable": usable, "_known": usable & h.isNotNull() & plausible_humidity(h)})
    known = marked.where("_known")
    feats = humidity_features(marked, known)
    model = fit_humidity_model(feats)
    filled = F.when(F.col("_usable"), F.col("prediction")).otherwise(F.col("nearby_humidity"))
    return model.transform(feats.where(h.isNull())).select(
        "batch_file", "station_id", "timestamp", "temperature",
        F.least(F.greatest(filled, F.lit(0.0)), F.lit(100.0)).alias("humidity_filled"),
        "nearby_humidity",
    )


# ---- reading anomaly scores -----------------------------------------------------

def temperature_profiles(obs: DataFrame) -> DataFrame:
    """Robust per station and hour-of-day profile: median and quartile spread."""
    t = F.col("temperature")
    return (
        obs.where(t.isNotNull() & plausible_temperature(t))
        .groupBy("station_id", utc_hour_of_day(F.col("timestamp")).alias("hour_of_day"))
        .agg(F.percentile(t, [0.25, 0.5, 0.75]).alias("_q"), F.count(F.lit(1)).alias("profile_readings"))
        .select("station_id", "hour_of_day", F.col("_q")[1].alias("expected_temperature"),
                ((F.col("_q")[2] - F.col("_q")[0]) / F.lit(1.349)).alias("spread"), "profile_readings")
    )


def anomaly_scores(obs: DataFrame, min_spread: float = 0.5, threshold: float = 4.0) -> DataFrame:
    """Score every reading by its robust distance from its station's profile at that hour."""
    prof = temperature_profiles(obs)
    rows = obs.where(F.col("temperature").isNotNull()).withColumn("hour_of_day", utc_hour_of_day(F.col("timestamp")))
    j = rows.alias("r").join(
        prof.alias("p"),
        F.col("r.station_id").eqNullSafe(F.col("p.station_id")) & (F.col("r.hour_of_day") == F.col("p.hour_of_day")),
        "left",
    )
    scale = F.greatest(F.coalesce(F.col("p.spread"), F.lit(min_spread)), F.lit(min_spread))
    score = F.abs(F.col("r.temperature") - F.col("p.expected_temperature")) / scale
    return j.select(
        F.col("r.station_id").alias("station_id"), F.col("r.timestamp").alias("timestamp"),
        F.col("r.temperature").alias("temperature"), F.col("p.expected_temperature").alias("expected_temperature"),
        scale.alias("scale"), score.alias("anomaly_score"),
        F.coalesce(score > F.lit(threshold), F.lit(True)).alias("is_anomaly"),
    )
