"""What each station reports now, day by day, and against its surroundings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationpulse.functions.alerts import is_critical, severity
from stationpulse.functions.time import utc_day
from stationpulse.operators.regions import close_pairs

MICROS_PER_HOUR = 3_600_000_000.0


def daily_extremes_feed(obs: DataFrame) -> DataFrame:
    """Each station's highest and lowest temperature of every UTC day, newest day first.

    ``high_at`` and ``low_at`` are the first time the value occurred that day.
    """
    t, at = F.col("temperature"), F.unix_micros("timestamp")
    return (
        obs.where(t.isNotNull())
        .groupBy(utc_day(F.col("timestamp")).alias("day"), "station_id")
        .agg(F.max(F.struct(t.alias("t"), (-at).alias("before"))).alias("high"),
             F.min(F.struct(t.alias("t"), at.alias("at"))).alias("low"))
        .select("day", "station_id",
                F.col("high.t").alias("high_temperature"), F.timestamp_micros(-F.col("high.before")).alias("high_at"),
                F.col("low.t").alias("low_temperature"), F.timestamp_micros("low.at").alias("low_at"))
        .orderBy(F.desc("day"), F.asc_nulls_last("station_id"))
    )


def status_board(stations: DataFrame, obs: DataFrame, baselines: DataFrame, readings: DataFrame) -> DataFrame:
    """One row for each of ``stations``: its latest reading, alert severity, departure and silence.

    ``baselines`` holds one seven-day mean per station.  Silence is measured up to
    the last landing of any of ``readings``, and is negative for a clock that runs ahead.
    """
    t, h = F.col("temperature"), F.col("humidity")
    # The least of these is the latest reading; equal times go to the last landed, then to the smallest values.
    order = F.struct(
        (-F.unix_micros("timestamp")).alias("before"), (-F.unix_micros("landed_at")).alias("landed_before"),
        t.isNull().alias("no_t"), t.alias("t"), h.isNull().alias("no_h"), h.alias("h"))
    latest = obs.groupBy("station_id").agg(F.min(order).alias("last"))
    now = readings.agg(F.max(F.unix_micros("landed_at"))).scalar()
    t = F.col("last.t")
    return (
        stations.select("station_id").distinct()
        .join(latest, "station_id", "left")
        .join(baselines.select("station_id", "avg_temperature_7d"), "station_id", "left")
        .select("station_id", F.timestamp_micros(-F.col("last.before")).alias("last_reading_at"),
                t.alias("temperature"), F.col("last.h").alias("humidity"),
                F.when(is_critical(t), severity(t)).alias("severity"),
                (t - F.col("avg_temperature_7d")).alias("temp_vs_7d"),
                ((now + F.col("last.before")) / F.lit(MICROS_PER_HOUR)).alias("hours_silent"))
    )


def neighbour_temperatures(hourly: DataFrame, positions: DataFrame, within_km: float = 300.0) -> DataFrame:
    """Hourly station means beside the mean of all stations within ``within_km`` in that hour.

    Stations without a position, and hours in which no neighbour reported, give no row.  Means are dealt
    out by hour and meet the list of neighbours there, so a mean is sent once and not once for each neighbour.
    """
    known = positions.where("station_id is not null and latitude is not null and longitude is not null")
    pairs = close_pairs(known, [], within_km)
    # A station is also listed beside itself, which brings its own mean to the same group.
    around = (
        pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .unionByName(known.select(F.col("station_id").alias("src"), F.col("station_id").alias("dst")))
        .groupBy(F.col("dst").alias("station_id")).agg(F.collect_list("src").alias("around"))
    )
    means = hourly.where("station_id is not null and avg_temperature is not null").select(
        "station_id", F.col("window_start").alias("hour_start"), "avg_temperature").repartition("hour_start")
    own = F.col("station_id") == F.col("reporter")
    return (
        means.join(F.broadcast(around), "station_id")
        .select(F.explode("around").alias("station_id"), F.col("station_id").alias("reporter"), "hour_start", "avg_temperature")
        .groupBy("station_id", "hour_start")
        .agg(F.max(F.when(own, F.col("avg_temperature"))).alias("avg_temperature"), F.count_if(~own).alias("neighbours"),
             F.avg(F.when(~own, F.col("avg_temperature"))).alias("neighbour_temperature"))
        .where("avg_temperature is not null and neighbours > 0")
        .withColumn("difference", F.col("avg_temperature") - F.col("neighbour_temperature"))
    )


def archive_by_day(obs: DataFrame, path: str) -> DataFrame:
    """Write all observations to a new Parquet archive at ``path``, in a folder for each UTC day, and read it back.

    Small days become one file and large days several, each written by a task of its own.
    """
    dated = obs.withColumn("day", utc_day(F.col("timestamp")))
    dated.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return obs.sparkSession.read.schema(dated.schema).parquet(path)


def archived_days(archive: DataFrame) -> DataFrame:
    """What each day of an archive holds."""
    return archive.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("station_id").alias("stations"),
        F.countDistinct("batch_file").alias("landed_files"), F.max("landed_at").alias("last_landed_at"))
