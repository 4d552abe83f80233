"""Serving views: cards, map, feeds, rankings, timelines and chart series.

They read the published result tables (alerts, minute averages, humidity
attention, baselines) and stay lazy DataFrames; feeds are total orders so a
caller can page through them with ``limit`` without a full sort on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.config import DEFAULT_THRESHOLDS, Thresholds
from stationpulse.functions.time import local_wall_clock


def map_points(avg: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Geocoded station-minute points with a clamped temperature colour scale."""
    t = F.col("avg_temperature")
    clamped = F.when(t.isNotNull(), F.least(F.greatest(t, F.lit(th.color_low)), F.lit(th.color_high)))
    span = th.color_high - th.color_low
    red = F.floor((clamped - F.lit(th.color_low)) / F.lit(span) * F.lit(255)).cast("int")
    return (
        avg.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(
            "station_id", "latitude", "longitude", "avg_temperature", "avg_humidity", "window_start",
            clamped.alias("temp_color"),
        )
        .withColumn("color_r", red)
        .withColumn("color_b", (F.lit(255) - F.col("color_r")).cast("int"))
    )


def map_center(points: DataFrame) -> DataFrame:
    """Plain mean position of all map points; NULL position and 0 points when empty."""
    return points.agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("points"),
    )


def station_extremes(avg: DataFrame) -> DataFrame:
    """Hottest, coldest and most humid station-minute, one row per metric.

    One global aggregate with map-side partial results: each metric keeps the
    best (value, earliest window, smallest station) seen so far.
    """

    def best(value, sign: float):
        v = F.col(value)
        key = F.struct(
            (v * F.lit(sign)).alias("k"),
            F.col("window_start").alias("w"),
            F.col("station_id").isNull().alias("n"),
            F.col("station_id").alias("s"),
            v.alias("v"),
        )
        return F.min(F.when(v.isNotNull(), key))

    one = avg.agg(
        best("avg_temperature", -1.0).alias("hottest"),
        best("avg_temperature", 1.0).alias("coldest"),
        best("avg_humidity", -1.0).alias("most_humid"),
    )

    def row(name: str):
        c = F.col(name)
        return F.struct(
            F.lit(name).alias("metric"), c["s"].alias("station_id"), c["v"].alias("value"),
            c["w"].alias("window_start"), c.isNotNull().alias("present"),
        )

    return (
        one.select(F.inline(F.array(row("hottest"), row("coldest"), row("most_humid")))).where("present")
        .select("metric", "station_id", "value", "window_start")
    )


def metric_cards(extremes: DataFrame, alert_count: DataFrame) -> DataFrame:
    """The headline cards as one row: the three extremes and the alert count."""

    def pick(metric: str, field: str):
        return F.max(F.when(F.col("metric") == F.lit(metric), F.col(field)))

    return extremes.agg(
        pick("hottest", "station_id").alias("hottest_station"),
        pick("hottest", "value").alias("hottest_temperature"),
        pick("coldest", "station_id").alias("coldest_station"),
        pick("coldest", "value").alias("coldest_temperature"),
        pick("most_humid", "station_id").alias("humid_station"),
        pick("most_humid", "value").alias("humid_humidity"),
    ).withColumn("active_alerts", alert_count.select("active_alerts").scalar())


def _ordered(df: DataFrame, order: list, limit: int | None) -> DataFrame:
    """A distributed sort, or a top-k (no full sort) when ``limit`` is given."""
    out = df.orderBy(*order)
    return out.limit(limit) if limit is not None else out


def alert_feed(enriched: DataFrame, limit: int | None = None) -> DataFrame:
    """Enriched alerts, newest first (then station, hotter, more humid)."""
    return _ordered(enriched, [
        F.col("timestamp").desc_nulls_last(),
        F.col("station_id").asc_nulls_last(),
        F.col("temperature").desc_nulls_last(),
        F.col("humidity").desc_nulls_last(),
    ], limit)


def averages_feed(avg: DataFrame, limit: int | None = None) -> DataFrame:
    return _ordered(avg, [F.col("window_start").desc_nulls_last(), F.col("station_id").asc_nulls_last()], limit)


def humidity_ranking(humidity: DataFrame, limit: int | None = None) -> DataFrame:
    """Stations by out-of-band count ascending, so the worst station comes last."""
    return _ordered(humidity, [F.col("critical_readings").asc_nulls_last(), F.col("station_id").asc_nulls_last()], limit)


def baseline_feed(latest: DataFrame, limit: int | None = None) -> DataFrame:
    return _ordered(latest, [F.col("window_start").desc_nulls_last(), F.col("station_id").asc_nulls_last()], limit)


def with_local_time(df: DataFrame, columns: list[str], tz: str = "UTC") -> DataFrame:
    """Add ``<c>_local``, the wall-clock time in zone ``tz``, for each listed column present.

    Columns that are absent are skipped, so one call serves several tables.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({f"{c}_local": local_wall_clock(F.col(c), tz) for c in present})


def alert_timeline(critical: DataFrame, tz: str = "UTC") -> DataFrame:
    """Alerts on a local wall-clock axis of zone ``tz`` (zone-free timestamps)."""
    return (
        critical.withColumn("timestamp_local", local_wall_clock(F.col("timestamp"), tz))
        .where(F.col("timestamp_local").isNotNull())
        .select("station_id", "temperature", "humidity", "severity", "alert_reason", "timestamp_local")
    )


def local_time_averages(avg: DataFrame, tz: str = "UTC") -> DataFrame:
    return with_local_time(avg, ["window_start", "window_end"], tz).select(
        "station_id", "avg_temperature", "avg_humidity", "window_start", "window_start_local", "window_end_local",
    )


def station_temperature_series(avg: DataFrame) -> DataFrame:
    return avg.select("station_id", "window_start", "avg_temperature")


def station_humidity_series(humidity: DataFrame) -> DataFrame:
    return humidity.select("station_id", "critical_readings")


def top_hottest_minutes(avg: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hottest station-minutes, ranked 1..n (a top-k, not a full sort)."""
    order = [
        F.col("avg_temperature").desc(),
        F.col("window_start").asc(),
        F.col("station_id").asc_nulls_last(),
    ]
    top = avg.where(F.col("avg_temperature").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "station_id", "window_start", "avg_temperature",
    )


def hottest_station_per_hour(hourly: DataFrame) -> DataFrame:
    """Per hour, the station with the highest hourly mean; smallest id on ties.

    Partitions are hours, each holding one row per reporting station.
    """
    w = Window.partitionBy("window_start").orderBy(F.col("avg_temperature").desc(), F.col("station_id").asc())
    return (
        hourly.where(F.col("station_id").isNotNull() & F.col("avg_temperature").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(F.col("window_start").alias("hour_start"), "station_id", "avg_temperature")
    )
