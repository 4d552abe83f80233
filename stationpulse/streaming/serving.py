"""Serving: read the streaming jobs' published results and build the dashboard views."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from stationpulse.operators import alerts as al
from stationpulse.operators import baselines as bl
from stationpulse.operators import views as vw
from stationpulse.sources.results import complete_parts, read_appended, read_snapshot

_T = TimestampType()
CRITICAL_SCHEMA = StructType([
    StructField("station_id", StringType()), StructField("temperature", DoubleType()),
    StructField("humidity", DoubleType()), StructField("timestamp", _T),
    StructField("latitude", DoubleType()), StructField("longitude", DoubleType()),
    StructField("severity", StringType()), StructField("alert_reason", StringType()),
    StructField("heat_index_c", DoubleType()),
])
AVERAGE_SCHEMA = StructType([
    StructField("station_id", StringType()), StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()), StructField("avg_temperature", DoubleType()),
    StructField("avg_humidity", DoubleType()), StructField("window_start", _T), StructField("window_end", _T),
])
HUMIDITY_SCHEMA = StructType([
    StructField("station_id", StringType()), StructField("critical_readings", LongType()),
    StructField("latitude", DoubleType()), StructField("longitude", DoubleType()),
])
BASELINE_SCHEMA = StructType([
    StructField("station_id", StringType()), StructField("avg_temperature_7d", DoubleType()),
    StructField("avg_humidity_7d", DoubleType()), StructField("window_start", _T), StructField("window_end", _T),
])


def published_results(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """The newest complete result of each streaming job under ``output``.

    Snapshots still being written (no ``_SUCCESS`` marker yet) are ignored.
    """
    return {
        "critical": read_appended(spark, os.path.join(output, "critical"), CRITICAL_SCHEMA),
        "avg": read_snapshot(spark, os.path.join(output, "avg"), AVERAGE_SCHEMA),
        "humidity": read_snapshot(spark, os.path.join(output, "humidity"), HUMIDITY_SCHEMA),
        "baselines": read_snapshot(spark, os.path.join(output, "baselines"), BASELINE_SCHEMA),
    }


def published_summary(spark: SparkSession, output: str) -> DataFrame:
    """One row per streaming job: its newest complete version (or batch count for the
    append table) and the number of rows a reader sees there."""
    results = published_results(spark, output)
    parts = []
    for name, df in results.items():
        done = complete_parts(spark, os.path.join(output, name))
        version = done[-1][0] if done else None
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(version).cast("long").alias("latest_version"),
            F.lit(len(done)).cast("long").alias("complete_parts"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def freshest_baselines(baselines: DataFrame) -> DataFrame:
    """Each station's baseline row with the latest window start."""
    w = Window.partitionBy("station_id").orderBy(F.col("window_start").desc())
    return baselines.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def dashboard_views(spark: SparkSession, output: str, tz: str = "UTC") -> dict[str, DataFrame]:
    """Every dashboard view, rebuilt from the published results (one refresh)."""
    r = published_results(spark, output)
    latest = freshest_baselines(r["baselines"])
    enriched = bl.alerts_vs_baseline(r["critical"], latest)
    extremes = vw.station_extremes(r["avg"])
    points = vw.map_points(r["avg"])
    return {
        "metric_cards": vw.metric_cards(extremes, al.active_alert_count(r["critical"])),
        "station_extremes": extremes,
        "map_points": points,
        "map_center": vw.map_center(points),
        "alert_feed": vw.alert_feed(enriched),
        "alert_timeline": vw.alert_timeline(r["critical"], tz),
        "averages_feed": vw.averages_feed(r["avg"]),
        "station_temperature_series": vw.station_temperature_series(r["avg"]),
        "humidity_ranking": vw.humidity_ranking(r["humidity"]),
        "station_humidity_series": vw.station_humidity_series(r["humidity"]),
        "baseline_feed": vw.baseline_feed(latest),
    }
