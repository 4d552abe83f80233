"""Alert operators: critical readings and what is counted over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationpulse.config import (
    DEFAULT_THRESHOLDS,
    EXCESSIVE_HEAT,
    EXTREME_COLD_WARNING,
    HEAT_ADVISORY,
    WIND_CHILL_ALERT,
    Thresholds,
)
from stationpulse.functions import alerts as A
from stationpulse.functions.time import hour_start, utc_day
from stationpulse.schema import CRITICAL_COLUMNS


def critical_events(obs: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings at or beyond the heat or cold threshold, with severity, reason and heat index.

    ``keep`` names extra input columns to put in front (such as a poll id).
    Stateless (a filter and a projection), so it runs the same on a stream.
    """
    t, h = F.col("temperature"), F.col("humidity")
    return obs.where(A.is_critical(t, th)).select(
        *keep,
        "station_id",
        "temperature",
        "humidity",
        "timestamp",
        "latitude",
        "longitude",
        A.severity(t, th).alias("severity"),
        A.alert_reason(t, th).alias("alert_reason"),
        A.heat_index_c(t, h, th).alias("heat_index_c"),
    ).select(*keep, *CRITICAL_COLUMNS)


def heat_index(obs: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Heat index of every observation, NULL where it is not defined."""
    return obs.select(
        "station_id",
        "timestamp",
        "temperature",
        "humidity",
        A.heat_index_c(F.col("temperature"), F.col("humidity"), th).alias("heat_index_c"),
    )


def active_alert_count(critical: DataFrame) -> DataFrame:
    """Number of alert rows (not stations); 0 when there are none."""
    return critical.agg(F.count(F.lit(1)).alias("active_alerts"))


def severity_daily_counts(critical: DataFrame) -> DataFrame:
    return (
        critical.groupBy(utc_day(F.col("timestamp")).alias("day"), "severity")
        .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("station_id").alias("stations"))
    )


def station_severity_matrix(critical: DataFrame) -> DataFrame:
    """One row per station with its alert count per severity (a fixed pivot)."""
    s = F.col("severity")

    def n(label: str):
        return F.count(F.when(s == F.lit(label), F.lit(1)))

    return (
        critical.groupBy("station_id")
        .agg(
            n(EXCESSIVE_HEAT).alias("excessive_heat"),
            n(HEAT_ADVISORY).alias("heat_advisory"),
            n(EXTREME_COLD_WARNING).alias("extreme_cold_warning"),
            n(WIND_CHILL_ALERT).alias("wind_chill_alert"),
        )
        .withColumn(
            "total_alerts",
            F.col("excessive_heat") + F.col("heat_advisory") + F.col("extreme_cold_warning")
            + F.col("wind_chill_alert"),
        )
    )


def hourly_alert_station_counts(critical: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    heat = A.is_heat(F.col("temperature"), th)
    return (
        critical.groupBy(hour_start(F.col("timestamp")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_distinct("station_id").alias("alerting_stations"),
            F.count(F.when(heat, F.lit(1))).alias("heat_alerts"),
            F.count(F.when(~heat, F.lit(1))).alias("cold_alerts"),
        )
    )


def approx_alert_station_counts(critical: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Hourly alert rows (exact) and distinct alerting stations (HyperLogLog++).

    The sketch keeps a fixed number of registers per hour, so memory does not
    grow with the number of stations or rows.
    """
    return (
        critical.groupBy(hour_start(F.col("timestamp")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.approx_count_distinct("station_id", rsd=relative_sd).alias("approx_alerting_stations"),
        )
    )


def heat_index_daily_max(heat: DataFrame) -> DataFrame:
    return (
        heat.where(F.col("heat_index_c").isNotNull())
        .groupBy("station_id", utc_day(F.col("timestamp")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.max("heat_index_c").alias("max_heat_index_c"),
            F.max("temperature").alias("max_temperature"),
        )
    )


def heavy_alert_stations(critical: DataFrame, share: float = 0.01, slack: float = 0.05) -> DataFrame:
    """Stations raising more than ``share`` of all alerts with a known station.

    Counting is a single hash aggregation with map-side combine: each task keeps
    one counter per station it sees and spills if that ever outgrows memory, so
    the pass is bounded in memory and the shuffle carries one row per station
    per task.  The total comes from the same aggregated rows as a scalar
    subquery.  Stations are kept from ``share * (1 - slack)`` of the total,
    which keeps every station above ``share`` and none far below it.
    """
    counts = critical.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("estimated_alerts")
    )
    total = counts.agg(F.sum("estimated_alerts")).scalar()
    return counts.where(F.col("estimated_alerts") > total * F.lit(share * (1.0 - slack)))
