"""Learned-model queries over the landed readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.operators import models as md
from stationpulse.operators import risk
from stationpulse.operators.observations import parse_event_time
from stationpulse.sources import tables


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return parse_event_time(tables.readings(spark, folder))


def next_hour_temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's forecast mean temperature for the next hour."""
    return md.next_hour_forecast(_obs(spark, folder))


def station_climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Stations grouped into climate types by k-means."""
    return md.climate_clusters(_obs(spark, folder))


def humidity_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing humidity values estimated by a trained model."""
    return md.humidity_gap_fill(_obs(spark, folder))


def reading_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading scored against its station's hour-of-day profile."""
    return md.anomaly_scores(_obs(spark, folder))


def next_day_alert_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each station was to raise an alert, for each of the last 14 days, forecast from the days before."""
    return risk.alert_risk(_obs(spark, folder))
