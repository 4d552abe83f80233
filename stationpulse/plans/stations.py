"""Queries about single stations, and the archive of their observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.config import work_dir
from stationpulse.operators import aggregates as agg
from stationpulse.operators import series as sr
from stationpulse.operators import stations as st
from stationpulse.operators.ingest import configured_stations
from stationpulse.operators.observations import parse_event_time
from stationpulse.sources import tables


def station_daily_extremes_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's daily highs and lows, newest day first."""
    return st.daily_extremes_feed(parse_event_time(tables.readings(spark, folder)))


def station_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured station's latest reading, severity, departure from its last week, and silence."""
    readings = tables.readings(spark, folder)
    obs = parse_event_time(readings)
    return st.status_board(configured_stations(tables.station_lists(spark, folder)), obs, agg.trailing_baselines(obs), readings)


def neighbour_temperature_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's hourly temperature against that of the stations within 300 km."""
    obs = parse_event_time(tables.readings(spark, folder))
    return st.neighbour_temperatures(agg.window_averages(obs, "1 hour"), agg.first_known_coordinates(obs))


def archive_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the landed observations into a Parquet archive by day, and list what each day holds."""
    archive = st.archive_by_day(parse_event_time(tables.readings(spark, folder)), work_dir(spark, "archive"))
    return st.archived_days(archive)


def complete_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """One regular hourly series per station, with filled and missing hours marked."""
    return sr.complete_hourly_series(tables.readings(spark, folder))


def hourly_temperature_map(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperatures on a one-degree grid, estimated from the stations around each point."""
    positions = agg.first_known_coordinates(parse_event_time(tables.readings(spark, folder)))
    return sr.hourly_temperature_map(complete_hourly_series(spark, folder), positions)
