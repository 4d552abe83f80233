"""Data-quality queries over the landed readings table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.config import work_dir
from stationpulse.operators import ingest as ing
from stationpulse.operators import quality as q
from stationpulse.operators.observations import parse_event_time
from pyspark.sql.types import StringType, StructField, StructType

from stationpulse.schema import READINGS
from stationpulse.sources import tables

CONFIGURED_LIST = "all_known"


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return parse_event_time(tables.readings(spark, folder))


def deduplicated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station and instant: the first landing of repeated readings."""
    return q.deduplicated_readings(_obs(spark, folder))


def repeat_poll_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: readings, distinct instants, repeats and conflicting repeats."""
    return q.repeat_poll_stats(_obs(spark, folder))


def run_quality_screen(readings: DataFrame, path: str) -> DataFrame:
    """Screen landed rows and publish them by outcome.

    Failing rows go to ``status=quarantine`` (with their issue), the others to ``status=clean``
    under ``path``; the quarantine table is returned as read back from storage.  Each outcome is a
    write of its own, which streams its rows: splitting one write would sort every task's rows first.
    """
    screened = q.screen_readings(readings)
    failed = F.col("issue").isNotNull()
    for status, rows in (("clean", screened.where(~failed)), ("quarantine", screened.where(failed))):
        rows.write.mode("overwrite").parquet(os.path.join(path, f"status={status}"))
    schema = StructType(READINGS.fields + [StructField("issue", StringType())])
    return readings.sparkSession.read.schema(schema).parquet(os.path.join(path, "status=quarantine"))


def quality_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Screen every landed row; publish clean and quarantined rows; return the quarantine."""
    return run_quality_screen(tables.readings(spark, folder), work_dir(spark, "quality_screen"))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that landed more than an hour after they were observed."""
    return q.late_readings(_obs(spark, folder))


def landing_delay_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: landing delay statistics, late and ahead-of-time readings."""
    return q.landing_delay_by_station(_obs(spark, folder))


def station_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of more than three hours in which a station reported nothing."""
    return q.station_coverage_gaps(_obs(spark, folder))


def rapid_temperature_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Implausibly fast temperature swings between consecutive readings."""
    return q.rapid_temperature_changes(_obs(spark, folder))


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of one repeated temperature lasting an hour or more."""
    return q.stuck_sensor_runs(_obs(spark, folder))


def station_coordinate_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every position each station has reported, with counts and time span."""
    return q.station_coordinate_variants(_obs(spark, folder))


def unconfigured_station_readings(spark: SparkSession, folder: str, list_name: str = CONFIGURED_LIST) -> DataFrame:
    """Landed station ids that no configured list contains."""
    ids = ing.station_list(tables.station_lists(spark, folder), list_name)
    return q.unconfigured_station_readings(tables.readings(spark, folder), ids)


def station_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """When each station first and last reported, and how much."""
    return q.station_activity_span(_obs(spark, folder))


def landing_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing minute: files, rows, unusable rows, stations and worst lag."""
    return q.landing_throughput(tables.readings(spark, folder))


def humidity_band_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive out-of-band humidity instants per station."""
    return q.humidity_band_episodes(_obs(spark, folder))
