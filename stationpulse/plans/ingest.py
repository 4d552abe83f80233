"""Ingest queries: poll responses to landed observations, and landed-file audits.

Functions take ``(spark, folder)``; jobs that land files write under a fresh
folder of the session's shared checkpoint location (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel

from stationpulse.config import work_dir
from stationpulse.operators import alerts as al
from stationpulse.operators import ingest as ing
from stationpulse.operators import measurements as ms
from stationpulse.operators.observations import parse_event_time
from stationpulse.schema import ACCEPTED_POLLS, OBSERVATION_FIELDS
from stationpulse.sources import ndjson, tables

INGEST_LIST = "default"
WATCH_LIST = "heat_watch"


def configured_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean station ids of every configured list, with their first position."""
    return ing.configured_stations(tables.station_lists(spark, folder))


def select_station_polls(spark: SparkSession, folder: str, list_name: str = WATCH_LIST) -> DataFrame:
    """Poll responses of the stations configured in one list."""
    ids = ing.station_list(tables.station_lists(spark, folder), list_name)
    return ing.select_stations(tables.raw_polls(spark, folder), ids)


def flatten_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Observation fields of every successful GeoJSON response, unjudged."""
    return ing.flatten_payloads(tables.raw_polls(spark, folder))


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every poll response the ingest job refuses, with the first reason."""
    return ing.payload_rejects(ing.classify_polls(tables.raw_polls(spark, folder)))


def poll_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: polls, fetch failures, refusals and the failure rate."""
    return ing.poll_failure_rates(ing.classify_polls(tables.raw_polls(spark, folder)))


def run_ingest(polls: DataFrame, ids: DataFrame, landing_path: str, rejects_path: str,
               accepted_path: str | None = None) -> None:
    """The ingest job over one batch of poll responses.

    Selects the configured stations, validates each body once, lands accepted
    observations as NDJSON under ``landing_path`` (nothing is written when none
    is accepted) and appends the refused polls with their reason to
    ``rejects_path``; with ``accepted_path`` the accepted rows are also kept
    with their poll id.  The classified batch (without bodies) is persisted so
    every output comes from one pass over the bodies; a lost executor only
    recomputes its own partitions.
    """
    classified = ing.classify_polls(ing.select_stations(polls, ids)).drop("payload")
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = ing.accepted_observations(classified)
        if not accepted.isEmpty():
            ndjson.write_observations(accepted, landing_path)
        if accepted_path:
            accepted.write.mode("append").parquet(accepted_path)
        ing.payload_rejects(classified).write.mode("append").parquet(rejects_path)
    finally:
        classified.unpersist()


def ingest_station_observations(spark: SparkSession, folder: str, list_name: str = INGEST_LIST) -> DataFrame:
    """Run the ingest job for one list and return the accepted rows as landed."""
    out = work_dir(spark, "ingest")
    ids = ing.station_list(tables.station_lists(spark, folder), list_name)
    accepted = os.path.join(out, "accepted")
    run_ingest(tables.raw_polls(spark, folder), ids, os.path.join(out, "landed"), os.path.join(out, "rejects"), accepted)
    return spark.read.schema(ACCEPTED_POLLS).parquet(accepted)


def alerts_from_polls(spark: SparkSession, folder: str, list_name: str = INGEST_LIST) -> DataFrame:
    """Alerts raised by accepted poll responses of the configured stations.

    Units are not converted, so a Fahrenheit body is judged as Celsius.
    """
    ids = ing.station_list(tables.station_lists(spark, folder), list_name)
    polls = ing.select_stations(tables.raw_polls(spark, folder), ids)
    obs = parse_event_time(ing.accepted_observations(ing.classify_polls(polls)))
    return al.critical_events(obs, keep=("poll_id",))


def read_landed_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Landed NDJSON lines read with the fixed schema; unusable lines dropped."""
    return ing.read_landed_observations(tables.landed_lines(spark, folder))


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, blank, malformed, bad-time and kept lines."""
    return ing.landing_file_audit(tables.landed_lines(spark, folder))


def write_landed_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Land every readings row as NDJSON, grouped by landed batch, and read it back."""
    out = work_dir(spark, "landing")
    ndjson.write_observations(tables.readings(spark, folder), out, group_by="batch_file")
    return spark.read.schema(OBSERVATION_FIELDS).json(out).select(*[f.name for f in OBSERVATION_FIELDS.fields])


def station_measurement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that stations measured, without poll repeats."""
    return ms.measurement_history(tables.raw_polls(spark, folder))


def wind_chill_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Cold alerts from temperature and wind together."""
    return ms.wind_chill_alerts(station_measurement_history(spark, folder))
