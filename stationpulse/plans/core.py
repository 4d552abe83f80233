"""Alert, average, baseline and dashboard queries over the landed readings table.

Each function takes ``(spark, folder)`` where ``folder`` holds the input tables
as ``<name>.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.operators import aggregates as agg
from stationpulse.operators import alerts as al
from stationpulse.operators import baselines as bl
from stationpulse.operators import views as vw
from stationpulse.operators.observations import parse_event_time as _parse
from stationpulse.sources import tables

TIMELINE_ZONE = "America/Chicago"
LOCAL_AVERAGES_ZONE = "America/Los_Angeles"


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return _parse(tables.readings(spark, folder))


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows with the observation time parsed to an instant; rows without a usable time dropped."""
    return observations(spark, folder)


def critical_events(spark: SparkSession, folder: str) -> DataFrame:
    """Readings at or beyond the heat or cold thresholds, with severity, reason and heat index."""
    return al.critical_events(observations(spark, folder))


def heat_index(spark: SparkSession, folder: str) -> DataFrame:
    """Heat index of every parsed reading, NULL where it is not defined."""
    return al.heat_index(observations(spark, folder))


def minute_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and minute: mean temperature and humidity and the first known position."""
    return agg.window_averages(observations(spark, folder), "1 minute")


def hourly_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and clock hour: mean temperature and humidity and the first known position."""
    return agg.window_averages(observations(spark, folder), "1 hour")


def humidity_attention(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: how many readings had humidity outside the 45-75 % band."""
    return agg.humidity_attention(observations(spark, folder))


def first_known_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's first reported latitude and longitude, and its first reading time."""
    return agg.first_known_coordinates(observations(spark, folder))


def sliding_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: means over seven-day windows starting every hour."""
    return agg.sliding_baselines(observations(spark, folder))


def latest_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's sliding window with the latest start (its last hour of readings)."""
    return agg.latest_baselines(observations(spark, folder))


def trailing_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's true last seven days, ending with the hour of its latest reading."""
    return agg.trailing_baselines(observations(spark, folder))


def alerts_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert with its station's latest baseline and the departure from it."""
    obs = observations(spark, folder)
    return bl.alerts_vs_baseline(al.critical_events(obs), agg.latest_baselines(obs))


def alerts_vs_trailing_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert compared with its station's trailing seven-day baseline."""
    obs = observations(spark, folder)
    return bl.alerts_vs_baseline(al.critical_events(obs), agg.trailing_baselines(obs))


def active_alert_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of alert rows (the active-alerts card)."""
    return al.active_alert_count(critical_events(spark, folder))


def severity_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per UTC day and severity, with the number of stations raising them."""
    return al.severity_daily_counts(critical_events(spark, folder))


def station_severity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One row per alerting station with its count per severity."""
    return al.station_severity_matrix(critical_events(spark, folder))


def hourly_alert_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: alert rows, distinct alerting stations, heat and cold alerts."""
    return al.hourly_alert_station_counts(critical_events(spark, folder))


def approx_alert_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: alert rows and an HLL++ estimate of distinct alerting stations."""
    return al.approx_alert_station_counts(critical_events(spark, folder))


def heat_index_daily_max(spark: SparkSession, folder: str) -> DataFrame:
    """Worst heat index per station and UTC day."""
    return al.heat_index_daily_max(heat_index(spark, folder))


def heavy_alert_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations producing more than about 1 % of all alerts, with their counts."""
    return al.heavy_alert_stations(critical_events(spark, folder))


def station_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Hottest, coldest and most humid station-minute of the whole record."""
    return vw.station_extremes(minute_averages(spark, folder))


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Geocoded station-minute points with a temperature colour scale."""
    return vw.map_points(minute_averages(spark, folder))


def map_center(spark: SparkSession, folder: str) -> DataFrame:
    """Mean position of all map points."""
    return vw.map_center(map_points(spark, folder))


def metric_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The headline cards: the three extremes and the active alert count."""
    return vw.metric_cards(station_extremes(spark, folder), active_alert_count(spark, folder))


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All enriched alerts, newest first."""
    return vw.alert_feed(alerts_vs_baseline(spark, folder))


def averages_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All minute averages, newest window first."""
    return vw.averages_feed(minute_averages(spark, folder))


def humidity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Humidity attention rows, worst station last."""
    return vw.humidity_ranking(humidity_attention(spark, folder))


def baseline_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Latest baselines, freshest first."""
    return vw.baseline_feed(latest_baselines(spark, folder))


def alert_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on a local wall-clock axis for plotting by severity."""
    return vw.alert_timeline(critical_events(spark, folder), TIMELINE_ZONE)


def local_time_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Minute averages with window bounds as local wall-clock times."""
    return vw.local_time_averages(minute_averages(spark, folder), LOCAL_AVERAGES_ZONE)


def station_temperature_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station minute mean temperatures for charting."""
    return vw.station_temperature_series(minute_averages(spark, folder))


def station_humidity_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station out-of-band humidity counts for charting."""
    return vw.station_humidity_series(humidity_attention(spark, folder))


def top_hottest_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten hottest station-minutes, ranked."""
    return vw.top_hottest_minutes(minute_averages(spark, folder))


def hottest_station_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """For each hour, the station with the highest hourly mean."""
    return vw.hottest_station_per_hour(hourly_averages(spark, folder))
