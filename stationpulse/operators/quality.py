"""Data-quality operators over landed readings: repeats, lateness, gaps, sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationpulse.functions.time import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    minute_start,
    parse_instant,
    seconds_between,
    utc_day,
)
from stationpulse.operators.evaluate import with_computed
from stationpulse.operators.sequences import dealt_out, merged_runs, with_previous
from stationpulse.schema import OBSERVATIONS


def deduplicated_readings(obs: DataFrame) -> DataFrame:
    """One row per (station, instant): the earliest landing, then smallest values.

    Ties on ``landed_at`` go to the smallest temperature, humidity, latitude and
    longitude, NULLs last.  One aggregation keyed by (station, instant), so a
    busy station is spread over many keys.
    """
    def nl(c: str):
        return [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]

    best = F.min(F.struct(
        F.col("landed_at").alias("landed_at"),
        *nl("temperature"), *nl("humidity"), *nl("latitude"), *nl("longitude"),
        F.col("batch_file").alias("batch_file"),
    )).alias("b")
    names = [f.name for f in OBSERVATIONS.fields]
    return (
        obs.groupBy("station_id", "timestamp").agg(best)
        .select(*[F.col(f"b.{c}") if c not in ("station_id", "timestamp") else F.col(c) for c in names])
    )


def repeat_poll_stats(obs: DataFrame) -> DataFrame:
    """Per station: rows, distinct instants, repeats and instants whose repeats disagree."""
    t, h = F.col("temperature"), F.col("humidity")

    def disagree(c):
        n_all, n_val = F.count(F.lit(1)), F.count(c)
        return (F.min(c) != F.max(c)) | ((n_val > 0) & (n_val < n_all))

    per_instant = obs.groupBy("station_id", "timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        (disagree(t) | disagree(h)).alias("conflict"),
    )
    return (
        per_instant.groupBy("station_id")
        .agg(
            F.sum("n").alias("readings"),
            F.count(F.lit(1)).alias("distinct_instants"),
            F.count(F.when(F.col("conflict"), F.lit(1))).alias("conflicting_instants"),
        )
        .withColumn("repeated_rows", F.col("readings") - F.col("distinct_instants"))
        .select("station_id", "readings", "distinct_instants", "repeated_rows", "conflicting_instants")
    )


def screen_readings(readings: DataFrame, ahead_minutes: int = 10) -> DataFrame:
    """Every landed row with ``issue``: the first failing check, NULL when clean."""
    ts = parse_instant(F.col("timestamp"))
    t, h = F.col("temperature"), F.col("humidity")
    ahead = F.unix_micros(ts) - F.unix_micros(F.col("landed_at")) > F.lit(ahead_minutes * MICROS_PER_MINUTE)
    issue = (
        F.when(F.col("station_id").isNull(), F.lit("no_station"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(t.isNull(), F.lit("no_temperature"))
        .when(h.isNull(), F.lit("no_humidity"))
        .when((t < -80) | (t > 60), F.lit("temperature_range"))
        .when((h < 0) | (h > 100), F.lit("humidity_range"))
        .when(ahead, F.lit("time_ahead"))
    )
    return with_computed(readings, {"issue": issue})


def late_readings(obs: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    delay = seconds_between(F.col("landed_at"), F.col("timestamp"))
    late = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("timestamp")) > F.lit(threshold_seconds * 1_000_000)
    return obs.where(late).select("batch_file", "landed_at", "station_id", "timestamp", delay.alias("delay_seconds"))


def landing_delay_by_station(obs: DataFrame) -> DataFrame:
    d = seconds_between(F.col("landed_at"), F.col("timestamp"))
    return obs.withColumn("_d", d).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("_d").alias("avg_delay_seconds"),
        F.min("_d").alias("min_delay_seconds"),
        F.max("_d").alias("max_delay_seconds"),
        F.count(F.when(F.col("_d") > 3600, F.lit(1))).alias("late_readings"),
        F.count(F.when(F.col("_d") < 0, F.lit(1))).alias("ahead_readings"),
    )


def temperature_points(obs: DataFrame) -> DataFrame:
    """Per station and distinct instant, the mean of its non-NULL temperatures.

    Equal temperatures give exactly that value; a computed mean can differ in its last digit.
    Few readings share an instant, so they are dealt out first and not aggregated file by file.
    """
    least, most = F.min("temperature"), F.max("temperature")
    known = obs.where(F.col("temperature").isNotNull()).select("station_id", "timestamp", "temperature")
    return (
        dealt_out(known, "station_id", "timestamp")
        .groupBy("station_id", "timestamp")
        .agg(F.when(least == most, least).otherwise(F.avg("temperature")).alias("temperature"))
    )


def station_coverage_gaps(obs: DataFrame, min_gap_hours: float = 3.0) -> DataFrame:
    """Consecutive distinct reading instants of a station more than ``min_gap_hours`` apart."""
    instants = obs.select("station_id", "timestamp").distinct()
    paired = with_previous(instants, ["station_id"], "timestamp", [], bucket_micros=24 * MICROS_PER_HOUR)
    gap = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("prev_timestamp"))
    return paired.where(gap > F.lit(int(min_gap_hours * MICROS_PER_HOUR))).select(
        "station_id",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        (gap / F.lit(float(MICROS_PER_HOUR))).alias("gap_hours"),
    )


def rapid_temperature_changes(obs: DataFrame, max_seconds: int = 3600, min_change: float = 10.0) -> DataFrame:
    paired = with_previous(temperature_points(obs), ["station_id"], "timestamp", ["temperature"])
    within = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("prev_timestamp")) <= F.lit(max_seconds * 1_000_000)
    change = F.col("temperature") - F.col("prev_temperature")
    return paired.where(F.col("prev_timestamp").isNotNull() & within & (F.abs(change) >= F.lit(min_change))).select(
        "station_id",
        F.col("prev_timestamp").alias("prev_ts"),
        "timestamp",
        "prev_temperature",
        "temperature",
        change.alias("change"),
    )


def stuck_sensor_runs(obs: DataFrame, min_points: int = 6, min_seconds: int = 3600) -> DataFrame:
    """Maximal runs of consecutive equal temperatures lasting at least an hour."""
    runs = merged_runs(
        temperature_points(obs), ["station_id"], "timestamp", ["temperature"],
        lambda before, here: ~here("temperature").eqNullSafe(before("temperature")),
        {"points": (F.sum, F.lit(1)), "temperature": (F.min, F.col("temperature"))})
    long_enough = F.unix_micros(F.col("run_end")) - F.unix_micros(F.col("run_start")) >= F.lit(min_seconds * 1_000_000)
    return runs.where((F.col("points") >= min_points) & long_enough).select(
        "station_id", "run_start", "run_end", "points", "temperature"
    )


def station_coordinate_variants(obs: DataFrame) -> DataFrame:
    return (
        obs.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("station_id", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_ts"),
             F.max("timestamp").alias("last_ts"))
    )


def unconfigured_station_readings(readings: DataFrame, configured_ids: DataFrame) -> DataFrame:
    """Landed station ids that the configuration does not list (exact match).

    Readings are aggregated per station first (map-side combined), so the
    anti-join only sees one row per station.
    """
    per_station = (
        readings.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.min("landed_at").alias("first_landed_at"),
             F.max("landed_at").alias("last_landed_at"))
    )
    return per_station.join(configured_ids, "station_id", "left_anti")


def station_activity_span(obs: DataFrame) -> DataFrame:
    return obs.groupBy("station_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("timestamp").alias("distinct_instants"),
        F.count_distinct(utc_day(F.col("timestamp"))).alias("days_active"),
        F.max("landed_at").alias("last_landed_at"),
    )


def landing_throughput(readings: DataFrame) -> DataFrame:
    """Load per landing minute: files, rows, unusable rows, stations, worst lag."""
    ts = parse_instant(F.col("timestamp"))
    return (
        readings.withColumn("_ts", ts)
        .groupBy(minute_start(F.col("landed_at")).alias("minute_start"))
        .agg(
            F.count_distinct("batch_file").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_ts").isNull(), F.lit(1))).alias("unparsable_rows"),
            F.count_distinct("station_id").alias("stations"),
            F.max(seconds_between(F.col("landed_at"), F.col("_ts"))).alias("max_event_lag_seconds"),
        )
    )


def humidity_band_episodes(obs: DataFrame, low: float = 45.0, high: float = 75.0) -> DataFrame:
    """Runs of consecutive out-of-band humidity instants per station.

    Each station's distinct instants with a humidity value (the mean of their
    non-NULL values) are classed 'dry' (below ``low``), 'humid' (above
    ``high``) or in band; an episode is a maximal run of consecutive instants
    on the same side, so an in-band instant or a change of side ends it.
    """
    h = F.col("humidity")
    points = obs.where(h.isNotNull()).groupBy("station_id", "timestamp").agg(F.avg(h).alias("humidity"))
    side = F.when(F.col("humidity") < F.lit(low), F.lit("dry")).when(F.col("humidity") > F.lit(high), F.lit("humid")).otherwise(F.lit("ok"))
    runs = merged_runs(
        points.withColumn("side", side), ["station_id"], "timestamp", ["side"],
        lambda before, here: ~here("side").eqNullSafe(before("side")),
        {"side": (F.max, F.col("side")), "readings": (F.sum, F.lit(1)), "_low": (F.min, F.col("humidity")),
         "_high": (F.max, F.col("humidity"))})
    return runs.where(F.col("side") != "ok").select(
        "station_id", "side", F.col("run_start").alias("episode_start"), F.col("run_end").alias("episode_end"), "readings",
        F.when(F.col("side") == "dry", F.col("_low")).otherwise(F.col("_high")).alias("extreme_humidity"),
    )
