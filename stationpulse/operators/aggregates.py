"""Windowed means, humidity attention, first known positions and sliding baselines.

Sliding seven-day windows are built from panes (hourly partial sums) rather
than by copying every reading into each of its 168 windows: readings are summed
once per station and hour, then each pane is expanded into the windows that
contain it.  Means are sums over counts, so this is exact (up to floating-point
addition order) and the expansion works on panes, not on readings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.config import DEFAULT_THRESHOLDS, Thresholds
from stationpulse.functions.alerts import out_of_humidity_band
from stationpulse.functions.time import MICROS_PER_SECOND, floor_instant, plus_seconds
from stationpulse.schema import AVERAGE_COLUMNS, BASELINE_COLUMNS, HUMIDITY_COLUMNS

SEVEN_DAYS = 7 * 24 * 3600
ONE_HOUR = 3600


def first_known(value: str, order: str = "timestamp") -> Column:
    """Non-NULL ``value`` of the row with the earliest ``order``; smallest value on ties."""
    v = F.col(value)
    return F.min(F.when(v.isNotNull(), F.struct(F.col(order).alias("o"), v.alias("v"))))["v"]


def window_averages(obs: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Per station and tumbling epoch-aligned window: mean temperature and humidity.

    Means skip NULLs; latitude and longitude are each the first known value in
    the window.  Windows without readings give no row.

    First known values are aggregated by sorting, and a short window holds few readings, so
    readings are dealt out by window first: a task then sorts its share of the windows and not a whole file.
    """
    return (
        obs.withColumn("w", F.window("timestamp", duration))
        .repartition("station_id", "w")
        .groupBy("station_id", "w")
        .agg(
            F.avg("temperature").alias("avg_temperature"),
            F.avg("humidity").alias("avg_humidity"),
            first_known("latitude").alias("latitude"),
            first_known("longitude").alias("longitude"),
        )
        .select(
            "station_id",
            "latitude",
            "longitude",
            "avg_temperature",
            "avg_humidity",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
        )
        .select(*AVERAGE_COLUMNS)
    )


def attention_positions(obs: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Count and earliest time of out-of-band humidity readings for each station and position."""
    return (
        obs.where(out_of_humidity_band(F.col("humidity"), th))
        .groupBy("station_id", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("critical_readings"), F.min("timestamp").alias("timestamp"))
    )


def attention_by_station(positions: DataFrame) -> DataFrame:
    """Add up :func:`attention_positions`, also those of several inputs together, to one row per station."""
    return positions.groupBy("station_id").agg(
        F.sum("critical_readings").alias("critical_readings"),
        first_known("latitude").alias("latitude"),
        first_known("longitude").alias("longitude"),
    ).select(*HUMIDITY_COLUMNS)


def humidity_attention(obs: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """All-time count of out-of-band humidity readings per station, with first position.

    Readings are first counted by position, so only positions are sorted.
    """
    return attention_by_station(attention_positions(obs, th))


def first_known_coordinates(obs: DataFrame) -> DataFrame:
    """Each station's first known latitude and longitude, and the time of its first reading.

    Readings are first collapsed to each position's earliest time, so only positions are sorted.
    """
    positions = obs.groupBy("station_id", "latitude", "longitude").agg(F.min("timestamp").alias("timestamp"))
    return positions.groupBy("station_id").agg(
        first_known("latitude").alias("latitude"),
        first_known("longitude").alias("longitude"),
        F.min("timestamp").alias("first_ts"),
    )


def panes(obs: DataFrame, pane_seconds: int = ONE_HOUR) -> DataFrame:
    """Per station and pane: sums and non-NULL counts of temperature and humidity."""
    return obs.groupBy(
        "station_id",
        floor_instant(F.col("timestamp"), pane_seconds * MICROS_PER_SECOND).alias("pane_start"),
    ).agg(
        F.sum("temperature").alias("t_sum"),
        F.count("temperature").alias("t_n"),
        F.sum("humidity").alias("h_sum"),
        F.count("humidity").alias("h_n"),
    )


def _means(t_sum: Column, t_n: Column, h_sum: Column, h_n: Column):
    return (
        F.try_divide(t_sum, t_n.cast("double")).alias("avg_temperature_7d"),
        F.try_divide(h_sum, h_n.cast("double")).alias("avg_humidity_7d"),
    )


def sliding_baselines(obs: DataFrame, duration_seconds: int = SEVEN_DAYS,
                      slide_seconds: int = ONE_HOUR) -> DataFrame:
    """Means over windows ``[s, s + duration)`` for every epoch-aligned slide start ``s``.

    Every window holding at least one reading gives a row, including partial
    windows that start before a station's first reading.  Readings weigh
    equally (sums over counts, never means of means).
    """
    pane = math.gcd(duration_seconds, slide_seconds)
    return sliding_baselines_from_panes(panes(obs, pane), pane, duration_seconds, slide_seconds)


def sliding_baselines_from_panes(p: DataFrame, pane: int = ONE_HOUR, duration_seconds: int = SEVEN_DAYS,
                                 slide_seconds: int = ONE_HOUR) -> DataFrame:
    """Turn pane sums (see :func:`panes`) into the sliding windows that contain them.

    When the slide equals the pane, each station's panes are cut into blocks as
    long as a window.  A window is then the end of one block plus the start of the
    next, so its sums are two running sums added up: nothing is subtracted, and
    a NaN or a huge value only touches the windows that hold it.  A
    running sum is kept once for each window start it serves, so the work grows
    with the output, and one task holds a block of a station, not its history.
    The two parts of a window come from different tasks, so they are dealt out before they are added up.
    """
    if slide_seconds != pane or duration_seconds % pane:
        return _expanded_windows(p, pane, duration_seconds, slide_seconds)
    n = duration_seconds // pane
    cols = ("t_sum", "t_n", "h_sum", "h_n")
    i, block = F.col("i"), F.col("block")
    rows = p.select("station_id", F.floor(F.unix_seconds("pane_start") / F.lit(pane)).cast("long").alias("i"), *cols)
    rows = rows.withColumn("block", i - F.pmod(i, F.lit(n)))
    onward = Window.partitionBy("station_id", "block").orderBy("i")
    back = Window.partitionBy("station_id", "block").orderBy(F.desc("i"))
    rows = rows.select(
        "station_id", "i", "block",
        F.coalesce(F.lag("i").over(onward) + 1, block).alias("since"),
        F.coalesce(F.lead("i").over(onward), block + n).alias("until"),
        F.struct(*[F.sum(c).over(onward).alias(c) for c in cols]).alias("head"),
        F.struct(*[F.sum(c).over(back).alias(c) for c in cols]).alias("tail"),
    )
    # The window that starts with a block is that whole block and needs no head.
    last_head = F.least(F.col("until"), block + n - 1) - n
    served = F.array(
        F.struct(F.sequence("since", i).alias("starts"), F.col("tail").alias("sums")),
        F.struct(F.when(i - n + 1 <= last_head, F.sequence(i - n + 1, last_head)).alias("starts"), F.col("head").alias("sums")),
    )
    start = F.timestamp_seconds(F.col("s") * F.lit(pane))
    return (
        rows.select("station_id", F.explode(served).alias("part"))
        .select("station_id", F.explode("part.starts").alias("s"), "part.sums.*")
        .repartition("station_id", "s")
        .groupBy("station_id", "s").agg(*[F.sum(c).alias(c) for c in cols])
        .select("station_id", *_means(*[F.col(c) for c in cols]), start.alias("window_start"),
                plus_seconds(start, duration_seconds).alias("window_end"))
        .select(*BASELINE_COLUMNS)
    )


def _expanded_windows(p: DataFrame, pane: int, duration_seconds: int, slide_seconds: int) -> DataFrame:
    """General case: copy each pane into every window that contains it."""
    pane_s = F.unix_seconds(F.col("pane_start"))
    first = pane_s - F.pmod(pane_s, F.lit(slide_seconds))
    # Starts s = first - k*slide with s + duration >= pane_start + pane.
    n_windows = F.floor((first - pane_s - F.lit(pane) + F.lit(duration_seconds)) / F.lit(slide_seconds)) + 1
    expanded = p.select(
        "station_id",
        "t_sum", "t_n", "h_sum", "h_n",
        F.explode(F.sequence(F.lit(0).cast("long"), (n_windows - 1).cast("long"))).alias("k"),
        first.alias("first"),
    ).select(
        "station_id", "t_sum", "t_n", "h_sum", "h_n",
        F.timestamp_seconds(F.col("first") - F.col("k") * F.lit(slide_seconds)).alias("window_start"),
    )
    return (
        expanded.groupBy("station_id", "window_start")
        .agg(F.sum("t_sum").alias("t_sum"), F.sum("t_n").alias("t_n"),
             F.sum("h_sum").alias("h_sum"), F.sum("h_n").alias("h_n"))
        .select(
            "station_id",
            *_means(F.col("t_sum"), F.col("t_n"), F.col("h_sum"), F.col("h_n")),
            "window_start",
            plus_seconds(F.col("window_start"), duration_seconds).alias("window_end"),
        )
        .select(*BASELINE_COLUMNS)
    )


def latest_baselines(obs: DataFrame, duration_seconds: int = SEVEN_DAYS) -> DataFrame:
    """Each station's sliding window with the greatest start.

    That window starts at the hour holding the station's latest reading and runs
    forward, so it covers just the station's last hourly pane: the result is read
    straight from the panes, one row per station.
    """
    p = panes(obs, ONE_HOUR)
    last = Window.partitionBy("station_id").orderBy(F.col("pane_start").desc())
    return (
        p.withColumn("_rank", F.row_number().over(last))
        .where(F.col("_rank") == 1)
        .select(
            "station_id",
            *_means(F.col("t_sum"), F.col("t_n"), F.col("h_sum"), F.col("h_n")),
            F.col("pane_start").alias("window_start"),
            plus_seconds(F.col("pane_start"), duration_seconds).alias("window_end"),
        )
    )


def trailing_baselines(obs: DataFrame, duration_seconds: int = SEVEN_DAYS) -> DataFrame:
    """Each station's window that ends with the hour of its latest reading.

    Its start is ``duration - 1 hour`` before that hour; the means cover the
    station's panes from the start through the latest hour.
    """
    p = panes(obs, ONE_HOUR)
    station = Window.partitionBy("station_id")
    span = duration_seconds - ONE_HOUR
    start = plus_seconds(F.max("pane_start").over(station), -span)
    return (
        p.withColumn("window_start", start)
        .where(F.col("pane_start") >= F.col("window_start"))
        .groupBy("station_id", "window_start")
        .agg(F.sum("t_sum").alias("t_sum"), F.sum("t_n").alias("t_n"),
             F.sum("h_sum").alias("h_sum"), F.sum("h_n").alias("h_n"))
        .select(
            "station_id",
            *_means(F.col("t_sum"), F.col("t_n"), F.col("h_sum"), F.col("h_n")),
            "window_start",
            plus_seconds(F.col("window_start"), duration_seconds).alias("window_end"),
        )
    )
