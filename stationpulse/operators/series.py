"""Regular hourly station series, and hourly temperature maps made from them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.config import EARTH_RADIUS_KM
from stationpulse.functions.geo import haversine_km, unit_xyz
from stationpulse.functions.time import MICROS_PER_HOUR, hour_index
from stationpulse.operators.observations import parse_event_time
from stationpulse.operators.quality import deduplicated_readings, screen_readings

#: Below this distance in km a station stands on the grid point.
_SAME_PLACE_KM = 1e-6


def complete_hourly_series(readings: DataFrame, longest_fill: int = 3) -> DataFrame:
    """Every hour of each station from its first to its last measured one.

    Readings that fail the quality screen are left out and repeats count once.  ``source`` is
    'measured' (means of the hour's readings), 'interpolated' (on the line between the measured hours
    around it, in holes of up to ``longest_fill`` hours) or 'missing' (longer holes, no values).
    Only one row for each station and measured hour is put in order.
    """
    clean = screen_readings(readings).where("issue is null").drop("issue")
    hours = deduplicated_readings(parse_event_time(clean)).groupBy("station_id", hour_index(F.col("timestamp")).alias("hour")).agg(
        F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity"), F.count(F.lit(1)).alias("readings"))
    onward = Window.partitionBy("station_id").orderBy("hour")
    following = F.lead(F.struct("hour", "temperature", "humidity")).over(onward)
    steps = F.coalesce(F.col("next.hour") - F.col("hour"), F.lit(1))
    step = F.col("step")
    rows = hours.withColumn("next", following).withColumn("steps", steps).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("steps") - 1)).alias("step"))

    def value(name: str):
        here, then = F.col(name), F.col("next")[name]
        return F.when(step == 0, here).when(F.col("steps") <= longest_fill + 1, here + (then - here) * step / F.col("steps")).alias(name)

    return rows.select(
        "station_id", F.timestamp_micros((F.col("hour") + step) * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
        value("temperature"), value("humidity"),
        F.when(step == 0, F.col("readings")).otherwise(F.lit(0)).cast("long").alias("readings"),
        F.when(step == 0, "measured").when(F.col("steps") <= longest_fill + 1, "interpolated").otherwise("missing").alias("source"))


def grid_points_around(positions: DataFrame, within_km: float) -> DataFrame:
    """``station_id, latitude, longitude, km``: the whole-degree points within reach of each station.

    Candidates are the degrees of the box around a station's circle, so the work grows with the
    points found; a circle that holds a pole meets every longitude.
    """
    x, y, z = unit_xyz(F.col("latitude"), F.col("longitude"), 1.0)
    reach = within_km / EARTH_RADIUS_KM
    known = positions.where("station_id is not null and not isnan(latitude + longitude)").select(
        "station_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), z))).alias("north"), F.degrees(F.atan2(y, x)).alias("east"))
    margin = 1e-6
    high, low = F.degrees(F.col("north") + reach) + margin, F.degrees(F.col("north") - reach) - margin
    polar = F.abs("north") + reach >= math.pi / 2 - margin
    width = F.when(~polar, F.degrees(F.asin(math.sin(reach) / F.cos("north"))) + margin)

    def whole(first, last):
        return F.explode(F.sequence(F.ceil(first).cast("int"), F.floor(last).cast("int")))

    rows = known.withColumn("latitude", whole(F.greatest(low, F.lit(-90.0)), F.least(high, F.lit(90.0)))).withColumn(
        "longitude", whole(F.when(polar, -180.0).otherwise(F.col("east") - width), F.when(polar, 179.0).otherwise(F.col("east") + width)))
    rows = rows.withColumn("longitude", (F.pmod(F.col("longitude") + 180, F.lit(360)) - 180).cast("int"))
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    return rows.select("station_id", "latitude", "longitude", km.alias("km")).where(F.col("km") <= within_km)


def hourly_temperature_map(series: DataFrame, positions: DataFrame, within_km: float = 300.0) -> DataFrame:
    """Temperature of every hour at the whole-degree points that have a measuring station within ``within_km``.

    Stations weigh by the inverse square of their distance; those that stand on a point decide it alone.
    """
    points = grid_points_around(positions.where("latitude is not null and longitude is not null"), within_km)
    t, km = F.col("temperature"), F.col("km")
    here = km < _SAME_PLACE_KM
    weight = F.when(~here, 1 / (km * km))
    cells = series.where("source = 'measured'").select("station_id", "hour_start", "temperature").join(points, "station_id").groupBy(
        "hour_start", "latitude", "longitude").agg(
        F.avg(F.when(here, t)).alias("here"), (F.sum(weight * t) / F.sum(weight)).alias("around"),
        F.min(t).alias("least"), F.max(t).alias("most"), F.count(F.lit(1)).alias("stations"), F.min(km).alias("nearest_km"))
    # Rounding must not carry a mean beyond the values it comes from.
    mean = F.greatest("least", F.least("most", F.coalesce("here", "around")))
    return cells.select("hour_start", "latitude", "longitude", mean.alias("temperature"), "stations", "nearest_km")
