"""Everything that poll bodies report, as one row for each measured value, and wind-chill alerts from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationpulse.functions import payloads as P
from stationpulse.functions.time import parse_instant
from stationpulse.operators.evaluate import with_computed
from stationpulse.operators.ingest import parsed_bodies

FAHRENHEIT, CELSIUS, KM_PER_HOUR = "wmoUnit:degF", "wmoUnit:degC", "wmoUnit:km_h-1"


def measurement_history(polls: DataFrame) -> DataFrame:
    """One row per station, observation time and measurement found in successful polls.

    Any member of a body's properties that holds a finite ``value`` is a measurement, so new ones appear
    without a change here.  Repeated polls of an observation count once: the last one that
    holds the measurement gives its value, and ``polls`` says how many did.  Fahrenheit becomes Celsius.
    """
    bodies = with_computed(parsed_bodies(polls.where("http_status = 200")), {
        "observed_at": F.when(F.col("_is_object"), parse_instant(P.string_value(P.node(F.col("_v"), "$.properties.timestamp")))),
        "members": F.try_variant_get(F.col("_v"), "$.properties", "map<string,variant>"),
    }).where("observed_at is not null")
    found = bodies.select("station_id", "observed_at", "polled_at", "poll_id", F.explode("members").alias("measurement", "member"))
    member = F.col("member")
    found = with_computed(found, {
        "value": P.measurement(P.node(member, "$.value")), "unit": P.string_value(P.node(member, "$.unitCode")),
        "quality": P.string_value(P.node(member, "$.qualityControl")),
    }).where(P.is_finite(F.col("value")))
    last = F.max_by(F.struct("value", "unit", "quality"), F.struct("polled_at", "poll_id"))
    value, unit = F.col("last.value"), F.col("last.unit")
    return found.groupBy("station_id", "observed_at", "measurement").agg(last.alias("last"), F.count(F.lit(1)).alias("polls")).select(
        "station_id", "observed_at", "measurement",
        F.when(unit == FAHRENHEIT, (value - 32) * 5 / 9).otherwise(value).alias("value"),
        F.when(unit == FAHRENHEIT, CELSIUS).otherwise(unit).alias("unit"), F.col("last.quality").alias("quality"), "polls")


def wind_chill_alerts(history: DataFrame, alert: float = -12.0, extreme: float = -18.0) -> DataFrame:
    """Observations whose wind chill is at or below ``alert``; ``missed_by_temperature`` if the air alone is warmer.

    The wind counts from 4.8 km/h on and up to 10 degrees; otherwise, also without a
    known wind speed, the air temperature stands.
    """
    def of(name: str, unit: str):
        return F.max(F.when((F.col("measurement") == name) & (F.col("unit") == unit), F.col("value")))

    t, v = F.col("temperature"), F.col("wind_speed")
    wind = F.pow(v, F.lit(0.16))
    # Coefficients of the wind-chill index for degrees Celsius and km/h.
    chill = F.when((t <= 10) & (v >= 4.8), 13.12 + 0.6215 * t - 11.37 * wind + 0.3965 * t * wind).otherwise(t)
    return (
        history.where(F.col("measurement").isin("temperature", "windSpeed")).groupBy("station_id", "observed_at")
        .agg(of("temperature", CELSIUS).alias("temperature"), of("windSpeed", KM_PER_HOUR).alias("wind_speed"))
        .where("temperature is not null").withColumn("wind_chill_c", chill).where(F.col("wind_chill_c") <= alert)
        .select("*", F.when(F.col("wind_chill_c") <= extreme, "Extreme Cold Warning").otherwise("Wind Chill Alert").alias("severity"),
                (t > alert).alias("missed_by_temperature"))
    )
