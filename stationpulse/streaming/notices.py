"""One notice whenever a station's alert level changes, instead of one alert per reading.

A station's level follows its current reading: the observation with the greatest time
landed so far, so late and repeated readings raise no notice.  The level changes at the file that
brings a new current reading, however files are grouped into steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from stationpulse.config import DEFAULT_THRESHOLDS, NORMAL, Thresholds
from stationpulse.functions.alerts import is_critical, severity
from stationpulse.operators.observations import parse_event_time
from stationpulse.sources.results import append_batch
from stationpulse.streaming.jobs import start_query
from stationpulse.streaming.state import StateTable

NOTICE_SCHEMA = StructType([
    StructField("batch_file", StringType()), StructField("station_id", StringType()),
    StructField("timestamp", TimestampType()), StructField("temperature", DoubleType()),
    StructField("previous_level", StringType()), StructField("level", StringType()),
])
#: A station's current reading, with the file that brought it.
CURRENT_READING = StructType([
    StructField("station_id", StringType()), StructField("timestamp", TimestampType()),
    StructField("batch_file", StringType()), StructField("temperature", DoubleType()),
])


def alert_level(temperature: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Severity of an alert temperature, ``Normal`` for any other and for none."""
    return F.when(is_critical(temperature, th), severity(temperature, th)).otherwise(F.lit(NORMAL))


def _most_current() -> Column:
    """The latest reading; of equally late ones that of the earliest file, then the coldest."""
    age = -F.unix_micros("timestamp")
    return F.min(F.struct(age.alias("age"), "batch_file", "temperature"))


def current_readings(obs: DataFrame, known: DataFrame) -> DataFrame:
    """Each station's current reading after every file of ``obs`` that has one of its observations.

    ``known`` (:data:`CURRENT_READING`) holds the current readings before these files; its rows come back
    too, with a null ``landed``, the file that a row stands for.  Files count in name order.  Only one row for each
    station and file is sorted, not the readings.
    """
    usable = obs.where("station_id is not null and temperature is not null")
    by_file = usable.groupBy("station_id", F.col("batch_file").alias("landed")).agg(_most_current().alias("best"))
    before = known.groupBy("station_id").agg(_most_current().alias("best")).withColumn("landed", F.lit(None).cast("string"))
    onward = Window.partitionBy("station_id").orderBy(F.asc_nulls_first("landed"))
    return by_file.unionByName(before).select("station_id", "landed", F.min("best").over(onward).alias("best")).select(
        "station_id", "landed", F.timestamp_micros(-F.col("best.age")).alias("timestamp"), "best.batch_file", "best.temperature")


def level_changes(current: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Notices (:data:`NOTICE_SCHEMA`) for the files after which a station's level differs from before."""
    level = alert_level(F.col("temperature"), th)
    onward = Window.partitionBy("station_id").orderBy(F.asc_nulls_first("landed"))
    return (
        current.withColumn("level", level)
        .withColumn("previous_level", F.coalesce(F.lag("level").over(onward), F.lit(NORMAL)))
        .where("landed is not null and level != previous_level")
        .select(F.col("landed").alias("batch_file"), *[f.name for f in NOTICE_SCHEMA.fields[1:]])
    )


def alert_notices(landed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                  th: Thresholds = DEFAULT_THRESHOLDS) -> StreamingQuery:
    """Append each step's notices to ``output``.

    The state is one row per station.  A retried step starts from the state before it and replaces
    only its own notices, so none is lost or sent twice.
    """
    state = StateTable(checkpoint, "current_readings", CURRENT_READING)

    def sink(batch: DataFrame, batch_id: int) -> None:
        current = current_readings(batch, state.read(batch.sparkSession, batch_id)).persist()
        try:
            append_batch(level_changes(current, th), output, batch_id)
            # Later files never bring an older current reading back, so the last one is the greatest.
            state.write(current.groupBy("station_id").agg(_most_current().alias("best")).select(
                "station_id", F.timestamp_micros(-F.col("best.age")).alias("timestamp"), "best.batch_file", "best.temperature"), batch_id)
        finally:
            current.unpersist()

    return start_query(parse_event_time(landed), "AlertNotices", "append", sink, checkpoint, trigger)
