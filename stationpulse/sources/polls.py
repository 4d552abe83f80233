"""Poll responses landed by the poller: one row per station per poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.schema import RAW_POLLS


def read_polls(spark: SparkSession, path: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read poll responses (``poll_id, station_id, polled_at, http_status, payload``).

    The explicit schema avoids inference over large bodies.  As a stream, files
    are taken oldest first, at most ``max_files_per_trigger`` per micro-batch.
    """
    if not streaming:
        return spark.read.schema(RAW_POLLS).parquet(path)
    reader = spark.readStream.schema(RAW_POLLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
