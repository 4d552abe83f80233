"""NDJSON landing folders: the observation files between ingest and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.schema import OBSERVATION_FIELDS

OBSERVATION_NAMES = [f.name for f in OBSERVATION_FIELDS.fields]


def write_observations(obs: DataFrame, path: str, group_by: str | None = None) -> None:
    """Append observation rows to ``path`` as UTF-8 NDJSON, one object per line.

    Every one of the six fields is written, NULL as ``null``.  Each call adds one
    new file set and never rewrites earlier files (append mode); an empty input
    writes no data file.  With ``group_by`` the rows of each value (such as a
    landed batch) are written contiguously within each task's file.  Rows are
    not shuffled to gather a value into one file, so a very large batch is
    still written by many tasks.
    """
    out = obs
    if group_by:
        out = out.sortWithinPartitions(group_by)
    out = out.select(*OBSERVATION_NAMES)
    (
        out.write.mode("append")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )


def read_observations(spark: SparkSession, path: str, streaming: bool = False,
                      max_files_per_trigger: int = 4) -> DataFrame:
    """Read landed NDJSON with the fixed six-field schema, plus file metadata.

    Adds ``batch_file`` (the file name) and ``landed_at`` (its modification
    time).  A malformed line becomes an all-NULL row, which event-time parsing
    drops.  As a stream, at most ``max_files_per_trigger`` files are read per
    micro-batch, oldest first.
    """
    if streaming:
        reader = (
            spark.readStream.schema(OBSERVATION_FIELDS)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", "36500d")
        )
    else:
        reader = spark.read.schema(OBSERVATION_FIELDS)
    df = reader.option("recursiveFileLookup", "true").json(path)
    return df.select(
        F.col("_metadata.file_name").alias("batch_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *OBSERVATION_NAMES,
    )
