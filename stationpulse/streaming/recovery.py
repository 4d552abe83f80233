"""Rebuild the published results from the raw landed history.

Landed lines are parsed once, into a Parquet table that all four results are built from.
Each result replaces what an earlier rebuild left, and readers find it where the streaming
jobs publish theirs.  Rebuild into a folder of its own, then point the readers there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.config import work_dir
from stationpulse.operators import aggregates as agg
from stationpulse.operators import alerts as al
from stationpulse.operators.ingest import read_landed_observations
from stationpulse.schema import AVERAGE_COLUMNS, BASELINE_COLUMNS, HUMIDITY_COLUMNS
from stationpulse.sources.results import append_batch, publish_snapshot, read_snapshot
from stationpulse.streaming.serving import published_results

HISTORY = "_history"


def _fingerprint(lines: DataFrame) -> DataFrame:
    """One row that is the same for the same lines in any order, repeated ones counted."""
    line = F.xxhash64("batch_file", "line_no", "line").cast("decimal(20,0)")
    return lines.agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(line), F.lit(0)).cast("string").alias("digest"))


def parsed_history(lines: DataFrame) -> DataFrame:
    """Observations of all landed lines, written as a table; a NaN measurement counts as missing."""
    spark = lines.sparkSession
    obs = read_landed_observations(lines)
    known = {c: F.when(~F.isnan(c), F.col(c)) for c in ("temperature", "humidity")}
    path = work_dir(spark, "history")
    obs.withColumns(known).drop("batch_file", "line_no").write.parquet(path)
    return spark.read.parquet(path)


def rebuild_results(lines: DataFrame, output: str) -> None:
    """Write alerts, minute averages, humidity counts and baselines of landed ``lines`` under ``output``.

    Once all four are complete, the history's fingerprint is kept beside them.  With the same
    history a later run finds it and writes nothing; a run that was cut short, or a
    history that has grown, is rebuilt whole.
    """
    spark = lines.sparkSession
    marker = os.path.join(output, HISTORY)
    history = _fingerprint(lines).collect()
    fields = spark.createDataFrame(history, "lines long, digest string")
    if read_snapshot(spark, marker, fields.schema).collect() == history:
        return
    obs = parsed_history(lines)
    append_batch(al.critical_events(obs), os.path.join(output, "critical"), 0)
    snapshots = {
        "avg": agg.window_averages(obs, "1 minute").select(*AVERAGE_COLUMNS),
        "humidity": agg.humidity_attention(obs).select(*HUMIDITY_COLUMNS),
        "baselines": agg.sliding_baselines(obs).select(*BASELINE_COLUMNS),
    }
    for name, result in snapshots.items():
        publish_snapshot(result, os.path.join(output, name), 0)
    publish_snapshot(fields, marker, 0)


def station_totals(spark: SparkSession, output: str) -> DataFrame:
    """What the published results under ``output`` hold for each station; a missing id is one station."""
    results = published_results(spark, output)
    rows = F.count(F.lit(1))
    latest = F.max_by(F.struct("avg_temperature_7d", "avg_humidity_7d"), "window_start")
    parts = [
        results["critical"].groupBy("station_id").agg(rows.alias("alerts")),
        results["avg"].groupBy("station_id").agg(rows.alias("minutes")),
        results["humidity"].select("station_id", "critical_readings"),
        results["baselines"].groupBy("station_id").agg(rows.alias("baseline_windows"), latest.alias("latest")),
    ]
    counts = ("alerts", "minutes", "critical_readings", "baseline_windows")
    together = parts[3]
    for part in parts[:3]:
        together = together.unionByName(part, allowMissingColumns=True)
    return together.groupBy("station_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.first("latest", ignorenulls=True).alias("latest"),
    ).select("station_id", *counts, "latest.*")
