"""Queries over the whole landed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.config import work_dir
from stationpulse.sources import tables
from stationpulse.streaming import recovery


def replay_landed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all four published results from the landed lines, and list what each station has in them."""
    output = work_dir(spark, "rebuilt")
    recovery.rebuild_results(tables.landed_lines(spark, folder), output)
    return recovery.station_totals(spark, output)
