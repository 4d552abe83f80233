"""Spark-native analytics for weather-station observations.

The package turns raw poll responses and landed NDJSON observations into alert,
average, baseline and data-quality tables.  Every operator is a plain function
from DataFrames (batch or streaming) to a DataFrame, built from Spark SQL
expressions so Catalyst can push filters into scans and keep work inside
whole-stage code generation.

Layout:
    functions  column expressions (time parsing, thresholds, heat index, JSON)
    sources    readers and writers for tables, NDJSON landing folders and results
    operators  DataFrame -> DataFrame building blocks
    plans      whole queries over a folder of tables
    streaming  Structured Streaming jobs with idempotent, checkpointed sinks
"""

from stationpulse.config import Thresholds, DEFAULT_THRESHOLDS

__all__ = ["Thresholds", "DEFAULT_THRESHOLDS"]
