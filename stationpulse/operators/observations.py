"""Typed observations from landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationpulse.functions.time import parse_instant
from stationpulse.operators.evaluate import with_computed


def parse_event_time(landed: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace the observation-time text by its instant and drop unusable rows.

    Every other column is kept as it is; NULL stations and measurements stay,
    repeated rows stay repeated.  Rows whose time is NULL, empty, junk or
    calendar-invalid are dropped without raising.
    """
    parsed = with_computed(landed, {column: parse_instant(F.col(column))})
    return parsed.where(F.col(column).isNotNull())
