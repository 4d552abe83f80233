"""Parsing configured station lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def station_ids(stations_text: Column) -> Column:
    """Comma-separated ids -> array of ids, trimmed of spaces and tabs, blanks dropped.

    Order and repeats are kept; case is kept.  NULL text gives NULL.
    """
    parts = F.split(stations_text, ",")
    trimmed = F.transform(parts, lambda x: F.btrim(x, F.lit(" \t")))
    return F.filter(trimmed, lambda x: x != F.lit(""))
