"""Comparing readings with station baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationpulse.schema import ENRICHED_COLUMNS


def alerts_vs_baseline(critical: DataFrame, baselines: DataFrame) -> DataFrame:
    """Every alert with its station's baseline row and the deviation from it.

    A many-to-one left join on ``station_id``: a NULL station matches nothing and
    keeps its row, and the four added columns exist even when either side is
    empty.  The baseline side holds one row per station; the join is left to
    adaptive execution, which turns it into a broadcast join once the measured
    size of that side is under the broadcast threshold and otherwise keeps a
    shuffle join with skewed partitions split.
    """
    b = baselines.select(
        F.col("station_id").alias("_b_station"),
        "avg_temperature_7d",
        "avg_humidity_7d",
    )
    joined = critical.join(b, critical["station_id"] == b["_b_station"], "left")
    return joined.select(
        *[c for c in ENRICHED_COLUMNS if c not in ("temp_vs_7d", "humidity_vs_7d")],
        (F.col("temperature") - F.col("avg_temperature_7d")).alias("temp_vs_7d"),
        (F.col("humidity") - F.col("avg_humidity_7d")).alias("humidity_vs_7d"),
    )
