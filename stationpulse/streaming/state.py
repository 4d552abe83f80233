"""Versioned state tables for ``foreachBatch`` jobs.

A job that keeps its own state writes it as version ``batch_id`` of a snapshot
table.  A micro-batch reads the newest complete version below its own id, so a
retried batch recomputes from the same state and writes a newer attempt of its
own outputs: together with batch-id-keyed outputs this makes the job
exactly-once on restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationpulse.sources.results import SnapshotWriter, complete_attempt, newest_part


class StateTable:
    """The state called ``name`` of the job with this checkpoint folder.

    The version of the micro-batch just before is looked up by its name, so a step costs the
    same however many came before it.  A replay needs at most the version before the
    last one; all but the newest ``keep`` (two at least) written in this run are removed.
    """

    def __init__(self, checkpoint: str, name: str, schema: StructType, keep: int = 3) -> None:
        self.path, self.schema = os.path.join(checkpoint, "_state", name), schema
        self._writer = SnapshotWriter(self.path, keep)

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state before micro-batch ``batch_id``; empty when there is none yet."""
        part = complete_attempt(spark, os.path.join(self.path, f"version={batch_id - 1}")) if batch_id > 0 else None
        if part is None and batch_id > 0:
            part = newest_part(spark, self.path, before=batch_id)
        if part is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(part)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Keep ``df`` as the state after micro-batch ``batch_id``."""
        self._writer.publish(df, batch_id)
