"""Publishing and reading versioned result tables.

A snapshot table is a folder of versions ``version=<n>/`` and an append table a
folder of micro-batches ``batch=<n>/``.  Every write goes to a new
``attempt=<id>/`` folder inside them, so nothing is ever overwritten: a
micro-batch replayed after a failure simply writes a newer attempt.
An attempt is complete once its ``_SUCCESS`` marker exists (Spark's committer
writes it last); readers take the newest complete attempt of each batch or
version, so they never see a partial write and never count a retried batch
twice.  A :class:`SnapshotWriter` removes the versions that it has itself written and since
replaced; those of earlier runs are left for the storage's retention rules to expire.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PART = re.compile(r"^(version|batch)=(\d+)$")
_ATTEMPT = re.compile(r"^attempt=")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def _numbered_parts(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(number, folder) of every version or batch, complete or not, in order: one listing."""
    fs, jpath, _ = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = [(_PART.match(s.getPath().getName()), s.getPath().toString()) for s in fs.listStatus(jpath) if s.isDirectory()]
    return sorted((int(m.group(2)), folder) for m, folder in found if m)


def complete_attempt(spark: SparkSession, part: str) -> str | None:
    """Folder of the newest complete attempt in one version's or batch's folder, if there is one."""
    fs, jpath, jvm = _hadoop_fs(spark, part)
    if not fs.exists(jpath):
        return None
    done = []
    for attempt in fs.listStatus(jpath):
        if attempt.isDirectory() and _ATTEMPT.match(attempt.getPath().getName()):
            marker = jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")
            if fs.exists(marker):
                done.append((fs.getFileStatus(marker).getModificationTime(), attempt.getPath().getName(), attempt.getPath().toString()))
    return max(done)[2] if done else None


def complete_parts(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(number, folder) of the newest complete attempt of every version or batch, sorted."""
    found = [(number, complete_attempt(spark, part)) for number, part in _numbered_parts(spark, path)]
    return [(number, attempt) for number, attempt in found if attempt]


def newest_part(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """Newest complete version or batch (numbered below ``before``), looking no further back than needed."""
    for number, part in reversed(_numbered_parts(spark, path)):
        if before is None or number < before:
            attempt = complete_attempt(spark, part)
            if attempt:
                return attempt
    return None


def has_complete(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether batch ``batch_id`` under ``path`` already has a complete attempt."""
    return complete_attempt(spark, os.path.join(path, f"batch={batch_id}")) is not None


def _attempt(path: str, kind: str, number: int) -> str:
    return os.path.join(path, f"{kind}={number}", f"attempt={uuid.uuid4().hex}")


def publish_snapshot(df: DataFrame, path: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the snapshot table at ``path``; returns the folder written."""
    attempt = _attempt(path, "version", version)
    df.write.mode("errorifexists").parquet(attempt)
    return attempt


class SnapshotWriter:
    """Publishes the versions of one snapshot table, and removes those it has replaced.

    Only folders that this object has written are removed, and only once ``keep`` newer
    versions are complete.  With two or more, a reader that opened a version just
    before it was replaced has a whole step to finish.
    """

    def __init__(self, path: str, keep: int = 2) -> None:
        self.path, self.keep = path, keep
        self._written: list[str] = []

    def publish(self, df: DataFrame, version: int) -> None:
        self._written.append(publish_snapshot(df, self.path, version))
        self.expire(df.sparkSession, self.keep)

    def expire(self, spark: SparkSession, keep: int = 1) -> None:
        """Remove all but the newest ``keep`` versions written here."""
        while len(self._written) > keep:
            attempt = self._written.pop(0)
            fs, jpath, _ = _hadoop_fs(spark, attempt)
            fs.delete(jpath, True)
            if not fs.listStatus(jpath.getParent()):  # no other attempt at this version
                fs.delete(jpath.getParent(), False)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as batch ``batch_id`` of the append table at ``path``."""
    df.write.mode("errorifexists").parquet(_attempt(path, "batch", batch_id))


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest complete version of a snapshot table; empty with ``schema`` if none."""
    part = newest_part(spark, path)
    if part is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(part)


def read_appended(spark: SparkSession, path: str, schema: StructType,
                  latest_only: bool = False) -> DataFrame:
    """All complete batches of an append table (or only the newest one)."""
    parts = complete_parts(spark, path)
    if not parts:
        return spark.createDataFrame([], schema)
    chosen = parts[-1:] if latest_only else parts
    return spark.read.schema(schema).parquet(*[p for _, p in chosen])
