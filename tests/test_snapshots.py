"""Replaced versions of a republished result go, readers and restarted jobs do not notice."""

import os
import tempfile

from stationpulse.operators import aggregates as agg
from stationpulse.operators.observations import parse_event_time
from stationpulse.schema import READINGS
from stationpulse.sources.results import SnapshotWriter, complete_parts, publish_snapshot, read_snapshot
from stationpulse.streaming import jobs, serving
from tests.compare import assert_same_rows, spark_rows


def rows(first, count):
    return [(f"f{i:03d}", None, f"S{i % 3}", float(i), 30.0 + i, f"2026-03-01T00:{i % 60:02d}:05Z", 1.0, None) for i in range(first, first + count)]


def test_jobs_go_on_after_replaced_versions_are_removed(spark):
    work = tempfile.mkdtemp(prefix="expiry-")
    landing, out, checkpoint = (os.path.join(work, name) for name in ("landing", "out", "checkpoint"))
    for step in range(3):
        spark.createDataFrame(rows(20 * step, 20), READINGS).coalesce(2).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(landing)
        writer = SnapshotWriter(out)
        jobs.average_readings(stream, out, checkpoint, {"availableNow": True}, writer).awaitTermination()
        writer.expire(spark)
        writer.expire(spark)  # nothing is left to remove
        assert len(complete_parts(spark, out)) == step + 1  # one for this run, those of earlier runs stay
    want = agg.window_averages(parse_event_time(spark.read.schema(READINGS).parquet(landing)), "1 minute")
    assert_same_rows(spark_rows(read_snapshot(spark, out, serving.AVERAGE_SCHEMA)), spark_rows(want))


def test_a_reader_has_a_whole_step_to_finish(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="expiry-"), "table")
    writer = SnapshotWriter(path)
    table = spark.range(10)
    writer.publish(table, 0)
    opened = read_snapshot(spark, path, table.schema)
    writer.publish(table.limit(3), 1)
    assert opened.count() == 10
    assert read_snapshot(spark, path, table.schema).count() == 3
    writer.publish(table.limit(4), 2)
    assert [number for number, _ in complete_parts(spark, path)] == [1, 2]


def test_only_own_folders_are_removed(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="expiry-"), "table")
    other = publish_snapshot(spark.range(5), path, 0)
    writer = SnapshotWriter(path, keep=1)
    for version in range(3):
        writer.publish(spark.range(version), version)
    assert os.path.exists(os.path.join(other, "_SUCCESS"))
    assert [number for number, _ in complete_parts(spark, path)] == [0, 2]
