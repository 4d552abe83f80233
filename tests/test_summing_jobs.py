"""Jobs that republish a growing result keep their sums in tables, not in the executors' memory."""

import os
import tempfile

import pytest

from stationpulse.operators import aggregates as agg
from stationpulse.operators.observations import parse_event_time
from stationpulse.schema import READINGS
from stationpulse.sources.results import read_snapshot
from stationpulse.streaming import jobs, serving
from tests.compare import assert_same_rows, spark_rows

ONCE = {"availableNow": True}
# Made-up readings (station, temperature, humidity, time, latitude, longitude) of three landed files.
FILES = [
    [("A", 20.0, 80.0, "2026-03-01T12:00:30Z", 40.0, None), ("A", 22.0, None, "2026-03-01T12:00:30Z", 39.0, -84.0),
     (None, 5.0, 10.0, "2026-03-01T12:00:00Z", None, None)],
    # Late: earlier than, or at the same time as, what landed before.
    [("A", 24.0, 90.0, "2026-03-01T12:00:10Z", None, -85.0), ("A", None, 99.0, "2026-03-01T12:00:30Z", 38.0, -84.0)],
    [("B", 1.0, 44.0, "2026-03-09T00:00:00Z", 1.0, 2.0), ("A", 30.0, 50.0, "2026-03-02T12:00:00Z", 41.0, -84.0),
     ("B", 9.0, 9.0, "junk", 1.0, 2.0)],
]


@pytest.mark.parametrize("job,batch,schema", [
    (jobs.average_readings, agg.window_averages, serving.AVERAGE_SCHEMA),
    (jobs.attention_needed, agg.humidity_attention, serving.HUMIDITY_SCHEMA),
    (jobs.station_baseline, agg.sliding_baselines, serving.BASELINE_SCHEMA),
], ids=["averages", "attention", "baselines"])
def test_state_is_a_table_and_late_readings_count(spark, job, batch, schema):
    work = tempfile.mkdtemp(prefix="summing-")
    landing, out, checkpoint = (os.path.join(work, x) for x in ("landed", "out", "checkpoint"))
    for number, rows in enumerate(FILES):  # each file is a run of its own, so all but the first go on from kept sums
        landed = spark.createDataFrame([(f"f{number}", None, *r) for r in rows], READINGS)
        landed.coalesce(1).write.mode("append").parquet(landing)
        query = job(spark.readStream.schema(READINGS).parquet(landing), out, checkpoint, ONCE)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
        want = batch(parse_event_time(spark.read.schema(READINGS).parquet(landing)))
        assert_same_rows(spark_rows(read_snapshot(spark, out, schema)), spark_rows(want))
