"""The streaming jobs over an NDJSON landing folder equal the batch operators."""

import os
import time

from pyspark.sql import functions as F

from stationpulse.operators import aggregates as agg
from stationpulse.operators import alerts as al
from stationpulse.operators.observations import parse_event_time
from stationpulse.schema import OBSERVATION_FIELDS
from stationpulse.sources.ndjson import read_observations, write_observations
from stationpulse.streaming import jobs, serving
from tests.compare import assert_same_rows, spark_rows

# Made-up landed files: repeats, a late row, a NULL station, junk times, a bad line.
FILES = [
    [("A", 40.0, 40.0, "2024-07-01T12:00:00Z", None, None), ("B", -12.0, 45.0, "2024-07-01T12:00:10Z", 64.75, -147.75),
     ("C", 27.0, 50.0, "2024-07-01T12:00:30Z", None, None)],
    [("A", 31.75, 75.25, "2024-07-01T12:01:00Z", 39.25, -84.25), ("A", 35.0, 39.75, "2024-07-01T13:30:00Z", 39.0, -84.5),
     ("B", -11.75, 60.0, "2024-07-08T12:00:00Z", 64.75, -147.75), (None, 33.0, 20.0, "2024-07-01T12:05:00Z", None, None)],
    [("A", 32.0, 75.0, "2024-07-01T12:00:59Z", 39.0, -84.5), ("B", -18.0, 44.75, "2024-07-01T12:00:20Z", 64.75, -147.75),
     ("B", -18.0, 44.75, "2024-07-01T12:00:20Z", 64.75, -147.75), ("A", 50.0, 50.0, "junk", 1.0, 1.0)],
    [("C", 20.0, None, "2024-07-01T13:00:00+02:00", 10.0, 20.0), ("A", None, 80.0, "", None, None)],
]


def test_pipeline_over_landed_ndjson_equals_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for i, rows in enumerate(FILES):
        write_observations(spark.createDataFrame(rows, OBSERVATION_FIELDS), os.path.join(landing, f"batch_{i:02d}"))
        time.sleep(0.05)
    with open(os.path.join(landing, "batch_00", "broken.json"), "w", encoding="utf-8") as f:
        f.write('{"station_id": "A", "temperature": 1\n')  # made up: a truncated line
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = read_observations(spark, landing, streaming=True, max_files_per_trigger=1)
    queries = jobs.start_pipeline(stream, out, ck, {"availableNow": True})
    jobs.await_pipeline(queries)

    batch = parse_event_time(read_observations(spark, landing))
    got = serving.published_results(spark, out)
    assert_same_rows(spark_rows(got["critical"]), spark_rows(al.critical_events(batch)))
    assert_same_rows(spark_rows(got["avg"]), spark_rows(agg.window_averages(batch)))
    assert_same_rows(spark_rows(got["humidity"]), spark_rows(agg.humidity_attention(batch)))
    assert_same_rows(spark_rows(got["baselines"]), spark_rows(agg.sliding_baselines(batch)))
    files = {r[0] for r in batch.select("batch_file").distinct().collect()}
    assert all(f.endswith(".json") for f in files)
    assert batch.where(F.col("landed_at").isNull()).count() == 0


def test_alert_enrichment_reads_landed_rows_few_times(spark, tmp_path):
    """Sums by file are shared by the alerts and the state: one pass for them, two for alerts with and without a station."""
    n, seen = 200, spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        seen.add(1)
        return text

    rows = spark.range(n).selectExpr(
        "concat('file', id % 4) as batch_file", "timestamp_seconds(id) as landed_at", "'S' as station_id", "35d as temperature",
        "50d as humidity", "concat('2026-03-01T10:00:', lpad(id % 60, 2, '0'), 'Z') as timestamp", "50d as latitude", "8d as longitude")
    rows.coalesce(1).write.parquet(str(tmp_path / "landed"))
    landed = spark.readStream.schema(rows.schema).parquet(str(tmp_path / "landed")).withColumn("timestamp", counted("timestamp"))
    out = str(tmp_path / "out")
    jobs.alert_enrichment(landed, out, str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()
    enriched = spark.read.parquet(f"{out}/batch=0/*")
    assert enriched.count() == n and enriched.where("avg_temperature_7d = 35").count() == n
    assert n <= seen.value <= 3 * n
