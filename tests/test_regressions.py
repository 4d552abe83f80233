"""Cases that once gave wrong results; all rows are made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationpulse.functions.time import local_wall_clock
from stationpulse.operators import aggregates, ingest, models, quality
from stationpulse.operators.iterative import connected_components, sigma_clipped_baselines
from stationpulse.plans.quality import run_quality_screen
from stationpulse.schema import READINGS
from stationpulse.streaming.jobs import await_pipeline


def test_repeated_readings_do_not_break_a_stuck_run(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [("A", start + dt.timedelta(minutes=10 * i), 0.1) for i in range(12) for _ in range(3 if i == 5 else 1)]
    runs = quality.stuck_sensor_runs(spark.createDataFrame(rows, "station_id string, timestamp timestamp, temperature double")).collect()
    assert [(r["points"], r["temperature"]) for r in runs] == [(12, 0.1)]


def test_autumn_hour_has_two_instants_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = spark.range(2).select(F.timestamp_seconds(F.lit(1793511000) + F.col("id") * 3600).alias("ts"))
        local = instants.select(local_wall_clock(F.col("ts"), "Europe/Berlin").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in local] == ["2026-11-01 06:30:00", "2026-11-01 07:30:00"]


@pytest.mark.parametrize("after", ["<html>oops", ' {"x": 1}', "}", ",0", "],[1"])
def test_text_after_a_poll_body_is_rejected(spark, after):
    body = '{"properties": {"timestamp": "2026-03-01T00:00:00Z", "temperature": {"value": 1}, "relativeHumidity": {"value": 2}}, "geometry": {"coordinates": [1, 2]}}'
    rows = [(1, "A", dt.datetime(2026, 3, 1), 200, body), (2, "A", dt.datetime(2026, 3, 1), 200, body + after)]
    polls = spark.createDataFrame(rows, "poll_id long, station_id string, polled_at timestamp, http_status int, payload string")
    rejected = ingest.payload_rejects(ingest.classify_polls(polls)).collect()
    assert [r["poll_id"] for r in rejected] == [2]


class _Query:
    """Stands in for a streaming query that ends after a number of looks at it."""

    def __init__(self, looks, error=None):
        self.looks, self.error, self.stopped = looks, error, False

    @property
    def isActive(self):
        self.looks -= 1
        return self.looks > 0 and not self.stopped

    def exception(self):
        return self.error if self.looks <= 0 else None

    def stop(self):
        self.stopped = True


def test_failed_job_stops_the_others():
    other = _Query(10**6)
    with pytest.raises(ValueError):
        await_pipeline({"a": _Query(3, ValueError("made up")), "b": other}, poll_seconds=0)
    assert other.stopped


@pytest.mark.parametrize("looks", range(1, 6))
def test_waiting_ends_when_a_job_ends_at_any_moment(looks):
    await_pipeline({"a": _Query(looks), "b": _Query(2)}, poll_seconds=0)


def test_long_chain_is_one_component(spark):
    edges = spark.range(400).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = connected_components(edges.unionByName(spark.createDataFrame([(1000, 1001)], "src long, dst long")))
    assert {(r["label"], r["count"]) for r in labels.groupBy("label").count().collect()} == {(0, 401), (1000, 2)}


def test_clipping_many_distinct_values(spark):
    obs = spark.range(3000).select(F.lit("A").alias("station_id"), F.when(F.col("id") < 5, 10.0 ** (F.col("id") + 4)).otherwise(F.col("id") % 1000 / 100).alias("temperature"))
    values, passes = np.array([r["temperature"] for r in obs.collect()]), 0
    while (kept := values[np.abs(values - values.mean()) <= 3 * values.std()]).size < values.size:
        values, passes = kept, passes + 1
    row = sigma_clipped_baselines(obs).first()
    assert (row["kept"], row["removed"], row["iterations"]) == (values.size, 3000 - values.size, passes)


@pytest.mark.parametrize("line, temperature, station", [
    ('{"station_id": "A", "timestamp": "2026-03-01T00:00:00Z", "temperature": NaN}', "nan", "A"),
    ('{"station_id": "A", "timestamp": "2026-03-01T00:00:00Z", "temperature": "NaN"}', "None", "A"),
    ('{"station_id": "a\\": NaN, b", "timestamp": "2026-03-01T00:00:00Z", "temperature": -1.5, "x": -Infinity}', "-1.5", 'a": NaN, b'),
    ('{"x": {"station_id": "B"}, "station_id": 7, "timestamp": "2026-03-01T00:00:00Z", "temperature": 2}', "2.0", None),
    ('{"timestamp": "2026-03-01T00:00:00Z", "temperature": "2", "x": "' + "long " * 5000 + '", "y": NaN}', "None", None),
])
def test_fields_of_landed_lines_keep_their_json_kind(spark, line, temperature, station):
    after = ["", "}", ' {"x": 1}', ',0],{"x":1}']
    lines = spark.createDataFrame([("f", i, line + text) for i, text in enumerate(after)], "batch_file string, line_no int, line string")
    rows = ingest.read_landed_observations(lines).collect()
    assert [(r["line_no"], str(r["temperature"]), r["station_id"]) for r in rows] == [(0, temperature, station)]


def test_sliding_means_are_not_spoilt_by_other_windows(spark):
    start = dt.datetime(2026, 3, 1)
    values = {5: 1e17, 40: float("nan"), 170: float("inf")}
    rows = [("A", start + dt.timedelta(hours=h), values.get(h, 20.0 + h % 7), 50.0) for h in [*range(0, 200, 5), 600, 601, 937]]
    obs = spark.createDataFrame(rows, "station_id string, timestamp timestamp, temperature double, humidity double")
    want = obs.groupBy("station_id", F.window("timestamp", "7 days", "1 hour").alias("w")).agg(F.avg("temperature").alias("t")).collect()
    got = aggregates.sliding_baselines(obs).collect()
    means = {r["window_start"]: r["avg_temperature_7d"] for r in got}
    assert means == pytest.approx({r["w"]["start"]: r["t"] for r in want}, nan_ok=True)
    assert len(got) == len(want) and {r["avg_humidity_7d"] for r in got} == {50.0}


def test_gaps_are_filled_without_a_usable_temperature(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [("f", "A", start + dt.timedelta(minutes=20 * i), 10.0 + i % 9, 60.0 + i % 5) for i in range(100)]
    rows += [("f", "A", start, t, None) for t in (None, 999.9, 12.0)]
    obs = spark.createDataFrame(rows, "batch_file string, station_id string, timestamp timestamp, temperature double, humidity double")
    filled = models.humidity_gap_fill(obs).collect()
    assert len(filled) == 3 and all(55 < r["humidity_filled"] < 70 for r in filled)


def test_screen_without_failing_rows_has_an_empty_quarantine(spark, tmp_path):
    rows = [("f", dt.datetime(2026, 1, 1), "S", 20.0, 50.0, "2026-01-01T00:00:00Z", 1.0, 2.0)]
    path = str(tmp_path / "screen")
    assert run_quality_screen(spark.createDataFrame(rows, READINGS), path).count() == 0
    assert spark.read.parquet(path + "/status=clean").count() == 1
