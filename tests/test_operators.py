"""Operators on small rows built here, including odd ones (NULLs, edges, repeats)."""

import datetime as dt
import os
import math

import pytest
from pyspark.sql import functions as F

from stationpulse.functions.time import parse_instant
from stationpulse.operators import aggregates as agg
from stationpulse.operators import alerts as al
from stationpulse.operators import ingest as ing
from stationpulse.operators import views as vw
from stationpulse.operators.observations import parse_event_time
from stationpulse.schema import OBSERVATION_FIELDS

UTC = dt.timezone.utc

# Made-up observations: threshold edges, a station never geocoded, a NULL station.
ROWS = [
    ("A", 40.0, 40.0, "2024-07-01T12:00:00Z", None, None),
    ("A", 32.0, 75.0, "2024-07-01T12:00:59Z", 39.0, -84.5),
    ("A", 31.75, 75.25, "2024-07-01T12:01:00Z", 39.25, -84.25),
    ("A", 35.0, 39.75, "2024-07-01T13:30:00Z", 39.0, -84.5),
    ("B", -12.0, 45.0, "2024-07-01T12:00:10Z", 64.75, -147.75),
    ("B", -18.0, 44.75, "2024-07-01T12:00:20Z", 64.75, -147.75),
    ("B", -11.75, 60.0, "2024-07-08T12:00:00Z", 64.75, -147.75),
    ("C", 27.0, 50.0, "2024-07-01T12:00:30Z", None, None),
]


@pytest.fixture(scope="module")
def obs(spark):
    landed = spark.createDataFrame(ROWS, OBSERVATION_FIELDS)
    return parse_event_time(landed)


def _t(s):
    return dt.datetime.fromisoformat(s).astimezone(UTC).replace(tzinfo=None)


def test_parse_instant_edges(spark):
    texts = ["2024-07-01T08:00:00-04:00", "2024-07-01T12:00:00", "2024-07-01T12:00:00.5Z", "2024-02-30T12:00:00Z",
             "2024-07-01T24:00:00Z", "2024/07/01 12:00", "junk", "", None, "2024-07-01", "2024-07-01T12:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant(F.col("t")).alias("ts"))
    got = [r[0] for r in df.collect()]
    assert got[0] == got[1] == dt.datetime(2024, 7, 1, 12, 0)
    assert got[2] == dt.datetime(2024, 7, 1, 12, 0, 0, 500000)
    assert got[3:] == [None] * 8


def test_critical_events_severity_and_heat_index(obs):
    got = {(r["station_id"], r["temperature"]): r for r in al.critical_events(obs).collect()}
    assert set(got) == {("A", 40.0), ("A", 32.0), ("A", 35.0), ("B", -12.0), ("B", -18.0)}
    assert got[("A", 40.0)]["severity"] == "Excessive Heat"
    assert got[("A", 32.0)]["severity"] == "Heat Advisory"
    assert got[("B", -18.0)]["severity"] == "Extreme Cold Warning"
    assert got[("B", -12.0)]["severity"] == "Wind Chill Alert"
    assert got[("B", -12.0)]["alert_reason"] == "Wind chill threshold (≤-12°C)"
    assert round(got[("A", 40.0)]["heat_index_c"], 6) == 48.265042
    assert round(got[("A", 32.0)]["heat_index_c"], 6) == 42.310923
    assert got[("A", 35.0)]["heat_index_c"] is None


def test_minute_averages_and_first_known_position(obs):
    got = {(r["station_id"], r["window_start"]): r for r in agg.window_averages(obs).collect()}
    a = got[("A", _t("2024-07-01T12:00:00+00:00"))]
    assert (a["avg_temperature"], a["avg_humidity"], a["latitude"]) == (36.0, 57.5, 39.0)
    b = got[("B", _t("2024-07-01T12:00:00+00:00"))]
    assert (b["avg_temperature"], b["avg_humidity"]) == (-15.0, 44.875)
    assert got[("C", _t("2024-07-01T12:00:00+00:00"))]["latitude"] is None
    assert len(got) == 6


def test_humidity_attention_band_edges(obs):
    got = {r["station_id"]: (r["critical_readings"], r["latitude"]) for r in agg.humidity_attention(obs).collect()}
    assert got == {"A": (3, 39.25), "B": (1, 64.75)}


def test_sliding_windows_count_and_latest_trailing(obs):
    windows = agg.sliding_baselines(obs)
    counts = {r[0]: r[1] for r in windows.groupBy("station_id").count().collect()}
    assert counts == {"A": 169, "B": 336, "C": 168}
    direct = (obs.groupBy("station_id", F.window("timestamp", "7 days", "1 hour")).agg(F.avg("temperature").alias("t"))
              .select("station_id", F.col("window.start").alias("window_start"), "t"))
    mine = {(r[0], r[1]): r[2] for r in windows.select("station_id", "window_start", "avg_temperature_7d").collect()}
    for r in direct.collect():
        assert math.isclose(mine[(r[0], r[1])], r[2], rel_tol=1e-12)
    latest = {r["station_id"]: r for r in agg.latest_baselines(obs).collect()}
    assert latest["A"]["window_start"] == _t("2024-07-01T13:00:00+00:00")
    assert (latest["A"]["avg_temperature_7d"], latest["A"]["avg_humidity_7d"]) == (35.0, 39.75)
    trailing = {r["station_id"]: r for r in agg.trailing_baselines(obs).collect()}
    assert trailing["A"]["window_start"] == _t("2024-06-24T14:00:00+00:00")
    assert trailing["A"]["avg_temperature_7d"] == 34.6875


def test_views_on_fixture(obs):
    avg = agg.window_averages(obs)
    ext = {r["metric"]: (r["station_id"], r["value"]) for r in vw.station_extremes(avg).collect()}
    assert ext == {"hottest": ("A", 36.0), "coldest": ("B", -15.0), "most_humid": ("A", 75.25)}
    pts = {(r["station_id"], r["window_start"]): r["color_r"] for r in vw.map_points(avg).collect()}
    assert pts[("A", _t("2024-07-01T12:00:00+00:00"))] == 219
    assert pts[("B", _t("2024-07-08T12:00:00+00:00"))] == 32
    center = vw.map_center(vw.map_points(avg)).first()
    assert (round(center["latitude"], 6), round(center["longitude"], 6), center["points"]) == (49.35, -109.75, 5)


def test_alerts_vs_baseline_keeps_null_station_rows(spark, obs):
    extra = spark.createDataFrame([(None, 45.0, 10.0, "2024-07-01T12:00:00Z", None, None)], OBSERVATION_FIELDS)
    both = obs.unionByName(parse_event_time(extra))
    out = agg.latest_baselines(both)
    from stationpulse.operators.baselines import alerts_vs_baseline
    rows = alerts_vs_baseline(al.critical_events(both), out).collect()
    assert len(rows) == 6
    nulls = [r for r in rows if r["station_id"] is None]
    assert len(nulls) == 1 and nulls[0]["avg_temperature_7d"] is None


# Made-up poll bodies, one per validation path.
GOOD = '{"geometry": {"coordinates": [-84.5, 39.0]}, "properties": {"timestamp": "2024-07-01T12:00:00+00:00", "temperature": {"value": 21.5}, "relativeHumidity": {"value": 60}}}'


def _body(**changes):
    import json
    b = json.loads(GOOD)
    for path, v in changes.items():
        node = b
        keys = path.split("__")
        for k in keys[:-1]:
            node = node[k]
        if v == "<drop>":
            node.pop(keys[-1])
        else:
            node[keys[-1]] = v
    return json.dumps(b)


@pytest.mark.parametrize("payload,status,reason,temp,lat", [
    (GOOD, 200, None, 21.5, 39.0),
    (_body(properties__temperature={"value": 0}), 200, None, 0.0, 39.0),
    (_body(properties__temperature={"value": "21.5"}), 200, None, 21.5, 39.0),
    (_body(properties__temperature={"value": " 21.5 "}), 200, None, 21.5, 39.0),
    (_body(properties__temperature={"value": "warm"}), 200, "bad_value", None, 39.0),
    (_body(properties__temperature={"value": "NaN"}), 200, "bad_value", None, 39.0),
    (_body(properties__temperature={"value": True}), 200, "bad_value", None, 39.0),
    (_body(properties__temperature={"value": None}), 200, "missing_field", None, 39.0),
    (_body(properties__temperature=None), 200, "missing_field", None, 39.0),
    (_body(properties__timestamp="<drop>"), 200, "missing_field", 21.5, 39.0),
    (_body(geometry=None), 200, None, 21.5, None),
    (_body(geometry={"coordinates": []}), 200, None, 21.5, None),
    (_body(geometry={"coordinates": None}), 200, "bad_value", 21.5, None),
    (_body(geometry={"coordinates": [-84.5]}), 200, None, 21.5, None),
    (_body(geometry={"coordinates": [None, 39.0]}), 200, None, 21.5, 39.0),
    (_body(geometry={"coordinates": [-84.5, 39.0, 100.0]}), 200, None, 21.5, 39.0),
    (_body(geometry={"coordinates": [-84.5, "x"]}), 200, "bad_value", 21.5, None),
    (_body(geometry={"coordinates": [[-84.5], 39.0]}), 200, "bad_value", 21.5, 39.0),
    ("{}", 200, "missing_field", None, None),
    ("<html>Service Unavailable</html>", 503, "fetch_failed", None, None),
    ("<html>oops</html>", 200, "bad_body", None, None),
    ('{"properties": {"temperature": {"value": 1', 200, "bad_body", None, None),
    (None, 200, "bad_body", None, None),
    (GOOD, None, "fetch_failed", 21.5, 39.0),
])
def test_poll_validation_paths(spark, payload, status, reason, temp, lat):
    polls = spark.createDataFrame([(1, "KXYZ", dt.datetime(2024, 7, 1), status, payload)],
                                  "poll_id long, station_id string, polled_at timestamp, http_status int, payload string")
    r = ing.classify_polls(polls).first()
    assert r["reason"] == reason
    if reason is None:
        assert (r["temperature"], r["latitude"]) == (temp, lat)


def test_flatten_gives_nan_for_nan_text(spark):
    polls = spark.createDataFrame([(1, "K", dt.datetime(2024, 7, 1), 200, _body(properties__temperature={"value": "NaN", "unitCode": "wmoUnit:degC"}))],
                                  "poll_id long, station_id string, polled_at timestamp, http_status int, payload string")
    r = ing.flatten_payloads(polls).first()
    assert math.isnan(r["temperature"]) and r["temperature_unit"] == "wmoUnit:degC"


def test_configured_stations_cleanup(spark):
    lists = spark.createDataFrame([("default", " A1,B2, \tA1,, b2 ,C3\t"), ("blank", " , ,,"), ("empty", ""), ("unset", None)],
                                  "list_name string, stations string")
    got = sorted((r[0], r[1], r[2]) for r in ing.configured_stations(lists).collect())
    assert got == [("default", "A1", 1), ("default", "B2", 2), ("default", "C3", 5), ("default", "b2", 4)]


# Made-up landed lines: blank, malformed, truncated, wrong kinds, NaN token, escapes.
LINES = [
    ('{"station_id": "A", "temperature": 1.5, "humidity": 50, "timestamp": "2024-07-01T12:00:00Z", "latitude": 1, "longitude": 2}', "kept"),
    ("   ", "blank"),
    ("", "blank"),
    ("<html>", "malformed"),
    ("}", "malformed"),
    ("null", "malformed"),
    ('[{"station_id": "A"}]', "malformed"),
    ('{"station_id": "A", "temperature": 1.5', "malformed"),
    ('{"station_id": 12, "temperature": "21.5", "humidity": NaN, "timestamp": "2024-07-01T12:00:00Z"}', "kept"),
    ('  {"timestamp": "2024-07-01T12:00:00+02:00", "station_id": "\\u00e9X"}  ', "kept"),
    ('{"station_id": "A", "timestamp": "junk"}', "bad_time"),
    ('{"station_id": "A"}', "bad_time"),
]


def test_landed_line_classification(spark):
    lines = spark.createDataFrame([("f.json", i + 1, l) for i, (l, _) in enumerate(LINES)],
                                  "batch_file string, line_no int, line string")
    got = {r["line_no"]: r for r in ing.classify_lines(lines).collect()}
    assert [got[i + 1]["status"] for i in range(len(LINES))] == [s for _, s in LINES]
    odd = got[9]
    assert odd["station_id"] is None and odd["temperature"] is None and math.isnan(odd["humidity"])
    assert got[10]["station_id"] == "éX" and got[10]["timestamp"] == dt.datetime(2024, 7, 1, 10, 0)


def test_ndjson_round_trip_keeps_nulls_and_text(spark, tmp_path):
    from stationpulse.sources.ndjson import write_observations
    rows = [("é🙂", None, 50.0, "", None, -0.0), (None, 21.666666666666668, None, "2024-07-01T12:00:00Z", 1.5, None),
            ("é🙂", None, 50.0, "", None, -0.0)]
    df = spark.createDataFrame(rows, OBSERVATION_FIELDS)
    write_observations(df, str(tmp_path / "land"))
    back = spark.read.schema(OBSERVATION_FIELDS).json(str(tmp_path / "land"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_retried_batch_counts_once_and_partial_attempts_are_ignored(spark, tmp_path):
    from stationpulse.sources.results import append_batch, publish_snapshot, read_appended, read_snapshot
    df = spark.createDataFrame([(1,)], "x int")
    table = str(tmp_path / "t")
    append_batch(df, table, 0)
    append_batch(df, table, 0)
    append_batch(df, table, 1)
    assert read_appended(spark, table, df.schema).count() == 2
    snap = str(tmp_path / "s")
    publish_snapshot(df, snap, 3)
    (tmp_path / "s" / "version=4" / "attempt=unfinished").mkdir(parents=True)
    assert read_snapshot(spark, snap, df.schema).count() == 1


def test_feed_limit_is_a_prefix_of_the_full_order(obs):
    avg = agg.window_averages(obs)
    full = [tuple(r) for r in vw.averages_feed(avg).collect()]
    assert [tuple(r) for r in vw.averages_feed(avg, limit=3).collect()] == full[:3]


def test_with_local_time_skips_absent_columns(obs):
    out = vw.with_local_time(agg.window_averages(obs), ["window_start", "no_such_column"], "America/Chicago")
    assert "window_start_local" in out.columns and "no_such_column_local" not in out.columns
    r = out.where(F.col("station_id") == "A").orderBy("window_start").first()
    assert r["window_start_local"] == dt.datetime(2024, 7, 1, 7, 0)


def test_replayed_ingest_batch_lands_once(spark, tmp_path):
    from stationpulse.sources.results import complete_parts
    from stationpulse.streaming import jobs
    polls = spark.createDataFrame(
        [(1, "KXYZ", dt.datetime(2024, 7, 1), 200, GOOD)],
        "poll_id long, station_id string, polled_at timestamp, http_status int, payload string")
    ids = spark.createDataFrame([("KXYZ",)], "station_id string")
    src = tmp_path / "polls"
    polls.write.parquet(str(src))
    landing, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    stream = spark.readStream.schema(polls.schema).parquet(str(src))
    jobs.ingest_polls(stream, ids, landing, str(tmp_path / "rejects"), ck, {"availableNow": True}).awaitTermination()
    # Replay batch 0 as a restarted job would after losing its commit.
    import shutil
    shutil.rmtree(os.path.join(ck, "commits"))
    stream = spark.readStream.schema(polls.schema).parquet(str(src))
    jobs.ingest_polls(stream, ids, landing, str(tmp_path / "rejects"), ck, {"availableNow": True}).awaitTermination()
    assert len(complete_parts(spark, landing)) == 1
    assert spark.read.schema(OBSERVATION_FIELDS).option("recursiveFileLookup", "true").json(landing).count() == 1
