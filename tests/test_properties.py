"""Property tests on generated rows."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationpulse.operators import aggregates as agg
from stationpulse.operators import ingest as ing
from stationpulse.operators.observations import parse_event_time
from stationpulse.schema import OBSERVATION_FIELDS

BASE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

readings = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", None]),
        st.one_of(st.none(), st.floats(-30, 45, allow_nan=False).map(lambda x: round(x, 2))),
        st.one_of(st.none(), st.floats(0, 100, allow_nan=False).map(lambda x: round(x, 2))),
        st.integers(0, 20 * 24 * 3600),
    ),
    min_size=1, max_size=40,
)


def _frame(spark, rows):
    data = [(s, t, h, (BASE + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%SZ"), None, None)
            for s, t, h, sec in rows]
    return parse_event_time(spark.createDataFrame(data, OBSERVATION_FIELDS))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings, parts=st.integers(1, 4))
def test_pane_windows_equal_direct_sliding_windows(spark, rows, parts):
    obs = _frame(spark, rows).repartition(parts)
    direct = (
        obs.groupBy("station_id", F.window("timestamp", "7 days", "1 hour"))
        .agg(F.avg("temperature").alias("t"), F.avg("humidity").alias("h"))
        .select("station_id", F.col("window.start").alias("s"), "t", "h")
    )
    want = {(r["station_id"], r["s"]): (r["t"], r["h"]) for r in direct.collect()}
    got = {(r["station_id"], r["window_start"]): (r["avg_temperature_7d"], r["avg_humidity_7d"])
           for r in agg.sliding_baselines(obs).collect()}
    assert set(got) == set(want)
    for k, (t, h) in want.items():
        assert _close(got[k][0], t) and _close(got[k][1], h)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings, parts=st.integers(1, 5))
def test_minute_averages_ignore_partitioning(spark, rows, parts):
    one = sorted(map(tuple, agg.window_averages(_frame(spark, rows).coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, agg.window_averages(_frame(spark, rows).repartition(parts)).collect()), key=repr)
    assert one == many


values = st.one_of(st.none(), st.integers(-50, 50), st.floats(allow_nan=True, allow_infinity=True),
                   st.sampled_from(["21.5", " 3 ", "warm", "", "NaN", "1e3"]), st.booleans())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(st.tuples(values, values, st.sampled_from([200, 200, 500, None])), min_size=1, max_size=12))
def test_accepted_plus_rejected_is_every_poll_once(spark, bodies):
    import json
    rows = []
    for i, (t, h, status) in enumerate(bodies):
        body = {"properties": {"timestamp": "2024-07-01T00:00:00Z", "temperature": {"value": t},
                               "relativeHumidity": {"value": h}}}
        rows.append((i, "S", dt.datetime(2024, 7, 1), status, json.dumps(body)))
    polls = spark.createDataFrame(rows, "poll_id long, station_id string, polled_at timestamp, http_status int, payload string")
    classified = ing.classify_polls(polls)
    accepted = {r[0] for r in ing.accepted_observations(classified).select("poll_id").collect()}
    rejected = [r[0] for r in ing.payload_rejects(classified).select("poll_id").collect()]
    assert len(rejected) == len(set(rejected))
    assert accepted.isdisjoint(rejected) and accepted | set(rejected) == set(range(len(rows)))
    for r in ing.accepted_observations(classified).collect():
        assert math.isfinite(r["temperature"]) and math.isfinite(r["humidity"])
