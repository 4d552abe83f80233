"""Stations beside their surroundings, on small rows made up for the tests."""

import datetime as dt

import pytest

from stationpulse.operators.stations import neighbour_temperatures

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_neighbours_are_averaged_where_their_hour_is(spark):
    """Stations lie one degree apart on the equator, so those at most two steps away are neighbours."""
    at = {"A": 0.0, "B": 1.0, "C": 3.0, "D": 9.0, "a": 1.0}
    means = {(s, h): 10.0 * i + h for i, s in enumerate(at) for h in range(3) if (s, h) != ("B", 1)}
    want = {}
    for (s, h), own in means.items():
        near = [v for (o, g), v in means.items() if g == h and o != s and abs(at[o] - at[s]) <= 2]
        if near:
            want[s, h] = (own, len(near), sum(near) / len(near), own - sum(near) / len(near))
    hourly = spark.createDataFrame(
        [(s, START + dt.timedelta(hours=h), v) for (s, h), v in means.items()] + [("A", START + dt.timedelta(hours=7), None), (None, START, 5.0)],
        "station_id string, window_start timestamp, avg_temperature double")
    positions = spark.createDataFrame([(s, 0.0, x) for s, x in at.items()] + [(None, 0.0, 0.0)], "station_id string, latitude double, longitude double")
    found = neighbour_temperatures(hourly, positions)
    got = {(r[0], (r[1].astimezone(dt.timezone.utc) - START).seconds // 3600): tuple(r[2:]) for r in found.collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    # Means are dealt out once, by hour, and not again for each neighbour.
    plan = neighbour_temperatures(hourly, positions)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "hour_start" in line]
    assert len(dealt) == 1
