"""Weather events and temperature maps equal a plain search over all pairs, on small rows made up for the tests."""

import datetime as dt
import math
import random

import pytest
from stationpulse.operators.series import hourly_temperature_map

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def distance_km(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_map_matches_a_search_over_the_whole_grid(spark):
    places = {"on": (10.0, 20.0), "near": (10.4, 21.3), "line": (-30.2, 179.9), "pole": (88.9, 12.0), "south": (-90.0, 0.0), "high": (64.8, -147.6)}
    values = {(k, h): 3.0 * i - h for i, k in enumerate(places) for h in (0, 1) if (k, h) != ("on", 1)}
    want = {}
    for hour in (0, 1):
        for latitude in range(-90, 91):
            for longitude in range(-180, 180):
                near = [(distance_km(places[k], (latitude, longitude)), v) for (k, h), v in values.items() if h == hour]
                near = [x for x in near if x[0] <= 300]
                if near:
                    here = [v for km, v in near if km < 1e-6]
                    weights = [1 / km**2 for km, _ in near] if not here else []
                    mean = sum(here) / len(here) if here else sum(w * v for w, (_, v) in zip(weights, near, strict=True)) / sum(weights)
                    want[hour, latitude, longitude] = (mean, len(near), min(near)[0])
    series = spark.createDataFrame(
        [(k, START + dt.timedelta(hours=h), v, "measured") for (k, h), v in values.items()] + [("on", START + dt.timedelta(hours=1), 99.0, "interpolated")],
        "station_id string, hour_start timestamp, temperature double, source string")
    positions = spark.createDataFrame([(k, *v) for k, v in places.items()] + [("lost", None, None)], "station_id string, latitude double, longitude double")
    got = {((r[0].astimezone(dt.timezone.utc) - START).seconds // 3600, r[1], r[2]): tuple(r[3:]) for r in hourly_temperature_map(series, positions).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)
