"""Queries without exact SQL, checked against brute-force Python at sf0.01."""

import math
from collections import defaultdict

import numpy as np
import pytest

from stationpulse.plans import core


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1] - a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_approx_alert_station_counts_within_tolerance(spark, sf001):
    exact = {r["hour_start"]: r for r in core.hourly_alert_station_counts(spark, sf001).collect()}
    approx = core.approx_alert_station_counts(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r["hour_start"]]
        assert r["alerts"] == e["alerts"]
        n = e["alerting_stations"]
        tol = 1 if n < 20 else 0.05 * n
        assert abs(r["approx_alerting_stations"] - n) <= tol


def test_heavy_alert_stations_laws(spark, sf001):
    counts = defaultdict(int)
    for r in core.critical_events(spark, sf001).where("station_id is not null").select("station_id").collect():
        counts[r[0]] += 1
    total = sum(counts.values())
    got = {r["station_id"]: r["estimated_alerts"] for r in core.heavy_alert_stations(spark, sf001).collect()}
    for sid, c in counts.items():
        if c > 0.01 * total:
            assert sid in got
        if c < 0.009 * total:
            assert sid not in got
    for sid, est in got.items():
        assert abs(est - counts[sid]) <= 0.001 * total
