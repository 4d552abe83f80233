"""The next-day alert forecast beats the station's own record and only sees earlier days."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stationpulse.operators import risk
from stationpulse.operators.observations import parse_event_time
from stationpulse.plans import models
from stationpulse.sources import tables

OBS = "station_id string, temperature double, timestamp timestamp"


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_beats_each_stations_share_of_alert_days(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    days = defaultdict(list)
    obs = parse_event_time(tables.readings(spark, folder)).where("station_id is not null and temperature is not null")
    for r in obs.select("station_id", "temperature", F.unix_micros("timestamp").alias("us")).collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r["us"] // 86_400_000_000)
        days[r["station_id"], day].append(r["temperature"])
    alert = {key: any(t >= 32 or t <= -12 for t in temps) for key, temps in days.items()}
    last = sorted({day for _, day in days})[-14:]
    training = defaultdict(list)
    for (station, day), value in alert.items():
        if day < last[0]:
            training[station].append(value)
            training[None].append(value)
    got = models.next_day_alert_risk(spark, folder).collect()
    assert {(r["station_id"], r["day"]): r["in_alert"] for r in got} == {k: v for k, v in alert.items() if k[1] >= last[0]}
    assert len(got) == len({(r["station_id"], r["day"]) for r in got})
    assert all(0 <= r["alert_probability"] <= 1 for r in got)
    plain = {s: sum(v) / len(v) for s, v in training.items()}
    error = sum((r["alert_probability"] - r["in_alert"]) ** 2 for r in got)
    assert error < 0.95 * sum((plain.get(r["station_id"], plain[None]) - r["in_alert"]) ** 2 for r in got)


def weather(changed=None):
    """Made-up noon readings of four stations over 40 days; ``changed`` is a day with other readings."""
    rows = []
    for day in range(40):
        for i, station in enumerate("ABCD"):
            t = 22 + 6 * i + 5 * ((day * (3 + i)) % 7) / 3 - (30 if day == changed else 0)
            rows += [(station, t + k, dt.datetime(2026, 3, 1, 12, k, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)) for k in range(3)]
    return rows


def test_a_changed_day_leaves_its_own_and_earlier_forecasts(spark):
    def forecasts(changed):
        found = risk.alert_risk(spark.createDataFrame(weather(changed), OBS)).collect()
        return {(r["station_id"], r["day"]): r["alert_probability"] for r in found}

    before, after = forecasts(None), forecasts(33)
    day = dt.date(2026, 3, 1) + dt.timedelta(days=33)
    assert len(before) == len(after) == 4 * 14
    moved = {key for key, p in before.items() if abs(p - after[key]) > 1e-9}
    assert moved and min(d for _, d in moved) == day + dt.timedelta(days=1)


def test_without_earlier_days_or_without_alerts(spark):
    few = spark.createDataFrame([r for r in weather() if r[2].day <= 3 and r[2].month == 3], OBS)
    assert {r["alert_probability"] for r in risk.alert_risk(few).collect()} == {0.5}
    mild = [("A", 10.0, ts) for _, _, ts in weather()] + [("B", 40.0, weather()[-1][2]), (None, 50.0, weather()[0][2])]
    found = {(r["alert_probability"], r["in_alert"]) for r in risk.alert_risk(spark.createDataFrame(mild, OBS)).collect()}
    assert found == {(1 / 28, False), (1 / 28, True)}
    assert risk.alert_risk(spark.createDataFrame([], OBS)).collect() == []
