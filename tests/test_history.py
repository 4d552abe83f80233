"""Rebuilding the published results from landed lines."""

import json
import os
import random
import tempfile

import pytest

from stationpulse.operators import aggregates as agg
from stationpulse.operators import alerts as al
from stationpulse.operators.ingest import read_landed_observations
from stationpulse.plans import history
from stationpulse.schema import LANDED_LINES
from stationpulse.sources import tables
from stationpulse.streaming import recovery, serving
from tests.compare import assert_same_rows, spark_rows


def files_under(path):
    return sorted(os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names)


def published(spark, output):
    return {name: spark_rows(df) for name, df in serving.published_results(spark, output).items()}


@pytest.fixture(scope="module")
def lines():
    """Made-up landed lines with repeated, malformed and incomplete ones."""
    draw = random.Random(2)
    rows = []
    for i in range(300):
        one = {"station_id": draw.choice(["A", "a", "B", None]), "temperature": draw.choice([33.5, -15.0, 20.0, None]),
               "humidity": draw.choice([40.0, 50.0, 80.0, None]), "timestamp": f"2026-03-{1 + i % 9:02d}T{i % 24:02d}:00:10Z",
               "latitude": 1.5, "longitude": None}
        text = draw.choice([json.dumps(one)] * 8 + [json.dumps(one)[:-3], "null", json.dumps(one).replace("33.5", "NaN")])
        rows.append((f"f{i % 7}", i, text))
    return rows + rows[:20]


def test_a_second_run_adds_nothing_and_order_does_not_matter(spark, lines):
    output, other = (os.path.join(tempfile.mkdtemp(prefix="history-"), "out") for _ in range(2))
    recovery.rebuild_results(spark.createDataFrame(lines, LANDED_LINES), output)
    first, stored = published(spark, output), files_under(output)
    backwards = spark.createDataFrame(lines[::-1], LANDED_LINES).repartition(5)
    recovery.rebuild_results(backwards, output)
    assert files_under(output) == stored
    recovery.rebuild_results(backwards, other)
    for name, rows in published(spark, other).items():
        assert_same_rows(rows, first[name])
    assert all(rows for _, rows in first.values())


def test_more_history_or_a_run_cut_short_is_rebuilt_whole(spark, lines):
    output = os.path.join(tempfile.mkdtemp(prefix="history-"), "out")
    recovery.rebuild_results(spark.createDataFrame(lines[:100], LANDED_LINES), output)
    whole = spark.createDataFrame(lines, LANDED_LINES)
    recovery.rebuild_results(whole, output)
    obs = recovery.parsed_history(whole)
    got = published(spark, output)
    assert_same_rows(got["critical"], spark_rows(al.critical_events(obs)))
    assert_same_rows(got["humidity"], spark_rows(agg.humidity_attention(obs)))


def test_no_lines_give_empty_results(spark):
    output = os.path.join(tempfile.mkdtemp(prefix="history-"), "out")
    recovery.rebuild_results(spark.createDataFrame([], LANDED_LINES), output)
    assert recovery.station_totals(spark, output).collect() == []


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_totals_equal_a_count_over_the_parsed_lines(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    obs = [r.asDict() for r in read_landed_observations(tables.landed_lines(spark, folder)).collect()]
    want = {}
    for r in obs:
        t, h = (None if r[c] is None or r[c] != r[c] else r[c] for c in ("temperature", "humidity"))
        seconds = int(r["timestamp"].timestamp())
        one = want.setdefault(r["station_id"], {"alerts": 0, "minutes": set(), "critical": 0, "starts": set(), "hours": {}})
        one["alerts"] += t is not None and (t >= 32 or t <= -12)
        one["critical"] += h is not None and (h < 45 or h > 75)
        one["minutes"].add(seconds // 60)
        one["starts"].update(range(seconds // 3600 - 167, seconds // 3600 + 1))
        one["hours"].setdefault(seconds // 3600, []).append((t, h))
    rows = []
    for station, one in want.items():
        last = one["hours"][max(one["hours"])]
        means = [[v[i] for v in last if v[i] is not None] for i in (0, 1)]
        rows.append((station, one["alerts"], len(one["minutes"]), one["critical"], len(one["starts"]),
                     *(sum(m) / len(m) if m else None for m in means)))
    columns = ["station_id", "alerts", "minutes", "critical_readings", "baseline_windows", "avg_temperature_7d", "avg_humidity_7d"]
    assert_same_rows(spark_rows(history.replay_landed_history(spark, folder)), (columns, rows))
