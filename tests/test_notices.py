"""Alert notices equal a file-by-file replay, however files are grouped into steps."""

import os
import random
import tempfile

import pytest

from stationpulse.schema import READINGS
from stationpulse.sources.results import read_appended
from stationpulse.streaming import notices

LEVELS = ((40.0, "Excessive Heat"), (32.0, "Heat Advisory"))


def level(t):
    for limit, name in LEVELS:
        if t >= limit:
            return name
    return "Extreme Cold Warning" if t <= -18 else "Wind Chill Alert" if t <= -12 else "Normal"


def replay(rows):
    """Notices of ``(file, station, temperature, time text)`` rows, one file after another."""
    current, found = {}, set()
    for file in sorted({r[0] for r in rows}):
        before = {s: level(c[2]) for s, c in current.items()}
        for f, station, temperature, text in rows:
            if f != file or station is None or temperature is None or not text[:1].isdigit():
                continue
            old = current.get(station)
            if old is None or text > old[0] or (text == old[0] and f == old[1] and temperature < old[2]):
                current[station] = (text, f, temperature)
        for station, (text, _, temperature) in current.items():
            if level(temperature) != before.get(station, "Normal"):
                found.add((file, station, text, temperature, before.get(station, "Normal"), level(temperature)))
    return found


def readings():
    """Made-up readings with late, repeated, unusable and equally timed rows."""
    draw = random.Random(4)
    rows = []
    for i in range(40):
        for _ in range(draw.randrange(1, 6)):
            hour = max(0, min(23, i // 2 + draw.randrange(-3, 2)))
            time = draw.choice([f"2026-03-01T{hour:02d}:{draw.choice(['00', '30'])}:00Z"] * 9 + ["junk"])
            rows.append((f"batch_{i:03d}.json", draw.choice(["A", "A", "B", "b", None]),
                         draw.choice([None, -20.0, -18.0, -12.0, 0.0, 31.9, 32.0, 40.0, 45.0]), time))
    return rows + rows[10:20]


@pytest.mark.parametrize("steps", [[40], [1] * 40, [7, 1, 19, 13]])
def test_equals_replay_for_any_grouping_and_restart(spark, steps):
    """Every group of files is landed as one file and read by a newly started query."""
    rows, work = readings(), tempfile.mkdtemp(prefix="notices-")
    files = sorted({r[0] for r in rows})
    if len(steps) > 10:  # one file per step: the first ones are enough
        files, steps = files[:12], steps[:12]
        rows = [r for r in rows if r[0] in files]
    landing, out, checkpoint = (os.path.join(work, name) for name in ("landing", "out", "checkpoint"))
    for step in steps:
        own, files = files[:step], files[step:]
        data = [(f, None, s, t, None, text, None, None) for f, s, t, text in rows if f in own]
        spark.createDataFrame(data, READINGS).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(READINGS).parquet(landing)
        notices.alert_notices(stream, out, checkpoint, {"availableNow": True}).awaitTermination()
    got = [(r[0], r[1], r[2].strftime("%Y-%m-%dT%H:%M:%SZ"), *r[3:]) for r in read_appended(spark, out, notices.NOTICE_SCHEMA).collect()]
    assert len(got) == len(set(got))
    assert set(got) == replay(rows)


def test_a_retried_step_sends_its_notices_once(spark):
    """A step whose notices were written, but not its state, starts again from the state before."""
    from stationpulse.operators.observations import parse_event_time
    from stationpulse.streaming.state import StateTable

    work = tempfile.mkdtemp(prefix="notices-")
    state = StateTable(work, "current_readings", notices.CURRENT_READING)
    rows = [("f1", None, "A", t, None, f"2026-03-01T0{i}:00:00Z", None, None) for i, t in enumerate([35.0, 20.0, 41.0])]
    for attempt in range(2):
        batch = parse_event_time(spark.createDataFrame(rows, READINGS))
        current = notices.current_readings(batch, state.read(spark, 3))
        found = [tuple(r)[3:] for r in notices.level_changes(current).collect()]
        assert found == [(41.0, "Normal", "Excessive Heat")], attempt
        state.write(current.select(*[f.name for f in notices.CURRENT_READING.fields]), 3)
    assert state.read(spark, 4).count() == 1


def test_old_state_is_found_after_a_gap_and_replaced_versions_go(spark):
    from stationpulse.streaming.state import StateTable

    work = tempfile.mkdtemp(prefix="state-")
    state = StateTable(work, "s", notices.CURRENT_READING)
    row = ("A", None, "f", 1.0)
    for version in range(6):
        state.write(spark.createDataFrame([row] * version, notices.CURRENT_READING), version)
    assert sorted(os.listdir(state.path)) == ["version=3", "version=4", "version=5"]
    assert state.read(spark, 5).count() == 4
    assert state.read(spark, 9).count() == 5
    assert state.read(spark, 0).count() == 0
    again = StateTable(work, "s", notices.CURRENT_READING)  # a new run removes nothing of an earlier one
    for version in range(6, 10):
        again.write(spark.createDataFrame([], notices.CURRENT_READING), version)
    assert len(os.listdir(state.path)) == 6
