"""Landed-line reading checked line by line against Python's JSON parser."""

import datetime as dt
import json
import math
import os
import re
from collections import Counter

import duckdb
import pytest

from stationpulse.plans import ingest

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?")


def _instant(text):
    if not isinstance(text, str) or not ISO.fullmatch(text):
        return None
    body = text if text.endswith("Z") or text[-6] in "+-" else text + "Z"
    body = body.replace("Z", "+00:00")
    main, _, rest = body.partition(".")
    if rest:
        digits = re.match(r"\d+", rest).group(0)
        body = main + "." + (digits + "000000")[:6] + rest[len(digits):]
    try:
        return dt.datetime.fromisoformat(body).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _classify(line):
    if not line.strip():
        return "blank", None
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    ts = _instant(obj.get("timestamp"))
    if ts is None:
        return "bad_time", None
    sid = obj.get("station_id")
    return "kept", (sid if isinstance(sid, str) else None, _number(obj.get("temperature")), _number(obj.get("humidity")),
                    ts, _number(obj.get("latitude")), _number(obj.get("longitude")))


def _key(row):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in row)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_lines_match_python_json(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    lines = duckdb.connect().execute(
        f"SELECT batch_file, line_no, line FROM read_parquet('{folder}/landed_lines.parquet')").fetchall()
    want_rows, want_audit = Counter(), {}
    for batch_file, line_no, line in lines:
        status, fields = _classify(line)
        audit = want_audit.setdefault(batch_file, Counter())
        audit["lines"] += 1
        audit[status] += 1
        if fields:
            want_rows[_key((batch_file, line_no) + fields)] += 1
    got_rows = Counter(_key(tuple(r)) for r in ingest.read_landed_observations(spark, folder).collect())
    assert got_rows == want_rows
    for r in ingest.landing_file_audit(spark, folder).collect():
        w = want_audit[r["batch_file"]]
        assert (r["lines"], r["blank_lines"], r["malformed_lines"], r["bad_time_lines"], r["kept_rows"]) == (
            w["lines"], w["blank"], w["malformed"], w["bad_time"], w["kept"]), r["batch_file"]
