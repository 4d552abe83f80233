"""Comparing a Spark result with a DuckDB result as multisets of rows.

Rows are compared as Python values, so NULL and NaN stay distinct; instants
are compared in UTC and doubles with a small relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("readings", "landed_lines", "raw_polls", "station_lists")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "is_finite"):  # Decimal
        return float(v)
    return v


def _key(row):
    """Sort on exact (non-float) values first; doubles only break remaining ties."""
    exact, approx = [], []
    for x in row:
        if x is None:
            exact.append((0, ""))
        elif isinstance(x, float):
            exact.append((1, ""))
            approx.append(float("inf") if math.isnan(x) else round(x, 3))
        else:
            exact.append((2, repr(x)))
    return tuple(exact), tuple(approx)


def _same(x, y, rel):
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        y = float(y)
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return _same(float(x), y, rel)
    return x == y


def assert_same_rows(got, want, rel: float = 1e-9, ordered: bool = False):
    (gc, gr), (wc, wr) = got, want
    assert gc == wc, (gc, wc)
    a = [tuple(_norm(v) for v in r) for r in gr]
    b = [tuple(_norm(v) for v in r) for r in wr]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    bad = [(i, x, y) for i, (x, y) in enumerate(zip(a, b))
           if not all(_same(p, q, rel) for p, q in zip(x, y))][:5]
    assert not bad, "mismatched rows:\n" + "\n".join(f"{i}: {x}\n   {y}" for i, x, y in bad)
