"""Reference SQL of queries whose result DuckDB can state exactly.

Each ``sql/<query>.sql`` file is a standalone DuckDB statement over the input
tables registered as views under their names (``readings``, ``landed_lines``,
``raw_polls``, ``station_lists``).  Tests run both engines and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
