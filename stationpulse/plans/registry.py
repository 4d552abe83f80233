"""Every query by name, for tools and tests that run them all."""

from __future__ import annotations

from stationpulse.plans import core, history, ingest, models, quality, stations

_MODULES = (core, history, ingest, quality, stations, models)
_HELPERS = {"observations", "run_ingest", "run_quality_screen"}

QUERIES = {
    name: getattr(m, name)
    for m in _MODULES
    for name in dir(m)
    if not name.startswith("_") and name not in _HELPERS and callable(getattr(m, name))
    and getattr(getattr(m, name), "__module__", None) == m.__name__
}
