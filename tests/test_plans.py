"""Physical-plan properties of the queries."""

import pytest

from stationpulse.plans import core, registry

PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
MODEL_QUERIES = {"next_hour_temperature_forecast", "station_climate_clusters", "humidity_gap_fill"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in registry.QUERIES if n not in MODEL_QUERIES))
def test_no_python_in_the_plan(spark, sf0001, name):
    plan = _plan(registry.QUERIES[name](spark, sf0001))
    assert not any(node in plan for node in PY_NODES)


def test_sliding_windows_do_not_copy_rows_per_window(spark, sf0001):
    plan = _plan(core.sliding_baselines(spark, sf0001))
    assert "Expand" not in plan


def test_baseline_join_becomes_a_broadcast_join(spark, sf0001):
    df = core.alerts_vs_baseline(spark, sf0001)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final


def test_alert_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(core.critical_events(spark, sf0001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "temperature" in scan and "DataFilters: [((temperature" in scan
    assert "batch_file" not in scan and "landed_at" not in scan
