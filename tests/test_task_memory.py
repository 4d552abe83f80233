"""Readings are dealt out before tasks sort or aggregate them, so that no task holds a whole input file."""

import pytest

from stationpulse.operators.aggregates import humidity_attention, sliding_baselines, window_averages
from stationpulse.operators.quality import stuck_sensor_runs
from stationpulse.streaming.jobs import first_landings, summed_windows

READING = "batch_file string, station_id string, timestamp timestamp, temperature double, humidity double, latitude double, longitude double"
PLACE = "struct<o: timestamp, v: double>"
SUMS = f"station_id string, window_start timestamp, t_sum double, t_n long, h_sum double, h_n long, lat {PLACE}, lon {PLACE}"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    window_averages, first_landings,
    lambda r: summed_windows(r.sparkSession.createDataFrame([], SUMS), r.selectExpr("*", "timestamp as window_start")),
], ids=["window_averages", "first_landings", "summed_windows"])
def test_nothing_is_sorted_before_the_shuffle(spark, query):
    shuffles = plan(query(spark.createDataFrame([], READING))).split("Exchange ")
    assert len(shuffles) == 2
    assert "Sort" not in shuffles[1]


def test_partitions_of_runs_are_not_merged(spark):
    shuffles = [line for line in plan(stuck_sensor_runs(spark.createDataFrame([], READING))).splitlines() if "Exchange " in line]
    assert shuffles and all("REPARTITION_BY_NUM" in line for line in shuffles)


def test_windows_are_added_up_after_the_shuffle_only(spark):
    """Adding up a window's parts where they are made would hold all windows of a task in memory."""
    made = plan(sliding_baselines(spark.createDataFrame([], READING))).split("Generate explode(")[0]
    assert made.count("Exchange ") == 1 and "Aggregate" not in made.split("Exchange ")[1]


def test_attention_counts_readings_without_sorting_them(spark):
    readings = plan(humidity_attention(spark.createDataFrame([], READING))).split("Exchange ")[-1]
    assert "HashAggregate" in readings and "Sort" not in readings
