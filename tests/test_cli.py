"""The command-line entry points, run in-process on the test session."""

import os

from stationpulse.cli import run
from stationpulse.sources.ndjson import write_observations
from stationpulse.sources import tables
from stationpulse.plans import core


def test_query_command_writes_the_result(spark, sf0001, tmp_path):
    target = run(["query", "critical_events", "--tables", sf0001, "--out", str(tmp_path)], spark)
    assert spark.read.parquet(target).count() == core.critical_events(spark, sf0001).count()


def test_ingest_stream_and_views_commands(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    run(["ingest", "--polls", os.path.join(sf0001, "raw_polls.parquet"),
         "--lists", os.path.join(sf0001, "station_lists.parquet"),
         "--landing", landing, "--rejects", str(tmp_path / "rejects")], spark)
    readings = tables.readings(spark, sf0001).drop("batch_file", "landed_at")
    write_observations(readings, landing)
    out = run(["stream", "--landing", landing, "--output", str(tmp_path / "out"),
               "--checkpoint", str(tmp_path / "ck"), "--once"], spark)
    views = run(["views", "--output", out, "--out", str(tmp_path / "views")], spark)
    cards = spark.read.parquet(os.path.join(views, "metric_cards")).first()
    assert cards["active_alerts"] > 0
    assert sorted(os.listdir(views)) == sorted([
        "alert_feed", "alert_timeline", "averages_feed", "baseline_feed", "humidity_ranking", "map_center",
        "map_points", "metric_cards", "station_extremes", "station_humidity_series", "station_temperature_series"])
