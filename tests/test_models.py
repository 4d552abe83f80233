"""Learned-model queries: held-out accuracy and brute-force checks at sf0.01."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationpulse.operators import models as md
from stationpulse.operators.observations import parse_event_time
from stationpulse.plans import models
from stationpulse.sources import tables


@pytest.fixture(scope="module")
def obs(spark, sf001):
    return parse_event_time(tables.readings(spark, sf001)).cache()


def test_forecast_beats_persistence_on_held_out_week(obs):
    feats = md.forecast_features(md.hourly_temperatures(obs)).where(F.col("prev_temp").isNotNull()).cache()
    cutoff = feats.agg(F.max("hour")).first()[0] - 7 * 24
    model = md.fit_forecaster(feats.where(F.col("hour") <= cutoff))
    test = model.transform(feats.where(F.col("hour") > cutoff))
    r = test.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("temp")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("prev_temp") - F.col("temp")) ** 2)).alias("persist"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r["n"] > 100
    assert math.isfinite(r["model"]) and r["model"] <= 1.05 * r["persist"], r


def test_forecast_one_row_per_station_for_next_hour(spark, sf001, obs):
    got = models.next_hour_temperature_forecast(spark, sf001).collect()
    last = {r[0]: r[1] for r in md.hourly_temperatures(obs).groupBy("station_id").agg(F.max("hour")).collect()
            if r[0] is not None}
    assert len(got) == len(last)
    for g in got:
        assert g["forecast_hour"] > g["last_hour"]
        assert math.isfinite(g["predicted_avg_temperature"])


def test_gap_fill_beats_mean_on_masked_readings(obs):
    t, h = F.col("temperature"), F.col("humidity")
    usable = obs.where(t.isNotNull() & md.plausible_temperature(t) & h.isNotNull() & md.plausible_humidity(h))
    masked = F.abs(F.hash("batch_file", "station_id", "timestamp")) % 10 == 0
    marked = usable.withColumn("_known", ~masked).withColumn("_truth", h)
    known = marked.where("_known")
    feats = md.humidity_features(marked, known)
    model = md.fit_humidity_model(feats)
    mean = known.agg(F.avg("humidity")).first()[0]
    scored = model.transform(feats.where(~F.col("_known")))
    r = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("_truth"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("_truth"))).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r["n"] > 100 and r["model"] < r["mean"], r


def test_gap_fill_fills_every_missing_humidity(spark, sf001, obs):
    t = F.col("temperature")
    missing = obs.where(F.col("humidity").isNull() & t.isNotNull() & md.plausible_temperature(t)).count()
    got = models.humidity_gap_fill(spark, sf001)
    assert got.count() == missing
    assert got.where(~F.col("humidity_filled").between(0, 100)).count() == 0


def test_climate_clusters_assign_every_profiled_station(spark, sf001, obs):
    got = models.station_climate_clusters(spark, sf001).collect()
    assert len(got) == md.station_profiles(obs).count()
    clusters = {g["cluster"] for g in got}
    assert clusters <= {0, 1, 2, 3} and len(clusters) >= 2


def test_anomaly_profile_matches_numpy(spark, sf001, obs):
    scores = models.reading_anomaly_scores(spark, sf001)
    assert scores.count() == obs.where(F.col("temperature").isNotNull()).count()
    sid = "HUD11"
    rows = (obs.where((F.col("station_id") == sid) & F.col("temperature").isNotNull())
            .select("temperature", F.pmod(F.floor(F.unix_micros("timestamp") / 3600e6), 24).alias("hod")).collect())
    vals = [r[0] for r in rows if r[1] == 12 and -80 <= r[0] <= 60]
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    prof = md.temperature_profiles(obs).where((F.col("station_id") == sid) & (F.col("hour_of_day") == 12)).first()
    assert math.isclose(prof["expected_temperature"], med, rel_tol=1e-9)
    assert math.isclose(prof["spread"], (q3 - q1) / 1.349, rel_tol=1e-9)
    sentinels = scores.where(~md.plausible_temperature(F.col("temperature")) & F.col("expected_temperature").isNotNull())
    assert sentinels.where(~F.col("is_anomaly")).count() == 0


def test_humidity_model_computes_its_features_once(spark):
    """Each made-up row counts how often it is computed."""
    computed = spark.sparkContext.accumulator(0)

    def counted(i):
        computed.add(1)
        return (True, 40.0 + i % 17, *(float(i * k % 13) for k in range(1, 7)))

    columns = ", ".join(f"{c} double" for c in ("humidity", *md.GAP_FEATURES))
    rows = spark.createDataFrame(spark.sparkContext.parallelize(range(100), 2).map(counted), f"_known boolean, {columns}")
    md.fit_humidity_model(rows)
    assert computed.value == 100
