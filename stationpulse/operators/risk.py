"""Early warning: how likely each station is to raise a temperature alert on a day.

A day's features come only from the station's earlier days: how often it was in alert, and how far its typical
cold and heat (the 10th and 90th percentile of plausible readings) were from the alert
thresholds.  So a day's readings never touch its own forecast or an earlier one.
The readings are scanned once, into one row per station and day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.config import DEFAULT_THRESHOLDS, Thresholds, work_dir
from stationpulse.functions.alerts import is_critical
from stationpulse.functions.time import utc_day
from stationpulse.operators.models import plausible_temperature

TEST_DAYS = 14
#: A day whose typical extremes are further from the thresholds than this, in °C, is simply far away.
FAR = (-20.0, 10.0)
FEATURES = ["last_alert", "week_share", "all_share", "last_margin", "three_day_margin", "week_margin", "three_day_near",
            "readings", "has_history"]


def station_days(obs: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per station and UTC day with a temperature: ``in_alert``, the number of ``readings`` and the ``margin``.

    ``margin`` is how far the day's typical extremes lie beyond the nearest alert threshold (negative: short of it).
    """
    t = F.col("temperature")
    typical = F.percentile_approx(F.when(plausible_temperature(t), t), [0.1, 0.9])
    return (
        obs.where("station_id is not null and temperature is not null")
        .groupBy("station_id", utc_day(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.max(is_critical(t, th)).alias("in_alert"), typical.alias("typical"))
        .withColumn("margin", F.greatest(F.lit(th.cold) - F.get("typical", F.lit(0)), F.get("typical", F.lit(1)) - F.lit(th.heat)))
        .drop("typical")
    )


def risk_features(days: DataFrame) -> DataFrame:
    """Add :data:`FEATURES` to station-days, from the station's earlier days with observations."""
    station = Window.partitionBy("station_id").orderBy("day")
    alert = F.col("in_alert").cast("double")

    def before(n: int) -> Window:
        return station.rowsBetween(-n, -1)

    def share(window: Window) -> Column:
        return (F.coalesce(F.sum(alert).over(window), F.lit(0.0)) + 1) / (F.count(alert).over(window) + 2)

    def margin(n: int) -> Column:
        far, near = FAR
        mean = F.coalesce(F.avg("margin").over(before(n)), F.lit(far))
        return F.greatest(F.lit(far), F.least(F.lit(near), mean))

    return days.withColumns({
        "last_alert": share(before(1)),
        "week_share": share(before(7)),
        "all_share": share(station.rowsBetween(Window.unboundedPreceding, -1)),
        "last_margin": margin(1), "three_day_margin": margin(3), "week_margin": margin(7),
        # Close to a threshold, a degree matters more than far from it.
        "three_day_near": F.greatest(F.lit(-5.0), F.least(F.lit(7.5), margin(3))),
        "readings": F.log1p(F.coalesce(F.avg("readings").over(before(7)), F.lit(1.0))),
        "has_history": (F.count(alert).over(before(1)) > 0).cast("double"),
    })


def alert_risk(obs: DataFrame, test_days: int = TEST_DAYS, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Forecast ``alert_probability`` for every station-day of the last ``test_days`` days, beside ``in_alert``.

    A logistic regression learns from all earlier days.  Where these hold no alert, or nothing else, every forecast
    is their share of alert days, smoothed by one day of each kind (a half without any earlier day).
    """
    spark = obs.sparkSession
    path = work_dir(spark, "station_days")
    station_days(obs, th).write.parquet(path)
    days = spark.read.parquet(path)
    last = days.select("day").distinct().orderBy(F.desc("day")).limit(test_days).agg(F.min("day")).first()[0]
    features = risk_features(days)
    training, test = features.where(F.col("day") < F.lit(last)), features.where(F.col("day") >= F.lit(last))
    alerts, count = days.where(F.col("day") < F.lit(last)).agg(F.count_if("in_alert"), F.count(F.lit(1))).first()
    if 0 < alerts < count:
        pipeline = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.002, elasticNetParam=0.0),
        ])
        scored = pipeline.fit(training.withColumn("label", F.col("in_alert").cast("double"))).transform(test)
        chance = vector_to_array("probability")[1]
    else:
        scored, chance = test, F.lit((alerts + 1) / (count + 2))
    return scored.select("station_id", "day", chance.alias("alert_probability"), "in_alert")
