"""Results do not depend on the session time zone (days and hours are UTC)."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from stationpulse.plans import core

QUERIES = [core.sliding_baselines, core.trailing_baselines, core.severity_daily_counts, core.alert_timeline,
           ]


def _rows(df):
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return sorted(map(repr, df.select(*cols).collect()))


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_in_another_session_zone(spark, sf0001, query):
    utc = _rows(query(spark, sf0001))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = _rows(query(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
