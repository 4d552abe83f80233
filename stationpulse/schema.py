"""Schemas of the inputs and published tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One landed observation line: the fixed six-field schema of the NDJSON files.
OBSERVATION_FIELDS = StructType(
    [
        StructField("station_id", StringType()),
        StructField("temperature", DoubleType()),
        StructField("humidity", DoubleType()),
        StructField("timestamp", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

READINGS = StructType(
    [StructField("batch_file", StringType()), StructField("landed_at", TimestampType())]
    + list(OBSERVATION_FIELDS.fields)
)

LANDED_LINES = StructType(
    [
        StructField("batch_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

RAW_POLLS = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("station_id", StringType()),
        StructField("polled_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("payload", StringType()),
    ]
)

STATION_LISTS = StructType(
    [StructField("list_name", StringType()), StructField("stations", StringType())]
)

TABLE_SCHEMAS = {
    "readings": READINGS,
    "landed_lines": LANDED_LINES,
    "raw_polls": RAW_POLLS,
    "station_lists": STATION_LISTS,
}

OBSERVATIONS = StructType(
    [
        StructField("batch_file", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("station_id", StringType()),
        StructField("temperature", DoubleType()),
        StructField("humidity", DoubleType()),
        StructField("timestamp", TimestampType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

CRITICAL_COLUMNS = [
    "station_id",
    "temperature",
    "humidity",
    "timestamp",
    "latitude",
    "longitude",
    "severity",
    "alert_reason",
    "heat_index_c",
]

AVERAGE_COLUMNS = [
    "station_id",
    "latitude",
    "longitude",
    "avg_temperature",
    "avg_humidity",
    "window_start",
    "window_end",
]

HUMIDITY_COLUMNS = ["station_id", "critical_readings", "latitude", "longitude"]

BASELINE_COLUMNS = [
    "station_id",
    "avg_temperature_7d",
    "avg_humidity_7d",
    "window_start",
    "window_end",
]

ENRICHED_COLUMNS = CRITICAL_COLUMNS + [
    "avg_temperature_7d",
    "avg_humidity_7d",
    "temp_vs_7d",
    "humidity_vs_7d",
]

# Accepted poll responses: the six observation fields with the poll they came from.
ACCEPTED_POLLS = StructType(
    [StructField("poll_id", LongType())]
    + [StructField(f.name, f.dataType) for f in OBSERVATION_FIELDS.fields]
)
