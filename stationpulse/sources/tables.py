"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stationpulse.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema (no inference).

    Known tables are read with an explicit schema, so a column pruned by a query
    is never decoded and filters are pushed into the Parquet scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")


def raw_polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_polls")


def station_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_lists")
