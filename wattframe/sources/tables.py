"""Typed reads of the project tables.

Each reader applies the declared schema, so a type change upstream fails loudly at the
scan instead of silently widening a column. Parquet scans keep predicate pushdown and
column pruning: callers select and filter after the read and Catalyst pushes both down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattframe import schemas
from wattframe.session import use_utc

TABLES = {
    "meter_readings": schemas.METER_SCHEMA,
    "building_info": schemas.BUILDING_SCHEMA,
    "weather_hourly": schemas.WEATHER_SCHEMA,
    "weather_messages": schemas.TOPIC_SCHEMA,
    "block_forecast_messages": schemas.TOPIC_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table below a data folder: ``<dir>/<name>.parquet`` (file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def read_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "building_info")


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_hourly")


def read_weather_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_messages")


def read_forecast_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "block_forecast_messages")


def stream_source_path(path: str) -> str:
    """A streaming file source lists a folder; a single file is named through a glob."""
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return f"{head}/{{{tail}}}"
    return path
