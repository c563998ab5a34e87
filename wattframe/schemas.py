"""Declared schemas of every input. Jobs never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

METER_SCHEMA = T.StructType(
    [
        T.StructField("building_id", T.StringType(), False),
        T.StructField("meter_type", T.StringType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("row_id", T.StringType(), False),
    ]
)

BUILDING_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType(), False),
        T.StructField("building_id", T.StringType(), False),
        T.StructField("primary_use", T.StringType(), True),
        T.StructField("square_feet", T.IntegerType(), True),
        T.StructField("floor_count", T.IntegerType(), True),
        T.StructField("row_id", T.StringType(), False),
        T.StructField("year_built", T.IntegerType(), True),
        T.StructField("latent_y", T.IntegerType(), True),
        T.StructField("latent_s", T.DoubleType(), True),
        T.StructField("latent_r", T.IntegerType(), True),
    ]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType(), False),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("air_temperature", T.DoubleType(), True),
        T.StructField("cloud_coverage", T.DoubleType(), True),
        T.StructField("dew_temperature", T.DoubleType(), True),
        T.StructField("sea_level_pressure", T.DoubleType(), True),
        T.StructField("wind_direction", T.DoubleType(), True),
        T.StructField("wind_speed", T.DoubleType(), True),
    ]
)

# A topic record as a consumer receives it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# Weather message body. Every field but the send time is read as text and typed afterwards,
# so a malformed measure nulls one field instead of the whole record.
WEATHER_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType(), True),
        T.StructField("site_id", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("air_temperature", T.StringType(), True),
        T.StructField("cloud_coverage", T.StringType(), True),
        T.StructField("dew_temperature", T.StringType(), True),
        T.StructField("sea_level_pressure", T.StringType(), True),
        T.StructField("wind_direction", T.StringType(), True),
        T.StructField("wind_speed", T.StringType(), True),
        T.StructField("season_peak", T.StringType(), True),
        T.StructField("weather_ts", T.StringType(), True),
    ]
)

# Building-block forecast message body, also typed in a second step.
FORECAST_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("record_key", T.StringType(), True),
        T.StructField("wdw_start", T.StringType(), True),
        T.StructField("wdw_end", T.StringType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("hour_block", T.StringType(), True),
        T.StructField("building_id", T.StringType(), True),
        T.StructField("site_id", T.StringType(), True),
        T.StructField("energy_consumption_6h", T.StringType(), True),
        T.StructField("event_time", T.StringType(), True),
        T.StructField("weather_rows_in_block", T.StringType(), True),
    ]
)

# Output layouts, in column order.
WEATHER_BLOCK_COLUMNS = (
    "site_id",
    "date",
    "hour_block",
    "avg_air_temperature_6h",
    "avg_cloud_coverage_6h",
    "avg_dew_temperature_6h",
    "avg_sea_level_pressure_6h",
    "avg_wind_direction_6h",
    "avg_wind_speed_6h",
    "season_peak",
    "event_time",
    "weather_rows_in_block",
)

PREDICTION_COLUMNS = (
    "record_key",
    "hour_block",
    "prediction",
    "date",
    "site_id",
    "building_id",
    "wdw_start",
    "wdw_end",
    "event_time",
    "weather_rows_in_block",
)

BUILDING_BLOCK_COLUMNS = (
    "record_key",
    "wdw_start",
    "wdw_end",
    "date",
    "hour_block",
    "building_id",
    "site_id",
    "energy_consumption_6h",
    "event_time",
    "weather_rows_in_block",
)

SITE_DAY_COLUMNS = (
    "site_id",
    "date",
    "daily_consumption_site",
    "event_time",
    "wdw_start",
    "wdw_end",
    "building_block_count",
    "hour_block_count",
    "observed_hour_blocks",
    "missing_hour_blocks",
    "has_all_hour_blocks",
    "site_building_count",
    "expected_block_count",
    "is_complete_day",
    "record_key",
)

# Bodies of the three feeds published by the live jobs, for reading them back.
WEATHER_BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour_block", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in WEATHER_BLOCK_COLUMNS[3:9]],
        T.StructField("season_peak", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("weather_rows_in_block", T.LongType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("record_key", T.StringType()),
        T.StructField("hour_block", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("building_id", T.StringType()),
        T.StructField("wdw_start", T.TimestampType()),
        T.StructField("wdw_end", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("weather_rows_in_block", T.LongType()),
    ]
)

SITE_DAY_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("daily_consumption_site", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("wdw_start", T.TimestampType()),
        T.StructField("wdw_end", T.TimestampType()),
        T.StructField("building_block_count", T.LongType()),
        T.StructField("hour_block_count", T.LongType()),
        T.StructField("observed_hour_blocks", T.ArrayType(T.StringType())),
        T.StructField("missing_hour_blocks", T.ArrayType(T.StringType())),
        T.StructField("has_all_hour_blocks", T.BooleanType()),
        T.StructField("site_building_count", T.LongType()),
        T.StructField("expected_block_count", T.LongType()),
        T.StructField("is_complete_day", T.BooleanType()),
        T.StructField("record_key", T.StringType()),
    ]
)
