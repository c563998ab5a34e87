"""Decoding and encoding of topic messages: UTF-8 JSON values with declared schemas.

Values are parsed with every field as text and typed in a second step with ``try_``
casts, so one malformed field nulls that field instead of failing the job, and a record
lacking a required field is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.config import WEATHER_MEASURES
from wattframe.schemas import FORECAST_MESSAGE_SCHEMA, WEATHER_MESSAGE_SCHEMA

WEATHER_REQUIRED = ("site_id", "timestamp", "weather_ts", *WEATHER_MEASURES, "season_peak")
FORECAST_REQUIRED = ("record_key", "site_id", "building_id", "date", "hour_block", "event_time")

PARSED_WEATHER_COLUMNS = (
    "partition",
    "offset",
    "message_key",
    "message_ts",
    "month",
    "site_id",
    "timestamp",
    *WEATHER_MEASURES,
    "weather_ts",
    "season_peak",
    "event_time",
)

DECODED_FORECAST_COLUMNS = (
    "partition",
    "offset",
    "message_ts",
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


def finite_double(text: Column) -> Column:
    """Numeric text as a double; null for other text, NaN or an infinite value."""
    d = text.try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def whole_number(text: Column) -> Column:
    """Integral numeric text (``6`` or ``6.0``) as a long; null otherwise."""
    d = finite_double(text)
    return F.when(d == F.floor(d), d.cast("long"))


def local_iso_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss`` or with a space instead of ``T``, no zone, read as UTC."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def zoned_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text with a zone, such as ``2022-12-01T06:00:00.000Z``."""
    return F.try_to_timestamp(text)


def _body(topic: DataFrame, schema) -> DataFrame:
    return topic.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("message_key"),
        F.col("timestamp").alias("message_ts"),
        F.from_json(F.col("value").cast("string"), schema).alias("j"),
        "value",
    )


def _typed_weather(topic: DataFrame) -> DataFrame:
    return _body(topic, WEATHER_MESSAGE_SCHEMA).select(
        "partition",
        "offset",
        "message_key",
        "message_ts",
        whole_number(F.col("j.month")).cast("int").alias("month"),
        F.col("j.site_id").alias("site_id"),
        local_iso_timestamp(F.col("j.timestamp")).alias("timestamp"),
        *[finite_double(F.col(f"j.{m}")).alias(m) for m in WEATHER_MEASURES],
        whole_number(F.col("j.weather_ts")).alias("weather_ts"),
        finite_double(F.col("j.season_peak")).alias("season_peak"),
        "value",
    )


def parse_weather_messages(topic: DataFrame) -> DataFrame:
    """Typed weather records; records lacking a usable required field are dropped.

    ``event_time`` is the send time ``weather_ts`` read as epoch seconds.
    """
    return (
        _typed_weather(topic).dropna(subset=list(WEATHER_REQUIRED))
        .withColumn("event_time", F.timestamp_seconds("weather_ts"))
        .select(*PARSED_WEATHER_COLUMNS)
    )


def _typed_forecasts(topic: DataFrame) -> DataFrame:
    return _body(topic, FORECAST_MESSAGE_SCHEMA).select(
        "partition",
        "offset",
        "message_ts",
        F.col("j.record_key").alias("record_key"),
        zoned_iso_timestamp(F.col("j.wdw_start")).alias("wdw_start"),
        zoned_iso_timestamp(F.col("j.wdw_end")).alias("wdw_end"),
        F.to_date(F.try_to_timestamp(F.col("j.date"), F.lit("yyyy-MM-dd"))).alias("date"),
        F.col("j.hour_block").alias("hour_block"),
        F.col("j.building_id").alias("building_id"),
        F.col("j.site_id").alias("site_id"),
        F.col("j.energy_consumption_6h").try_cast("double").alias("energy_consumption_6h"),
        zoned_iso_timestamp(F.col("j.event_time")).alias("event_time"),
        whole_number(F.col("j.weather_rows_in_block")).alias("weather_rows_in_block"),
        "value",
    )


def decode_forecast_messages(topic: DataFrame) -> DataFrame:
    """Typed building-block forecasts; records lacking a required field are dropped."""
    return _typed_forecasts(topic).dropna(subset=list(FORECAST_REQUIRED)).select(*DECODED_FORECAST_COLUMNS)


def _rejected(typed: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """The messages that decoding drops, with the required fields at fault; null where the value is no JSON object."""
    text = F.col("value").cast("string")
    parsed = F.from_json(text, "_broken string", {"columnNameOfCorruptRecord": "_broken"})
    is_object = parsed.isNotNull() & parsed["_broken"].isNull() & F.is_valid_utf8(text) & F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    at_fault = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    missing = typed.where(" OR ".join(f"{c} IS NULL" for c in required))
    return missing.select("partition", "offset", "message_ts", "value", F.when(is_object, at_fault).alias("bad_fields"))


def rejected_weather(topic: DataFrame) -> DataFrame:
    """The weather messages that :func:`parse_weather_messages` drops, each with its ``bad_fields``."""
    return _rejected(_typed_weather(topic), WEATHER_REQUIRED)


def rejected_forecasts(topic: DataFrame) -> DataFrame:
    """The forecast messages that :func:`decode_forecast_messages` drops, each with its ``bad_fields``."""
    return _rejected(_typed_forecasts(topic), FORECAST_REQUIRED)


def encode_records(df: DataFrame, key: Column, value_columns: list[str]) -> DataFrame:
    """A string key and a JSON object of the listed columns; null members are left out.

    Dates are written ``yyyy-MM-dd`` and timestamps ISO-8601 with milliseconds and zone.
    """
    return df.select(
        key.cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in value_columns])).alias("value"),
    )


def decode_published(topic: DataFrame, schema, required: list[str]) -> DataFrame:
    """Typed records of a feed published by the live jobs, with their arrival columns."""
    body = topic.select(
        "partition",
        "offset",
        F.col("timestamp").alias("message_ts"),
        F.from_json(F.col("value").cast("string"), schema).alias("j"),
    )
    return body.select("partition", "offset", "message_ts", "j.*").dropna(subset=required)
