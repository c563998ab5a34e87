"""Forecast and weather records from topics: versions per key, retention and views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.config import BLOCK_MEASURES, RETENTION_DAYS, WEATHER_MEASURES
from wattframe.functions.keys import block_record_key
from wattframe.functions.time_blocks import block_start, hour_block, plus_block
from wattframe.operators.joins import one_row, with_one_row
from wattframe.operators.weather import exact_mean

ARRIVAL = ("message_ts", "partition", "offset")


def _pick(df: DataFrame, key: list[str], order: list[Column], latest: bool) -> DataFrame:
    """One row per key: the row with the greatest (or smallest) ``order``.

    A ``max_by``/``min_by`` aggregate instead of a window: partial aggregation keeps one
    candidate per key and input partition, so a key with millions of copies never
    arrives whole in one task.
    """
    cols = [c for c in df.columns]
    rank = F.struct(*order)
    pick = F.max_by if latest else F.min_by
    body = pick(F.struct(*[F.col(c) for c in cols]), rank).alias("_row")
    return df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]).agg(body).select("_row.*")


def first_arrival(df: DataFrame, key: list[str]) -> DataFrame:
    """The first record to arrive per key (broker time, then partition, then offset)."""
    return _pick(df, key, [F.col(c) for c in ARRIVAL], latest=False)


def last_arrival(df: DataFrame, key: list[str]) -> DataFrame:
    """The last record to arrive per key, whatever its event time."""
    return _pick(df, key, [F.col(c) for c in ARRIVAL], latest=True)


def newest_version(df: DataFrame, key: list[str], version: str = "event_time") -> DataFrame:
    """The record with the greatest ``version`` per key; ties go to the later arrival."""
    return _pick(df, key, [F.col(version)] + [F.col(c) for c in ARRIVAL], latest=True)


def within_retention(df: DataFrame, days: int = RETENTION_DAYS, date_col: str = "date") -> DataFrame:
    """Rows dated within ``days`` days of the latest date of the whole feed.

    The latest date is a one-row aggregate broadcast to every row.
    """
    if days < 1:
        raise ValueError("retention_days must be at least 1")
    latest = one_row(df.agg(F.max(date_col).alias("_latest")))
    kept = with_one_row(df, latest).filter(F.col(date_col) >= F.date_sub(F.col("_latest"), days - 1))
    return kept.select(*df.columns)


def building_daily(records: DataFrame) -> DataFrame:
    """Predicted energy per (site, building, date); a missing forecast counts as 0."""
    return records.groupBy("site_id", "building_id", "date").agg(
        F.sum(F.coalesce(F.col("energy_consumption_6h"), F.lit(0.0))).alias("predicted_daily"),
        F.count(F.lit(1)).alias("block_count"),
    )


def most_recent(records: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` records whose last arrival is latest (top-k, per-partition first)."""
    order = [F.col(c).desc() for c in ARRIVAL]
    return records.orderBy(*order).limit(limit)


def complete_blocks(parsed_weather: DataFrame, min_hours: int = 6) -> DataFrame:
    """Complete 6-hour site blocks: first report per (site, hour), at least six distinct hours.

    Adds the block bounds and the ``site|date|block`` key.
    """
    hourly = first_arrival(parsed_weather, ["site_id", "timestamp"])
    tagged = hourly.withColumn("date", F.to_date("timestamp")).withColumn("hour_block", hour_block("timestamp"))
    blocks = tagged.groupBy("site_id", "date", "hour_block").agg(
        *[exact_mean(m).alias(a) for m, a in zip(WEATHER_MEASURES, BLOCK_MEASURES)],
        F.max("season_peak").alias("season_peak"),
        F.max("event_time").alias("event_time"),
        F.count(F.lit(1)).alias("weather_rows_in_block"),
    )
    return (
        blocks.filter(F.col("weather_rows_in_block") >= min_hours)
        .withColumn("wdw_start", block_start("date", "hour_block"))
        .withColumn("wdw_end", plus_block("wdw_start"))
        .withColumn("record_key", block_record_key("site_id", "date", "hour_block"))
    )
