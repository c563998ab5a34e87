"""Meter readings: calendar tags, de-duplication and energy sums per block and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.functions.time_blocks import block_floor, with_calendar


def meter_hour_blocks(readings: DataFrame) -> DataFrame:
    """Every reading, repeats included, with its UTC ``date``, ``hour`` and ``hour_block``."""
    return with_calendar(readings, "ts").select(
        "building_id", "meter_type", "ts", "value", "row_id", "date", "hour", "hour_block"
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings with a timestamp, each ``row_id`` once.

    Rows that share a ``row_id`` are identical copies, so a distinct over the four columns
    a rollup needs is the same as keeping each id once. A distinct has no aggregate
    buffers, so Spark runs it as a hash aggregate (a ``first()`` per id over text columns
    would fall back to sorting every reading); the uniform ``row_id`` spreads the shuffle
    evenly, and repeated copies are merged map-side before they are sent.
    """
    return readings.filter(F.col("ts").isNotNull()).select("building_id", "ts", "value", "row_id").distinct()


def meter_block_energy(readings: DataFrame) -> DataFrame:
    """``energy_6h`` per (building, UTC date, block), summed over every meter type.

    Nulls are ignored; a block whose values are all null sums to null. Readings are dealt by
    building and block before repeats are dropped: copies share both, so dropping and summing
    need one shuffle of the readings together. A block holds six hours of one building's
    meters, so a building with a large share of readings is still spread over many tasks.
    """
    key = ["building_id", "block_start"]
    timed = readings.filter(F.col("ts").isNotNull()).withColumn("block_start", block_floor("ts"))
    once = timed.select(*key, "ts", "value", "row_id").repartition(*key).distinct()
    blocks = once.groupBy(*key).agg(F.sum("value").alias("energy_6h"))
    return with_calendar(blocks, "block_start").select("building_id", "date", "hour_block", "energy_6h")


def building_daily_actual(readings: DataFrame) -> DataFrame:
    """Metered energy per (building, UTC date); unknown buildings stay; all-null days are 0."""
    return (
        distinct_readings(readings)
        .withColumn("date", F.to_date("ts"))
        .groupBy("building_id", "date")
        .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("real_daily"))
    )


def site_daily_actual(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Metered energy per (site, UTC date) through the building dimension.

    Readings are first summed per (building, date), which shrinks the data by the number
    of readings per day, and only then joined to the register; unknown buildings drop out.
    """
    per_building = (
        distinct_readings(readings)
        .withColumn("date", F.to_date("ts"))
        .groupBy("building_id", "date")
        .agg(F.sum("value").alias("_energy"))
    )
    sites = dimension.select("building_id", "site_id")
    return (
        per_building.join(sites, "building_id", "inner")
        .groupBy("site_id", "date")
        .agg(F.coalesce(F.sum("_energy"), F.lit(0.0)).alias("real_daily"))
    )
