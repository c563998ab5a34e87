"""Jobs over meter readings and the building register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattframe.functions.time_blocks import block_end, block_start
from wattframe.operators import buildings as B
from wattframe.operators import meters as M
from wattframe.operators.outages import zero_stretches
from wattframe.operators.rollups import site_day_rollup
from wattframe.sources.tables import read_buildings, read_meters


def meter_hour_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every meter reading tagged with its UTC date, hour and 6-hour block."""
    return M.meter_hour_blocks(read_meters(spark, data_dir))


def meter_block_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered energy per building, UTC date and block, over all meter types."""
    return M.meter_block_energy(read_meters(spark, data_dir))


def meter_zero_stretches(spark: SparkSession, data_dir: str, min_hours: int = 24) -> DataFrame:
    """When was a meter off? Stretches of a day or more with nothing but zeros, to be kept out of training."""
    return zero_stretches(read_meters(spark, data_dir), min_hours)


def building_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One repeatable register row per building."""
    return B.building_dimension(read_buildings(spark, data_dir))


def site_building_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buildings per site of the register."""
    return B.site_building_counts(read_buildings(spark, data_dir))


def building_daily_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered energy per building and day."""
    return M.building_daily_actual(read_meters(spark, data_dir))


def site_daily_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered energy per site and day through the building dimension."""
    dim = B.building_dimension(read_buildings(spark, data_dir))
    return M.site_daily_actual(read_meters(spark, data_dir), dim)


def site_daily_metered_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much energy did each site use each day, and were all blocks and buildings metered?

    Metered blocks stand in for forecast blocks in the site-day record layout: each block
    takes its building's site, ``wdw_start``/``wdw_end`` are its bounds and ``event_time``
    its end. The same rollup as for forecasts then adds coverage and completeness.
    """
    buildings = read_buildings(spark, data_dir)
    blocks = M.meter_block_energy(read_meters(spark, data_dir))
    sites = B.building_sites(buildings)
    site_blocks = (
        blocks.join(sites, "building_id", "inner")
        .withColumn("wdw_start", block_start("date", "hour_block"))
        .withColumn("wdw_end", block_end("date", "hour_block"))
        .withColumn("event_time", block_end("date", "hour_block"))
    )
    return site_day_rollup(site_blocks, B.site_building_counts(buildings), energy="energy_6h")
