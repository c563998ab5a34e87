"""The learning table and the selections made from it before exploring and training."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.config import OUTLIER_SITE, OUTLIER_THRESHOLD
from wattframe.operators import buildings as B
from wattframe.operators import features as FE
from wattframe.operators import meters as M
from wattframe.operators import weather as W
from wattframe.operators.sampling import bernoulli_sample, date_cutoff
from wattframe.sources.tables import read_buildings, read_meters, read_weather


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per building, date and block: metered energy, building attributes and
    imputed, season-flagged site weather (all three joins inner).

    The table is kept (memory, spilling to disk) for the exploration and training jobs
    that follow: Spark matches the identical plan of a later call to the stored data, so
    the joins run once per data folder and session. Lost blocks are recomputed from
    lineage.
    """
    return _learning_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def _learning_rows(spark: SparkSession, data_dir: str, site: str | None = None) -> DataFrame:
    """The rows of the learning table, of one site if given; other buildings' readings are then left out from the scan on."""
    blocks = W.weather_blocks(W.season_flagged_weather(read_weather(spark, data_dir)), min_hours=1)
    dim, readings = B.building_dimension(read_buildings(spark, data_dir)), read_meters(spark, data_dir)
    if site is not None:
        dim = dim.where(F.col("site_id") == site)
        readings = readings.join(dim.select("building_id"), "building_id", "left_semi")
    return FE.learning_table(M.meter_block_energy(readings), dim, blocks)


def outlier_buildings(
    spark: SparkSession, data_dir: str, site: str = OUTLIER_SITE, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Buildings of one site whose daily metered energy reaches the threshold.

    Only that site's part of the learning table is built.
    """
    return FE.outlier_buildings(_learning_rows(spark, data_dir, site), site, threshold)


def without_outliers(table: DataFrame, building_ids: DataFrame | None = None) -> DataFrame:
    """The learning table minus the listed buildings (default: the detected outliers)."""
    ids = building_ids if building_ids is not None else FE.outlier_buildings(table)
    return FE.exclude_buildings(table, ids)


def exclude_outlier_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learning table without the outlier buildings."""
    return without_outliers(training_feature_table(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent block labels and building uses, with counts."""
    table = training_feature_table(spark, data_dir)
    return FE.top_values(table, "hour_block").unionByName(FE.top_values(table, "primary_use"))


def top_use_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning-table rows of the five most frequent building uses."""
    return FE.rows_with_top_values(training_feature_table(spark, data_dir), "primary_use", 5)


def time_split(spark: SparkSession, data_dir: str, train_share: float = 0.8) -> DataFrame:
    """The date cutoff of an 80/20 split of distinct dates, with row counts of both sides."""
    table = exclude_outlier_buildings(spark, data_dir)
    cut = date_cutoff(table, train_share).first()
    day = F.lit(cut["cutoff"])
    return table.agg(
        F.sum((F.col("date") <= day).cast("long")).alias("train_rows"),
        F.sum((F.col("date") > day).cast("long")).alias("test_rows"),
    ).select(
        day.alias("cutoff"),
        F.lit(cut["date_count"]).cast("long").alias("date_count"),
        F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
    )


def feature_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of the learning table, 10% by default."""
    return bernoulli_sample(training_feature_table(spark, data_dir), fraction, seed)
