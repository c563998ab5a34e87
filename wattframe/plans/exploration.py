"""Exploration reports over the learning table, before and after removing outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattframe.config import PROFILE_COLUMNS
from wattframe.operators import features as FE
from wattframe.operators import profiling as P
from wattframe.operators.sampling import bernoulli_sample
from wattframe.plans.learning import exclude_outlier_buildings, training_feature_table


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric learning-table column."""
    return P.summary_stats(training_feature_table(spark, data_dir), list(PROFILE_COLUMNS))


def feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of every numeric learning-table column over all rows."""
    return P.quartiles(training_feature_table(spark, data_dir), list(PROFILE_COLUMNS))


def sampled_quartiles(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Quartiles of every numeric column from a seeded 10% Bernoulli sample."""
    sample = bernoulli_sample(training_feature_table(spark, data_dir), fraction, seed)
    return P.quartiles(sample, list(PROFILE_COLUMNS))


def distinct_primary_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct building use in the learning table, exactly as written."""
    return P.distinct_values(training_feature_table(spark, data_dir), "primary_use")


def season_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning-table rows per peak-season flag value."""
    return P.value_counts(training_feature_table(spark, data_dir), "season_peak")


def energy_by_temperature_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of block energy per temperature bin, for the five top uses."""
    rows = FE.rows_with_top_values(training_feature_table(spark, data_dir), "primary_use", 5)
    return P.energy_by_temperature_bin(rows)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among 13 predictors, block energy and its log."""
    return P.correlations(training_feature_table(spark, data_dir))


def monthly_energy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean block energy per calendar month."""
    return P.monthly_profile(training_feature_table(spark, data_dir))


def site_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered daily energy per site from the learning table."""
    return P.daily_series(training_feature_table(spark, data_dir), ["site_id", "date"])


def total_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered daily energy over all buildings, outliers removed."""
    return P.daily_series(exclude_outlier_buildings(spark, data_dir), ["date"])


def weekday_energy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean block energy per weekday, outliers removed."""
    return P.weekday_profile(exclude_outlier_buildings(spark, data_dir))
