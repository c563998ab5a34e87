"""The building register: one row per building, and buildings per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def building_dimension(buildings: DataFrame) -> DataFrame:
    """One repeatable row per building: the version with the smallest ``row_id`` (as text).

    Exact repeats share their ``row_id`` and so collapse into the same row. The choice is
    a windowed ``row_number`` limited to 1 per building, which Spark runs as a
    group-limited sort on the building hash partition.
    """
    w = Window.partitionBy("building_id").orderBy(F.col("row_id").asc())
    return (
        buildings.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
        .select(
            "site_id",
            "building_id",
            "primary_use",
            "square_feet",
            "floor_count",
            "row_id",
            "year_built",
            "latent_y",
            "latent_s",
            "latent_r",
        )
    )


def site_building_counts(buildings: DataFrame) -> DataFrame:
    """Distinct buildings per site; repeated register rows count once.

    Two-step distinct count (distinct pairs, then count) keeps map-side combining.
    """
    return (
        buildings.select("site_id", "building_id")
        .distinct()
        .groupBy("site_id")
        .agg(F.count(F.lit(1)).alias("site_building_count"))
    )


def building_sites(buildings: DataFrame) -> DataFrame:
    """(building_id, site_id) pairs; a building always stays in one site."""
    return buildings.select("building_id", "site_id").distinct()
