"""The learning table and the row selections made before exploring and training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattframe.config import LEARNING_COLUMNS, OUTLIER_SITE, OUTLIER_THRESHOLD
from wattframe.functions.time_blocks import weekend_flag


def learning_table(meter_blocks: DataFrame, dimension: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per (building, date, block) with a meter block, a register row and site weather.

    The join starts from the meter blocks. Both the register and the weather blocks are
    left to the planner, which broadcasts a side while its measured size is under the
    broadcast threshold and otherwise shuffle-joins on the key, splitting skewed
    partitions at run time.
    """
    dim = dimension.drop("row_id")
    joined = meter_blocks.join(dim, "building_id", "inner").join(blocks, ["site_id", "date", "hour_block"], "inner")
    return joined.withColumn("is_weekend", weekend_flag("date")).select(*LEARNING_COLUMNS)


def outlier_buildings(table: DataFrame, site: str = OUTLIER_SITE, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Buildings of ``site`` with daily energy at or above ``threshold``: how often and how far."""
    daily = (
        table.filter(F.col("site_id") == F.lit(site))
        .groupBy("building_id", "date")
        .agg(F.sum("energy_6h").alias("_daily"))
        .filter(F.col("_daily") >= F.lit(threshold))
    )
    return daily.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("days_above_threshold"),
        F.max("_daily").alias("max_daily_energy"),
        F.avg("_daily").alias("avg_daily_energy"),
    )


def exclude_buildings(table: DataFrame, building_ids: DataFrame) -> DataFrame:
    """Drops rows of the listed buildings (exact text match) with an anti-join.

    The planner broadcasts the list while it is small; a null id in the list matches nothing.
    """
    ids = building_ids.select("building_id").distinct()
    return table.join(ids, "building_id", "left_anti").select(*table.columns)


def top_values(table: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of a column (null counts as a value), with counts.

    Ties go to the smaller value in code-point order, null after all text. Counting is a
    partial aggregate; ``orderBy().limit()`` keeps the top ``k`` per partition before
    merging, so no task ever holds more than ``k`` rows per input partition, and the final
    numbering runs over those ``k`` rows only.
    """
    order = [F.col("rows").desc(), F.col("value").asc_nulls_last()]
    counts = table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.lit(column).alias("column_name"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "value",
        "rows",
    )


def rows_with_top_values(table: DataFrame, column: str, k: int = 5) -> DataFrame:
    """Rows whose value of ``column`` is among its ``k`` most frequent; null never matches.

    The ``k`` values form a broadcast semi-join of at most ``k`` rows.
    """
    top = top_values(table, column, k).filter(F.col("value").isNotNull()).select(F.col("value").alias(column))
    return table.join(F.broadcast(top), column, "left_semi").select(*table.columns)
