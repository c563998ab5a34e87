"""Intermediate tables on storage that the driver and every executor share."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.session import fresh_location


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new Parquet table below the session's checkpoint folder and read back.

    Cuts the lineage: what follows reads the table, whichever executors are lost.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few rows that the driver has worked out, such as limits for each source."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.explode(parsed).alias("row")).select("row.*")
