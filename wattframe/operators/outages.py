"""Stretches of time in which a meter reported only zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("building_id", "meter")


def zero_stretches(readings: DataFrame, min_hours: int = 24, time_slice: str = "month") -> DataFrame:
    """The longest runs of zero readings of each series that span at least ``min_hours``.

    A series is a building and a meter type, whatever its case and outer spaces; a missing type is one of its own.
    Missing hours do not end a run, any other value does. A time with several readings is zero only
    if all are. Readings without a time or value do not count, and each ``row_id`` counts once.

    Runs are found within time slices, so that a series with a reading every minute for years is not one
    task. Only the first and the last run of a slice can go on in its neighbours; those few are
    put together in a second step.
    """
    known = readings.where(F.col("ts").isNotNull() & F.col("value").isNotNull())
    once = known.select("building_id", F.lower(F.trim("meter_type")).alias("meter"), "ts", "value", "row_id").distinct()
    times = once.groupBy(*SERIES, "ts").agg(F.every(F.col("value") == 0).alias("zero"), F.count("*").alias("readings"))

    in_slice = [*SERIES, "slice"]
    sliced = times.withColumn("slice", F.date_trunc(time_slice, "ts"))
    in_time = Window.partitionBy(*in_slice).orderBy("ts")
    turned = sliced.withColumn("turn", (F.col("zero") != F.lag("zero").over(in_time)).cast("int"))
    numbered = turned.withColumn("run", F.coalesce(F.sum("turn").over(in_time), F.lit(0)))
    runs = numbered.groupBy(*in_slice, "run").agg(
        F.first("zero").alias("zero"), F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.sum("readings").alias("readings")
    )
    last_run = F.max("run").over(Window.partitionBy(*in_slice))
    runs = runs.withColumns({"opens": F.col("run") == 0, "closes": F.col("run") == last_run})

    in_series = Window.partitionBy(*SERIES).orderBy("start_ts")
    edges = runs.where("opens OR closes")
    goes_on = F.col("zero") & F.col("opens") & F.lag(F.col("zero") & F.col("closes"), 1, False).over(in_series)
    joined = edges.withColumn("begins", (~goes_on).cast("int")).withColumn("stretch", F.sum("begins").over(in_series)).where("zero")
    joined = joined.groupBy(*SERIES, "stretch").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("readings").alias("readings"))

    columns = [*SERIES, "start_ts", "end_ts", "readings"]
    inner = runs.where("zero AND NOT opens AND NOT closes")
    long_enough = F.col("end_ts") >= F.col("start_ts") + F.make_dt_interval(F.lit(0), F.lit(min_hours))
    return joined.select(columns).union(inner.select(columns)).where(long_enough)
