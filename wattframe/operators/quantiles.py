"""Exact quantiles with linear interpolation, computed without gathering a column in one task.

One method serves every size:

1. Equal values collapse to a value and its count, so a value repeated a billion times is one row.
2. Values fall into buckets that keep their order, 4,096 for each doubling. A running total over
   the buckets of a group, whose number depends on the range of doubles and not on the number of
   rows, finds the buckets that hold the wanted ranks.
3. Only the values of those buckets are put in order.

The quantile q of n values lies at rank 1 + (n - 1) q, between its two neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PER_DOUBLING = 4096
# Above the bucket number of any finite double.
BEYOND = 1100 * PER_DOUBLING


def ordered_bucket(value: Column) -> Column:
    """A whole number that never falls as the value rises; NaN comes last, as in Spark's order."""
    size = F.abs(value)
    scale = F.when(size == float("inf"), F.lit(2 * BEYOND)).when(size > 0, F.floor(F.log2(size) * PER_DOUBLING) + BEYOND)
    signed = F.when(value == 0, F.lit(0)).when(value < 0, -scale).otherwise(scale)
    return F.when(F.isnan(value), F.lit(3 * BEYOND)).otherwise(signed).cast("long")


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float], names: list[str]) -> DataFrame:
    """One row per group with one column per quantile; null for a group without values.

    A null in a grouping column is a group like any other.
    """
    key = F.struct(*group_cols).alias("_key")
    rows = df.select(key, F.col(value_col).cast("double").alias("_value"))
    counts = rows.groupBy("_key", "_value").agg(F.count("_value").alias("_n"))
    values = counts.where("_n > 0").withColumn("_bucket", ordered_bucket(F.col("_value")))

    group = Window.partitionBy("_key")
    totals = (
        values.groupBy("_key", "_bucket")
        .agg(F.sum("_n").alias("_n"))
        .withColumn("_until", F.sum("_n").over(group.orderBy("_bucket")))
        .withColumn("_all", F.sum("_n").over(group))
    )
    places = [(i, 1 + (F.col("_all") - 1) * q) for i, q in enumerate(probs)]
    ranks = F.array(
        *(
            F.struct(F.lit(i).alias("quantile"), F.lit(upper).alias("upper"), side(place).cast("long").alias("rank"), (place - F.floor(place)).alias("part"))
            for i, place in places
            for upper, side in ((False, F.floor), (True, F.ceil))
        )
    )
    before = F.col("_until") - F.col("_n")
    wanted = (
        totals.select("_key", "_bucket", "_until", before.alias("_before"), F.explode(ranks).alias("_r"))
        .where("_r.rank > _before and _r.rank <= _until")
        .select("_key", "_bucket", "_before", "_r.*")
    )

    buckets = wanted.select("_key", "_bucket", "_before").distinct()
    inside = values.join(buckets, ["_key", "_bucket"])
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_key", "_bucket").orderBy("_value"))
    inside = inside.select("_key", "_bucket", "_value", "_n", upto.alias("_upto"))
    found = inside.join(wanted.drop("_before"), ["_key", "_bucket"]).where("rank > _upto - _n and rank <= _upto")

    def at(i: int, upper: bool) -> Column:
        return F.max(F.when((F.col("quantile") == i) & (F.col("upper") == upper), F.col("_value")))

    def quantile(i: int) -> Column:
        low, high = at(i, False), at(i, True)
        part = F.max(F.when(F.col("quantile") == i, F.col("part")))
        return F.when(low == high, low).otherwise(low + part * (high - low))

    result = found.groupBy("_key").agg(*(quantile(i).alias(name) for i, name in enumerate(names)))
    groups = rows.select("_key").distinct()
    return groups.join(result, "_key", "left").select(*(F.col(f"_key.{c}").alias(c) for c in group_cols), *names)
