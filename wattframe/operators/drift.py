"""How far two tables differ in the distribution of each column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattframe.operators.quantiles import ordered_bucket


def distribution_drift(known: DataFrame, live: DataFrame, numbers: tuple[str, ...], texts: tuple[str, ...], decimals: int = 6) -> DataFrame:
    """``input``, ``distance`` and ``unseen_share`` for each of the given columns.

    ``distance`` is the Kolmogorov-Smirnov distance of a number, taken after rounding, and the total
    variation distance of a text. ``unseen_share`` is the share of ``live`` rows whose number lies
    outside the range in ``known``, or whose text does not occur there. Nulls do not count. Where a
    side has no values, both are null.

    Both tables first collapse to distinct values with their counts. Running totals are taken over
    buckets of values, then inside each bucket, so no task has to order a whole column.
    """
    cells = [F.struct(F.lit(c).alias("input"), F.round(F.col(c).cast("double"), decimals).alias("number"), F.lit(None).cast("string").alias("text")) for c in numbers]
    cells += [F.struct(F.lit(c).alias("input"), F.lit(None).cast("double").alias("number"), F.col(c).cast("string").alias("text")) for c in texts]

    def long_form(df: DataFrame, is_known: int) -> DataFrame:
        rows = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").where("number is not null or text is not null")
        return rows.withColumns({"k": F.lit(is_known), "l": F.lit(1 - is_known)})

    counts = long_form(known, 1).unionByName(long_form(live, 0)).groupBy("input", "number", "text").agg(F.sum("k").alias("k"), F.sum("l").alias("l"))
    seen = F.when(F.col("k") > 0, F.col("number"))
    totals = counts.groupBy("input").agg(F.sum("k").alias("all_k"), F.sum("l").alias("all_l"), F.min(seen).alias("low"), F.max(seen).alias("high"))
    totals = F.broadcast(totals.where("all_k > 0 and all_l > 0"))  # one row per column

    valued = counts.where("number is not null").withColumn("bucket", ordered_bucket(F.col("number")))
    until = Window.partitionBy("input").orderBy("bucket")
    before = valued.groupBy("input", "bucket").agg(F.sum("k").alias("bk"), F.sum("l").alias("bl"))
    before = before.select("input", "bucket", *((F.sum(c).over(until) - F.col(c)).alias(c) for c in ("bk", "bl")))
    inside = Window.partitionBy("input", "bucket").orderBy("number")
    k, l = (F.col(f"b{c}") + F.sum(c).over(inside) for c in "kl")
    steps = valued.join(before, ["input", "bucket"]).select("input", "number", "l", k.alias("upto_k"), l.alias("upto_l")).join(totals, "input")
    gap = F.abs(F.col("upto_k") / F.col("all_k") - F.col("upto_l") / F.col("all_l"))
    outside = F.when((F.col("number") < F.col("low")) | (F.col("number") > F.col("high")), F.col("l")).otherwise(0)
    of_numbers = steps.groupBy("input").agg(F.max(gap).alias("distance"), (F.sum(outside) / F.max("all_l")).alias("unseen_share"))

    shares = F.abs(F.col("k") / F.col("all_k") - F.col("l") / F.col("all_l"))
    new = F.when(F.col("k") == 0, F.col("l")).otherwise(0)
    of_texts = counts.where("text is not null").join(totals, "input").groupBy("input")
    of_texts = of_texts.agg(F.least(F.lit(1.0), F.sum(shares) / 2).alias("distance"), (F.sum(new) / F.max("all_l")).alias("unseen_share"))

    names = known.sparkSession.createDataFrame([(c,) for c in (*numbers, *texts)], "input string")
    return names.join(of_numbers.unionByName(of_texts), "input", "left")
