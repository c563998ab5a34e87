"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every end of a link; ``links`` has the long columns ``a`` and ``b``.

    Every round merges each node into the first of its neighbours in an order that is drawn anew,
    so the graph shrinks by a constant factor a round, also where it is one long chain or one
    large star. The component is one of its nodes. Nodes without links do not appear.
    """
    edges = saved(links.where("a != b").select("a", "b").distinct(), "links")
    labels = saved(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node")), "labels")
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        draw = F.struct(F.xxhash64("b", F.lit(turn)).alias("draw"), F.col("b").alias("goal"))
        best = both.groupBy("a").agg(F.min(draw).alias("best"))
        stays = F.xxhash64("a", F.lit(turn)) < F.col("best.draw")
        merged = saved(best.where(~stays).select(F.col("a").alias("old"), F.col("best.goal").alias("new")), "merged")

        def renamed(df: DataFrame, column: str) -> DataFrame:
            new = merged.select(F.col("old").alias(column), "new")
            return df.join(new, column, "left").withColumn(column, F.coalesce("new", column)).drop("new")

        labels = saved(renamed(labels, "component"), "labels")
        edges = saved(renamed(renamed(edges, "a"), "b").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        turn += 1
    return labels
