"""Join helpers.

Join strategy is left to Spark wherever a side's size depends on the data: the planner
broadcasts a side whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
and adaptive execution re-plans from the real shuffle sizes
(``spark.sql.adaptive.autoBroadcastJoinThreshold``), falling back to a sort-merge or
shuffled-hash join beyond it and splitting skewed partitions. An explicit broadcast is
used only for sides whose row count is bounded by construction, such as a one-row
aggregate or a top-k list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ONE = "_one_row"


def one_row(aggregate: DataFrame) -> DataFrame:
    """Marks a global aggregate (exactly one row) for joining onto every row."""
    return aggregate.withColumn(_ONE, F.lit(1))


def with_one_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row frame from :func:`one_row` to every row of ``df``.

    An equi-join on a constant key with the single row broadcast: a hash lookup per row,
    no shuffle of ``df``.
    """
    return df.withColumn(_ONE, F.lit(1)).join(F.broadcast(row), _ONE, "inner").drop(_ONE)
