"""Exact top-k search by inner product with MaxScore pruning.

A vector is a document whose terms are its dimensions, a component is the term's weight, and
the values of one dimension over a block of vectors are the term's posting list. The search
runs in cells of one block of vectors and one block of queries:

1. Each term's bound is the most that it can add to the query's score in this block.
2. Terms are split by bound. The non-essential ones together cannot lift a vector to the
   current k-th best score, so a vector must earn something from the essential ones.
3. The essential postings are traversed. Only vectors that could still reach the k-th best
   score with all that the other terms can add are probed in those.

Every cell returns its k best for each query, and a merge keeps the k best of all cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.llm.storage import saved
from wattframe.sources.tables import table_path

# Vectors and queries in a cell on average; they bound a task's memory.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024

_EXACT = float(1 << 53)


def whole_weights(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``weights``: floor(scale * x) of every component, as integers.

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return vectors.where(F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("weights")
    )


def best_in_block(postings: np.ndarray, extremes, ids: np.ndarray, query: np.ndarray, own: int, k: int):
    """(positions, scores) of the k best vectors of a block; ties go to the smaller id.

    ``postings`` has a row for each term and a column for each vector, ``extremes`` the least
    and the greatest weight of each term. The column ``own``, the query itself, takes no part
    (-1: it is not in this block).
    """
    gains = np.maximum(query * extremes[0], query * extremes[1])
    order = np.argsort(-np.abs(gains), kind="stable")
    # A first guess of the k-th best score: the k best by the strongest terms, scored in full.
    strongest = order[: max(1, len(order) // 4)]
    partial = query[strongest] @ postings[strongest]
    if own >= 0:
        partial[own] = -np.inf
    others = len(partial) - (own >= 0)
    if others <= 0:
        return np.zeros(0, np.int64), np.zeros(0)
    k = min(k, others)
    sample = np.argpartition(-partial, k - 1)[:k]
    floor = (query @ postings[:, sample]).min()
    # Non-essential: the longest tail of terms whose joint gain stays below that score.
    tail = np.cumsum(gains[order][::-1])[::-1]
    essential = max(len(strongest), int((np.maximum.accumulate(tail[::-1])[::-1] >= floor).sum()))
    head, rest = order[len(strongest) : essential], order[essential:]
    partial += query[head] @ postings[head]
    left = np.flatnonzero(partial + gains[rest].sum() >= floor)
    scores = partial[left] + query[rest] @ postings[np.ix_(rest, left)]
    best = np.lexsort((ids[left], -scores))[:k]
    return left[best], scores[best]


def _matrix(weights: pd.Series, width: int) -> np.ndarray:
    """Vectors as columns; shorter ones are filled up with zeros (a missing term weighs nothing)."""
    out = np.zeros((width, len(weights)), np.int64)
    for i, w in enumerate(weights):
        out[: len(w), i] = w
    return out


def top_matches(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, itself left out.

    ``vectors`` has ``vec_id`` and integer ``weights``; ``is_query`` is a condition on it. The
    result has ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. There are fewer rows for a query where there are fewer other vectors, and none
    for an empty table. Every row counts as a vector of its own, also where ids repeat.
    """
    rows = saved(vectors.withColumn("row", F.monotonically_increasing_id()), "vectors")
    queries = rows.where(is_query)
    blocks = rows.count() // BLOCK_VECTORS + 1
    query_blocks = queries.count() // BLOCK_QUERIES + 1

    def block(n: int, seed: int):
        return F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    right = rows.withColumn("block", block(blocks, 1)).withColumn("query_block", every(query_blocks))
    left = queries.withColumn("query_block", block(query_blocks, 2)).withColumn("block", every(blocks))

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(stored):
            width = max(asked.weights.map(len).max(), stored.weights.map(len).max(), 1)
            ask, have = _matrix(asked.weights, width), _matrix(stored.weights, width)
            # Floats hold these sums exactly unless weights are huge.
            if float(np.abs(ask).max()) * float(np.abs(have).max()) * width < _EXACT:
                ask, have = ask.astype(float), have.astype(float)
            extremes = have.min(1), have.max(1)
            ids, at = stored.vec_id.to_numpy(), {r: i for i, r in enumerate(stored.row)}
            for i, (query_id, row) in enumerate(zip(asked.vec_id, asked.row)):
                if have.dtype == float:
                    best, scores = best_in_block(have, extremes, ids, ask[:, i], at.get(row, -1), k)
                else:
                    scores = ask[:, i] @ have
                    best = np.lexsort((ids, -scores))
                    best = best[best != at.get(row, -1)][:k]
                    scores = scores[best]
                found.append(
                    pd.DataFrame({"query_row": row, "query_id": query_id, "vec_id": ids[best], "score": scores.astype(np.int64)})
                )
        names = ["query_row", "query_id", "vec_id", "score"]
        return pd.concat(found) if found else pd.DataFrame({n: pd.Series(dtype="int64") for n in names})

    cells = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block"))
    merged = cells.applyInPandas(search, "query_row long, query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        merged.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors for every twentieth vector of ``embeddings``."""
    vectors = whole_weights(spark.read.parquet(table_path(data_dir, "embeddings")))
    return top_matches(vectors, F.col("vec_id") % 20 == 0, k=20)
