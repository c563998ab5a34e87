"""Links documents whose sets of word n-grams overlap enough: a Jaccard join by token combinations.

Texts with the same set of n-grams form one class, and only classes are compared. Below, the
tokens of a class are its n-grams, and all sets are ordered alike, from rare tokens to frequent
ones. Two sets above the threshold differ in so few tokens that their beginnings must agree:

1. A class whose first tokens occur in no other class has no partner. To see this, it is enough
   to count a fixed part of all tokens, chosen by hash. Most documents drop out here.
2. For the others the prefix is extended until it must hold two neighbouring tokens that both
   sets share next to each other. Rare tokens are indexed singly. Frequent ones, which single
   out nothing, are indexed as combinations of two neighbours.
3. In each index entry, all classes are compared with the most typical one. That joins large
   groups of near copies without listing their pairs.
4. Pairs of an entry that are still in different components are compared if the counts of their
   tokens in a few cells allow enough overlap. Near copies share hundreds of entries, so each
   class also gets a few signature entries, drawn by hash from its own. Two classes that agree in
   a signature are paired there and nowhere else.

All comparisons are exact, on whole sets. No step drops or caps entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.components import connected_components
from wattframe.llm.storage import saved
from wattframe.llm.words import WordHasher, text_bytes, windows
from wattframe.sources.tables import table_path

# From so many classes on, a token counts as frequent.
FREQUENT = 64
# Cells in which the tokens of a set, and the ids of documents, are counted.
CELLS = 128
CELLS_OF_IDS = 1 << 20
# Signature entries of each class: pairs with much in common are listed once, not in each entry.
SIGNATURES = 8


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct n-grams of a text; a text with fewer words is one n-gram."""
    return np.unique(windows(words, min(size, len(words)))) if len(words) else words


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _read_sets(docs: DataFrame, size: int, part: float | None) -> DataFrame:
    """The n-gram set of each document: its size ``n``, a 128-bit key (``k1``, ``k2``) and tokens.

    ``part``: only tokens in this part of the hash range; None: all, with their counts by cell.
    """
    hasher = WordHasher.between_spaces()
    limit = None if part is None else np.uint64(int(part * 2**64))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):  # keeps the arrays of one output batch small
                rows = batch.slice(start, 500)
                sets = [shingle_set(hasher(text), size) for text in text_bytes(rows.column(1))]
                keys = np.array([divmod(xxhash.xxh3_128_intdigest(s.tobytes()), 1 << 64) for s in sets], np.uint64).view(np.int64)
                columns = [rows.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1])]
                if limit is None:
                    cells = [np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=CELLS).astype(np.int32) for s in sets]
                    columns += [_lists([s.view(np.int64) for s in sets], pa.int64()), _lists(cells, pa.int32())]
                else:  # a sorted set begins with the tokens of the part
                    columns.append(_lists([s[: np.searchsorted(s, limit)].view(np.int64) for s in sets], pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n", "k1", "k2", "tokens"] + ["cells"] * (part is None)
    kind = docs.schema["doc_id"].dataType.simpleString()
    cells = ", cells array<int>" if part is None else ""
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, n long, k1 long, k2 long, tokens array<long>{cells}")


def _slack(n: Column, percent: int) -> Column:
    """The most tokens of a set of ``n`` that a partner can lack."""
    return F.floor(n * (100 - percent) / 100).cast("long")


def _alone(tokens: DataFrame, owner: str) -> DataFrame:
    """How many tokens of each ``owner`` belong to no other one (those with none are missing)."""
    owners = tokens.groupBy("token").agg(F.min(owner).alias(owner), F.max(owner).alias("last"))
    return owners.where(F.col(owner) == F.col("last")).groupBy(owner).agg(F.count("*").alias("alone"))


def _open_classes(sets: DataFrame, percent: int) -> DataFrame:
    """Classes that may have a partner, with their smallest ``doc_id``."""
    classes = sets.where("n > 0").groupBy("k1", "k2", "n").agg(F.min("doc_id").alias("doc_id"))
    alone = _alone(sets.select("k1", F.explode("tokens").alias("token")), "k1")
    few = F.coalesce("alone", F.lit(0)) <= _slack(F.col("n"), percent)
    return classes.join(alone, "k1", "left").where(few).select("k1", "k2", "doc_id")


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts with a ``doc_id`` in ``wanted``."""
    # A coarse filter keeps most other texts out of the join's shuffle. It has CELLS_OF_IDS rows at most.
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS_OF_IDS)).alias("cell")
    likely = docs.select("doc_id", "text", cell).join(F.broadcast(wanted.select(cell).distinct()), "cell", "left_semi")
    ids = wanted.select(F.col("doc_id").alias("wanted")).distinct()
    return likely.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")


def _index(nodes: DataFrame, percent: int) -> DataFrame:
    """Index entries ``key``, ``node``, ``alone`` (how many tokens of the node occur nowhere else)."""
    tokens = nodes.select("node", "n", F.explode("tokens").alias("token"))
    shared = saved(tokens.groupBy("token").agg(F.count("*").alias("count")).where("count > 1"), "shared-tokens")
    ranked = tokens.join(shared, "token").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("t"))
    ranked = ranked.withColumn("alone", F.col("n") - F.size("t")).where(F.col("alone") <= _slack(F.col("n"), percent))
    reach = 2 * F.col("n") * (100 - percent)
    ranked = ranked.withColumn("all", F.col("t")).withColumn("t", F.slice("t", 1, F.greatest(F.lit(0), F.floor(reach / 100) + 2 - F.col("alone")).cast("int")))
    rare = F.filter("t", lambda t: t["count"] < FREQUENT)
    often = F.filter("t", lambda t: t["count"] >= FREQUENT)
    neighbours = F.zip_with(often, F.slice(often, 2, F.greatest(F.size(often), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a.token, b.token)))
    # Small sets can link without two neighbours in common, as "x y" and "x z y" do at 60 %.
    small = F.when(F.col("n") * (2 * percent - 100) <= 100, F.transform("all", lambda t: t.token)).otherwise(F.array().cast("array<long>"))
    keys = F.array_distinct(F.concat(F.transform(rare, lambda t: t.token), F.filter(neighbours, lambda k: k.isNotNull()), small))
    return ranked.select(F.explode(keys).alias("key"), "node", "alone")


def _linked(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets overlap enough."""
    left = nodes.select(F.col("node").alias("a"), F.col("tokens").alias("ta"))
    right = nodes.select(F.col("node").alias("b"), F.col("tokens").alias("tb"))
    both = F.size(F.array_intersect("ta", "tb"))
    enough = 100 * both >= percent * (F.size("ta") + F.size("tb") - both)
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def _apart(entries: DataFrame, nodes: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs with a common index entry that are not connected yet and may overlap enough."""
    known = entries.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_keys = known.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    rows = saved(known.join(open_keys.select("key"), "key").select("key", "node", "component", "alone"), "open-entries")
    drawn = [F.min(F.xxhash64("key", F.lit(i))).alias(f"s{i}") for i in range(SIGNATURES)]
    members = rows.groupBy("node").agg(F.min("component").alias("component"), F.min("alone").alias("alone"), *drawn)
    members = saved(members.join(nodes.select("node", "n", "cells"), "node"), "open-members")
    signatures = F.array(*(F.struct(F.lit(i).alias("turn"), F.col(f"s{i}").alias("key")) for i in range(SIGNATURES)))
    listed = members.select("node", F.explode(signatures).alias("s")).select("s.turn", "s.key", "node")
    rows = listed.unionByName(rows.select(F.lit(SIGNATURES).alias("turn"), "key", "node")).join(members, "node")
    a, b = (rows.select("turn", "key", *(F.col(c).alias(f"{c}_{side}") for c in members.columns)) for side in "ab")
    # A pair belongs to its first common signature, or to all its entries if it has none.
    unlisted = [(a.turn <= i) | (F.col(f"s{i}_a") != F.col(f"s{i}_b")) for i in range(SIGNATURES)]
    total = F.col("n_a") + F.col("n_b")
    most = F.least(F.col("n_a") - F.col("alone_a"), F.col("n_b") - F.col("alone_b"))
    apart = F.aggregate(F.zip_with("cells_a", "cells_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    may_link = (
        (F.col("node_a") < F.col("node_b"))
        & (F.col("component_a") != F.col("component_b"))
        & reduce(and_, unlisted)
        & (100 * most >= percent * (total - most))
        & (apart * (100 + percent) <= (100 - percent) * total)
    )
    return a.join(b, (a.turn == b.turn) & (a.key == b.key) & may_link).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents link when their sets of ``words``-word shingles share at least ``percent`` %
    of their union; ``component_id`` is the smallest ``doc_id`` that links lead to. Words stand
    between white space, A-Z count as a-z. A text of fewer words is one shingle. Null and blank
    texts have no shingles and link with nothing, not even each other. Repeated rows and repeated ids are
    fine; more columns are ignored.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    sets = saved(_read_sets(docs, words, (100 - percent) / 100 + 0.1), "shingle-sets")
    wanted = saved(_open_classes(sets, percent), "open-classes")
    texts = _texts_of(docs, wanted)
    whole = _read_sets(texts, words, None).drop("doc_id").join(wanted.select("k1", "k2"), ["k1", "k2"], "left_semi")
    nodes = saved(whole.dropDuplicates(["k1", "k2"]).withColumn("node", F.monotonically_increasing_id()), "open-sets")
    # Now with all tokens, and only against each other: this settles most of the rest.
    alone = _alone(nodes.select("node", F.explode("tokens").alias("token")), "node")
    few = F.coalesce("alone", F.lit(0)) <= _slack(F.col("n"), percent)
    nodes = saved(nodes.join(alone, "node", "left").where(few).drop("alone"), "open-sets")

    entries = saved(_index(nodes, percent), "index")
    typical = entries.groupBy("key").agg(F.min(F.struct("alone", "node")).alias("best"), F.count("*").alias("n")).where("n > 1")
    entries = saved(entries.join(typical.select("key", F.col("best.node").alias("centre")), "key"), "index")
    stars = entries.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    links = saved(_linked(stars, nodes, percent), "similar")
    labels = connected_components(links)
    more = saved(_linked(_apart(entries, nodes, labels, percent), nodes, percent), "similar")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    classes = sets.where("n > 0").groupBy("k1", "k2").agg(F.min("doc_id").alias("first"))
    joined = classes.join(nodes.select("k1", "k2", "node").join(labels, "node"), ["k1", "k2"])
    smallest = joined.groupBy("component").agg(F.min("first").alias("smallest"))
    merged = joined.select("k1", "k2", "component").join(smallest, "component").drop("component")
    known = classes.join(merged, ["k1", "k2"], "left").select("k1", "k2", F.coalesce("smallest", "first").alias("component_id"))
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sets.join(saved(known, "components"), ["k1", "k2"], "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return similar_groups(spark.read.parquet(table_path(data_dir, "documents")), words=3, percent=90)
