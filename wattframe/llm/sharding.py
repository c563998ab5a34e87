"""Shards of equal size that keep linked documents together: balanced label propagation.

Documents with the same link belong together. They start in arbitrary shards; in every round
each group prefers the shard that already holds most of it and has room for the rest, and its
documents move there, as far as the shard's quota goes. A group larger than a shard fills one
after another. Documents without links then level the shards: the largest are dealt to the
emptiest shard, the others fill up exactly what is left. Where there are too few of them, shards
that hold too much give up whole groups, which fill the rest with them; only groups at the edge
of a shard are split.

All steps are DataFrame operations on a narrow table of sizes and links. The driver only sees
sums for each shard, and the few thousand documents that are large beside a shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.llm.storage import saved, small_table
from wattframe.sources.tables import table_path

SHARDS = 24
ROUNDS = 12
# Movers are admitted by buckets of a hash, so a quota is used up to about one bucket.
BUCKETS = 1024
# While groups move, shards can hold this much more than an equal part of them: full shards could not swap.
SLACK = 1.15
# A shard with no more than this part of its size left counts as full.
FULL = 0.01
# Documents above this part of a shard are placed one by one; there are at most 1000 * shards.
LARGE = 1000
# The running sum over small documents, and the numbering of a shard's rows, go by such buckets.
FILL_BUCKETS = 4096


def _spread(buckets: int, *columns) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def _by_shard(values: list[float], shard: Column) -> Column:
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), shard + 1)


def _sums(rows: DataFrame, shards: int) -> list[int]:
    found = {r.shard: r.total for r in rows.groupBy("shard").agg(F.sum("size").alias("total")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _propagate(linked: DataFrame, capacity: float, shards: int, rounds: int) -> DataFrame:
    """Moves the documents of each group towards the shard that holds most of it."""
    for turn in range(rounds):
        room = [capacity - load for load in _sums(linked, shards)]
        held = linked.groupBy("link", "link_size", "shard").agg(F.sum("size").alias("held"))
        # A group smaller than a shard looks for one with room for all of it.
        free = _by_shard(room, F.col("shard"))
        fits = free + F.col("held") >= F.col("link_size")
        best = F.struct(fits, F.when(fits | (free > FULL * capacity), F.col("held")).otherwise(-1), _spread(1 << 20, "link", "shard"), "shard")
        choice = held.groupBy("link").agg(F.max(best).alias("best"))
        choice = choice.select("link", F.col("best.shard").alias("goal"), F.col("best.col1").alias("whole"))
        together = _spread(BUCKETS, F.lit(turn), "link")
        movers = linked.join(choice, "link").withColumn(
            "bucket", F.when(F.col("whole"), together).otherwise(_spread(BUCKETS, F.lit(turn), "row"))
        )
        # What a large group has packed into a full shard stays there.
        leaves = (F.col("goal") != F.col("shard")) & (F.col("whole") | (_by_shard(room, F.col("shard")) > FULL * capacity))
        movers = movers.withColumn("leaves", leaves)
        asked = movers.where("leaves").groupBy("goal", "bucket").agg(F.sum("size").alias("size")).collect()
        if not asked:
            break
        quota = [0] * shards  # the first bucket that is not admitted any more
        for goal in range(shards):
            wish = {r.bucket: r["size"] for r in asked if r.goal == goal}
            for bucket in range(BUCKETS):
                room[goal] -= wish.get(bucket, 0)
                if room[goal] < 0:
                    break
                quota[goal] = bucket + 1
        if not any(r.bucket < quota[r.goal] for r in asked):
            break
        admitted = F.col("bucket") < _by_shard(quota, F.col("goal"))
        moved = movers.withColumn("shard", F.when(admitted & F.col("leaves"), F.col("goal")).otherwise(F.col("shard")))
        linked = saved(moved.select(linked.columns), "shard-labels")
    return linked


def _deal_large(rows: DataFrame, loads: list[float], shards: int) -> DataFrame:
    """Gives the largest documents, one by one, to the shard with the least."""
    heap = [(load, s) for s, load in enumerate(loads)]
    heapq.heapify(heap)
    placed = []
    for r in sorted(rows.select("row", "size").collect(), key=lambda r: (-r["size"], r.row)):
        load, shard = heapq.heappop(heap)
        placed.append({"row": r.row, "shard": shard})
        loads[shard] = load + r["size"]
        heapq.heappush(heap, (loads[shard], shard))
    places = small_table(rows.sparkSession, placed, "row long, shard int")
    return rows.drop("shard").join(places, "row")


def _give_up(linked: DataFrame, loads: list[float], capacity: float, shards: int) -> tuple[DataFrame, DataFrame]:
    """(kept, given up) rows of the groups, so that no shard holds more than its share.

    ``unit`` is what stays together: a group, or a single row of a group that is large beside a shard.
    """
    unit = F.when(F.col("link_size") * 100 <= capacity, F.xxhash64("link")).otherwise(F.col("row"))
    rows = linked.withColumn("unit", unit).withColumn("bucket", _spread(BUCKETS, F.lit("unit"), "unit"))
    over = [s for s, load in enumerate(loads) if load > capacity]
    cuts = [0] * shards  # the first bucket that a shard keeps
    if over:
        held = {(r.shard, r.bucket): r.total for r in rows.where(F.col("shard").isin(over)).groupBy("shard", "bucket").agg(F.sum("size").alias("total")).collect()}
        for s in over:
            while loads[s] > capacity and cuts[s] < BUCKETS:
                loads[s] -= held.get((s, cuts[s]), 0)
                cuts[s] += 1
    keeps = F.col("bucket") >= _by_shard(cuts, F.col("shard"))
    return rows.where(keeps), rows.where(~keeps)


def _fill(rows: DataFrame, loads: list[float], capacity: float) -> DataFrame:
    """Lays documents end to end, each ``unit`` in one piece, and cuts the line where each shard is full."""
    bucket = _spread(FILL_BUCKETS, "unit").alias("bucket")
    sums = rows.groupBy(bucket).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.orderBy("bucket")) - F.col("size")
    offsets = sums.select("bucket", before.alias("before"))
    inside = F.sum("size").over(Window.partitionBy("bucket").orderBy("unit", "row")) - F.col("size") / 2
    ends, end = [], 0.0
    for load in loads:
        end += max(0.0, capacity - load)
        ends.append(end)
    shard = F.size(F.filter(F.array(*map(F.lit, ends[:-1])), lambda e: F.col("middle") > e))
    placed = rows.drop("shard").withColumn("bucket", bucket).join(F.broadcast(offsets), "bucket")
    return placed.withColumn("middle", F.col("before") + inside).withColumn("shard", shard).drop("bucket", "before", "middle")


def balanced_shards(rows: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place in the shard, gapless from 0).

    ``rows`` has ``size`` (a long, not null) and ``link``: rows with the same link should share a
    shard, null links nothing. Shards end up with nearly the same total size. Every row is
    placed, equal rows each on their own; an empty table gives an empty result. The columns
    ``row``, ``link_size``, ``unit``, ``bucket``, ``shard`` and ``slot`` are the operator's own.
    """
    names = rows.columns
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "sizes")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("total")).first().total
    capacity = total / shards
    groups = rows.where("link is not null").groupBy("link").agg(F.sum("size").alias("link_size"), F.count("*").alias("n"))
    groups = saved(groups.where("n > 1").drop("n"), "links")
    start = rows.withColumn("shard", _spread(shards, "row"))
    linked = saved(start.join(groups, "link").select(*start.columns, "link_size"), "shard-labels")
    quota = max(capacity, SLACK * sum(_sums(linked, shards)) / shards)
    linked = _propagate(linked, quota, shards, rounds)
    single = start.join(groups.select("link"), "link", "left_anti")
    loads = [float(load) for load in _sums(linked, shards)]
    large = F.col("size") * LARGE > capacity
    dealt = _deal_large(single.where(large), loads, shards)
    linked, spare = _give_up(linked, loads, capacity, shards)
    columns = [*names, "row", "shard"]
    small = single.where(~large).withColumn("unit", F.col("row")).unionByName(spare.select(*columns, "unit"))
    filled = _fill(small, loads, capacity)
    placed = saved(linked.select(columns).unionByName(dealt.select(columns)).unionByName(filled.select(columns)), "shards")
    return _number(placed).select(*names, "shard", "slot")


def _number(placed: DataFrame) -> DataFrame:
    """Numbers the rows of each shard without gathering a shard in one task."""
    placed = placed.withColumn("bucket", _spread(FILL_BUCKETS, "row"))
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    first = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    offsets = counts.select("shard", "bucket", first.alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("row")) - 1
    return placed.withColumn("place", place).join(offsets, ["shard", "bucket"]).withColumn("slot", F.col("first") + F.col("place"))


def sized_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, stored ``size`` (UTF-8 bytes and 8 more), ``text_crc32`` and ``link`` (equal texts).

    A null text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("link"),
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, copies of a text together."""
    return shard_documents(spark.read.parquet(table_path(data_dir, "documents")))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document; ``law`` says that sizes in bytes are near equal."""
    return balanced_shards(sized_texts(docs), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
