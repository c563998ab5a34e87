"""Mixes overlapping sources to target sizes by repeating or leaving out documents.

A document may belong to several sources. Documents with the same set of sources are alike to
the planner, so only the total size of each such membership pattern matters. A minimum-cost flow
routes words from patterns to the quotas of their sources: a pattern gives its words once for
free, a second time at cost 1, a third time at cost 2 and so on, so repetition is spread as
thinly as the quotas allow. The flow through a pattern is then turned into documents: all of them
are taken as often as fits, and a seeded choice of them once more, until no other one fits.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.llm.storage import saved, small_table
from wattframe.sources.tables import table_path

MAX_REPEATS = 3
WEIGHTS = (5, 2, 1)

# Takes the documents of at most ``most`` words whose places are above ``after`` and up to ``upto``.
TURN = "struct<after: long, upto: long, most: long>"

SPACED_WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """The number of words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(SPACED_WORDS)), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], most: float = MAX_REPEATS) -> list[float]:
    """Shares the sum of ``sizes`` by weight, no source above ``most`` times its size.

    What a capped source cannot take is shared again among the others, until none is above.
    """
    targets, open_ = [0.0] * len(sizes), list(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def route(patterns: list[tuple[list[int], int]], quotas: list[int], repeats: int = MAX_REPEATS) -> list[int]:
    """Words to take from each pattern (its sources, its size) so that the sources meet their quotas.

    Successive cheapest paths over a network of start, patterns, sources and end.
    """
    start, end = 0, 1 + len(patterns) + len(quotas)
    arcs: list[list[list[int]]] = [[] for _ in range(end + 1)]  # [to, capacity, cost, index of the reverse arc]

    def link(a: int, b: int, capacity: int, cost: int) -> None:
        arcs[a].append([b, capacity, cost, len(arcs[b])])
        arcs[b].append([a, 0, -cost, len(arcs[a]) - 1])

    for p, (members, size) in enumerate(patterns):
        for again in range(repeats):
            link(start, 1 + p, size, again)
        for s in members:
            link(1 + p, 1 + len(patterns) + s, repeats * size, 0)
    for s, quota in enumerate(quotas):
        link(1 + len(patterns) + s, end, quota, 0)

    price = [0] * len(arcs)
    while True:
        cost: list[float] = [float("inf")] * len(arcs)
        came: list[tuple[int, int] | None] = [None] * len(arcs)
        cost[start], heap = 0, [(0, start)]
        while heap:
            so_far, a = heapq.heappop(heap)
            if so_far > cost[a]:
                continue
            for i, (b, capacity, step, _) in enumerate(arcs[a]):
                total = so_far + step + price[a] - price[b]
                if capacity > 0 and total < cost[b]:
                    cost[b], came[b] = total, (a, i)
                    heapq.heappush(heap, (total, b))
        if came[end] is None:
            break
        reached = max(c for c in cost if c < float("inf"))
        price = [p + int(min(c, reached)) for p, c in zip(price, cost)]
        path, at = [], end
        while at != start:
            a, i = came[at]
            path.append((a, i))
            at = a
        flow = min(arcs[a][i][1] for a, i in path)
        for a, i in path:
            arcs[a][i][1] -= flow
            arcs[arcs[a][i][0]][arcs[a][i][3]][1] += flow
    taken = [0] * len(patterns)
    for b, capacity, _, _ in arcs[start]:
        taken[b - 1] -= capacity
    return [t + repeats * size for t, (_, size) in zip(taken, patterns)]


@dataclass
class Mix:
    """How often to take each document: a rule for each membership pattern."""

    rules: DataFrame

    def copies(self, docs: DataFrame, members: Column, order: Column, size: Column) -> DataFrame:
        """``docs`` with ``copies``: how often the mix takes each row, 0 to the most repeats.

        Only the small table of rules is joined; the documents stay where they are.
        """
        keyed = docs.withColumns({"_key": F.to_json(F.struct(F.sort_array(members))), "_order": order, "_size": size})
        rule = self.rules.select(*(F.col(c).alias(f"_{c}") for c in self.rules.columns))
        place = F.col("_order")
        in_turn = F.exists("_turns", lambda t: (t.after.isNull() | (place > t.after)) & (place <= t.upto) & (F.col("_size") <= t.most))
        again = F.array_contains("_also", place) | in_turn & ~F.array_contains("_never", place)
        return (
            keyed.join(F.broadcast(rule), "_key", "left")
            .withColumn("copies", (F.coalesce("_whole", F.lit(0)) + F.coalesce(again, F.lit(False)).cast("int")).cast("int"))
            .drop("_key", "_order", "_size", "_whole", "_also", "_turns", "_never")
        )


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def plan_mix(sized: DataFrame, quotas: dict[str | None, float], repeats: int = MAX_REPEATS) -> Mix:
    """Rules that bring each source near its quota of words.

    ``sized`` has for every document ``members`` (the names of its sources, null allowed as a
    name), ``size`` in words and ``order`` (its place in the seeded order, a long). The driver sees
    one row for each membership pattern. Equal rows share their place, so they are taken together.
    An empty table gives no rules.
    """
    spark = sized.sparkSession
    sized = sized.withColumn("key", F.to_json(F.struct(F.sort_array("members"))))
    found = sized.groupBy("key").agg(F.first("members").alias("members"), F.sum("size").alias("size")).orderBy("key").collect()
    names = list(quotas)
    patterns = [([names.index(m) for m in row.members if m in quotas], row["size"]) for row in found]
    taken = route(patterns, [round(quotas[n]) for n in names], repeats)
    rules = {row.key: {"key": row.key, "whole": 0, "also": [], "turns": [], "never": []} for row in found}
    left = {}
    for row, words in zip(found, taken):
        if row["size"]:
            rules[row.key]["whole"], left[row.key] = divmod(words, row["size"])
    _take_in_order(spark, sized, rules, left)
    return Mix(small_table(spark, list(rules.values()), f"key string, whole int, also array<long>, turns array<{TURN}>, never array<long>"))


def _take_in_order(spark: SparkSession, sized: DataFrame, rules: dict, left: dict) -> None:
    """Takes documents of each pattern until no other one fits.

    Documents of more than a tenth of the words wanted come first, from the longest on: later they
    would find no room. The others follow in seeded order, each one that still fits.
    Each turn leaves out what is longer than the room left, and takes the others up to the first one
    that does not fit any more. Of the room, a turn mostly leaves a small part, so there are few turns.
    """
    # Equal rows have one place and are taken together.
    places = sized.groupBy("key", "order").agg(F.sum("size").alias("words"), F.max("size").alias("size")).where("words > 0")
    places = saved(places.withColumn("bucket", F.shiftright("order", 52)), "places")
    repeated = not places.where("words > size").isEmpty()
    short = {k: n // 10 for k, n in left.items()}
    while open_ := [{"key": k, "room": n, "short": short[k], "also": rules[k]["also"]} for k, n in left.items() if n > short[k]]:
        wanted = F.broadcast(small_table(spark, open_, "key string, room long, short long, also array<long>"))
        long = places.join(wanted, "key").where("words > short and words <= room and not array_contains(also, `order`)")
        best = long.groupBy("key").agg(F.max("words").alias("words"), F.max_by("order", F.struct("words", "order")).alias("order")).collect()
        if not best:
            break
        for row in best:
            rules[row.key]["also"].append(row.order)
            left[row.key] -= row.words

    after: dict[str, int | None] = dict.fromkeys(left)
    while open_ := [{"key": k, "room": min(n, short[k]), "left": n, "after": after[k]} for k, n in left.items() if n > 0]:
        wanted = F.broadcast(small_table(spark, open_, "key string, room long, left long, after long"))
        fitting = places.join(wanted, "key").where("words <= room and (after is null or `order` > after)")
        # Sums by bucket find the bucket in which the limit lies; only its rows are put in order.
        sums = fitting.groupBy("key", "left", "bucket").agg(F.sum("words").alias("words"))
        until = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
        over = F.col("until") > F.col("left")
        found = sums.withColumn("until", until).groupBy("key").agg(
            F.min(F.when(over, F.col("bucket"))).alias("bucket"), F.coalesce(F.max(F.when(~over, F.col("until"))), F.lit(0)).alias("used")
        )
        edges = {row.key: row for row in found.collect()}
        limits = [{"key": k, "bucket": e.bucket, "rest": left[k] - e.used} for k, e in edges.items() if e.bucket is not None]
        last = {}
        if limits:
            inside = fitting.join(F.broadcast(small_table(spark, limits, "key string, bucket long, rest long")), ["key", "bucket"])
            inside = inside.withColumn("until", F.sum("words").over(Window.partitionBy("key").orderBy("order"))).where("until <= rest")
            last = {row.key: row for row in inside.groupBy("key").agg(F.max("order").alias("order"), F.max("until").alias("used")).collect()}
        turns = []
        for row in open_:
            key, edge = row["key"], edges.get(row["key"])
            if edge is None:  # nothing that is left fits
                left[key] = 0
                continue
            end = last.get(key)
            upto = (1 << 63) - 1 if edge.bucket is None else end.order if end else (edge.bucket << 52) - 1
            rules[key]["turns"].append({"after": row["after"], "upto": upto, "most": row["room"]})
            turns.append({**row, "upto": upto})
            after[key] = upto
            left[key] = 0 if edge.bucket is None else row["left"] - edge.used - (end.used if end else 0)
        if repeated and turns:
            # Rows that are short enough one by one, but not together.
            taken = F.broadcast(small_table(spark, turns, "key string, room long, after long, upto long"))
            too_long = "words > room and size <= room and (after is null or `order` > after) and `order` <= upto"
            for row in places.join(taken, "key").where(too_long).select("key", "order").collect():
                rules[row.key]["never"].append(row.order)


def source_targets(sized: DataFrame) -> list[tuple[str | None, int, float]]:
    """(source, its size, its target), sources by code point and null last."""
    sizes = {row.source: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(names))]
    return list(zip(names, (sizes[n] for n in names), capped_targets([sizes[n] for n in names], weights)))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    kept = docs.select("doc_id", "source", word_count().alias("size"), _order(seed).alias("order"), F.array("source").alias("members"))
    return saved(kept, "sized-documents")


def mixture_report(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """How many words of every document the mix takes, with the size and target of its source."""
    sized = _sized(spark.read.parquet(table_path(data_dir, "documents")), seed)
    targets = source_targets(sized)
    mix = plan_mix(sized, {name: target for name, _, target in targets})
    rows = [{"name": n, "source_size": size, "target": target} for n, size, target in targets]
    sources = F.broadcast(small_table(spark, rows, "name string, source_size long, target double"))
    taken = mix.copies(sized, F.col("members"), F.col("order"), F.col("size"))
    return taken.join(sources, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def mixed(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes them."""
    sized = _sized(docs, seed)
    mix = plan_mix(sized, {name: target for name, _, target in source_targets(sized)})
    taken = mix.copies(docs, F.array("source"), _order(seed), word_count()).where("copies > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")
