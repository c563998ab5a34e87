"""Phrases that occur far more often than their parts suggest, read from truncated suffix trees.

A phrase's count is the number of suffixes of the text that begin with it, so the counts of all
phrases of up to three words stand in the tree of all suffixes, cut off after three words. That tree
does not fit in memory, but it falls apart into subtrees by its first words, the prefixes:

1. One pass counts the prefixes of one word, another those of two. A suffix is cut off where its
   prefix becomes too rare for a phrase.
2. Every suffix goes to the group of its prefix: the first word, or, where more suffixes begin with
   that word than one group may hold, the first two or three words. There are as many groups
   as the suffixes need, so each fits in memory whatever the size of the corpus.
3. Each group builds its subtrees on its own: it sorts its suffixes, and the counts are the totals
   of the leaves below each node.

Equal suffixes are counted where they are read, before any of them moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.llm.storage import saved
from wattframe.llm.words import WordHasher, mix, text_bytes
from wattframe.sources.tables import table_path

MIN_COUNT = 10
# A phrase is dropped if a longer one makes up this share of it, in percent.
COVERED = 50
TOP = 2000
# Suffixes that one group of subtrees may hold (about 50 bytes each).
BUDGET = 1_000_000
# Words handled at a time where texts are read; their numbers must fit in 21 bits.
CHUNK = 1_000_000
# Bits of the table that tells frequent prefixes from rare ones (2 MB). A rare prefix that shares its
# bit with a frequent one is counted for nothing; results do not depend on it.
FILTER_BITS = 1 << 24

BREAKS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"


def _flags(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(characters)] = True
    return flags


@dataclass
class Words:
    """Words of one language in text order: their hashes, pieces, and bounds within their texts."""

    texts: list
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    piece: np.ndarray

    def spelled(self, i: int) -> str:
        """A word as text, with A-Z in lower case."""
        return self.texts[self.text[i]][self.start[i] : self.end[i]].tobytes().lower().decode()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words, int]]:
    """The words of the texts by language, about CHUNK at a time: (language, words, number of words to count).

    Up to two more words follow the counted ones, as context.
    """
    is_break = _flags(BREAKS)
    is_word = ~(is_break | _flags(BLANKS))
    hasher = WordHasher(is_word)
    for batch in batches:
        texts = list(text_bytes(batch.column(1)))
        found: dict[str, list[tuple]] = {}
        pieces = size = 0
        for number, (lang, text) in enumerate(zip(batch.column(0).to_pylist(), texts)):
            edges = np.flatnonzero(np.diff(is_word[text], prepend=False, append=False))
            starts, breaks = edges[::2], np.flatnonzero(is_break[text])
            piece = pieces + np.searchsorted(breaks, starts)
            pieces += len(breaks) + 1
            size += len(starts)
            found.setdefault(lang, []).append((np.full(len(starts), number), starts, edges[1::2], hasher(text), piece))
            if size >= CHUNK or number == len(texts) - 1:
                for lang, parts in found.items():
                    columns = [np.concatenate(c) for c in zip(*parts)]
                    for i in range(0, len(columns[0]), CHUNK):
                        yield lang, Words(texts, *(c[i : i + CHUNK + 2] for c in columns)), min(CHUNK, len(columns[0]) - i)
                found, size = {}, 0


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 32-bit key for each pair of words; pairs can share one."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second) >> np.uint64(32)


@dataclass
class Prefixes:
    """Which prefixes occur often enough for a phrase, and which fill more than a group."""

    bits: np.ndarray
    heavy: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, min_count: int, budget: int) -> Prefixes:
        """From a table of ``key`` and ``n``. The driver gets a table of fixed size and the keys beyond
        ``budget``, of which there are fewer than groups."""
        place = F.col("key").bitwiseAND(FILTER_BITS - 1)
        bit = F.expr("shiftleft(1L, cast(key & 63 AS int))")
        often = counts.where(F.col("n") >= min_count).groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
        rows = often.toArrow()
        bits = np.zeros(FILTER_BITS // 64, np.int64)
        bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
        heavy = counts.where(F.col("n") > budget).select("key").distinct().toArrow()["key"]
        return cls(bits.view(np.uint64), np.sort(heavy.to_numpy().view(np.uint64)))

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(FILTER_BITS - 1)
        return (self.bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1

    def beyond_budget(self, keys: np.ndarray) -> np.ndarray:
        return np.isin(keys, self.heavy)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64, copy=False).view(np.int64))


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``key`` (its hash) and ``n`` for every word of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, size in _read(batches):
            keys, at, n = np.unique(words.hash[:size], return_index=True, return_counts=True)
            spelled = pa.array([words.spelled(i) for i in at], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), spelled, _signed(keys), pa.array(n)], ["lang", "word", "key", "n"])

    return docs.mapInArrow(count, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def pair_counts(docs: DataFrame, words: Prefixes) -> DataFrame:
    """``key`` and ``n`` for the pairs of frequent words; pairs that share a key are counted together."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, size in _read(batches):
            often = shared.value.frequent(words.hash)
            here = np.flatnonzero(often[:-1] & often[1:] & (words.piece[:-1] == words.piece[1:]))
            here = here[here < size]
            keys, n = np.unique(_pair_keys(words.hash[here], words.hash[here + 1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(keys), pa.array(n)], ["key", "n"])

    return docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def suffixes(docs: DataFrame, words: Prefixes, pairs: Prefixes, groups: int) -> DataFrame:
    """Every suffix that begins with a frequent pair, as ``w1``, ``w2``, ``w3`` (0: cut off) with its count ``n`` and group."""
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = shared.value
        for lang, read, size in _read(batches):
            unique, number = np.unique(read.hash, return_inverse=True)
            number = number.astype(np.uint64) + np.uint64(1)
            follows = np.zeros(len(number) + 1, np.uint64)  # the next word, or 0 where the pair is no phrase
            often = words.frequent(read.hash)
            here = np.flatnonzero(often[:-1] & often[1:] & (read.piece[:-1] == read.piece[1:]))
            here = here[pairs.frequent(_pair_keys(read.hash[here], read.hash[here + 1]))]
            follows[here] = number[here + 1]
            first = here[here < size]
            third = np.where(follows[first + 1] > 0, follows[first + 1], np.uint64(0))
            leaves, n = np.unique(number[first] << np.uint64(42) | follows[first] << np.uint64(21) | third, return_counts=True)
            low = np.uint64((1 << 21) - 1)
            w1, w2 = unique[(leaves >> np.uint64(42)).astype(np.int64) - 1], unique[(leaves >> np.uint64(21) & low).astype(np.int64) - 1]
            third = leaves & low
            w3 = np.where(third > 0, unique[third.astype(np.int64) - 1], np.uint64(0))
            prefix = mix(w1 + np.uint64(1))
            long = words.beyond_budget(w1)
            prefix[long] = mix(prefix[long] + w2[long])
            longer = long & pairs.beyond_budget(_pair_keys(w1, w2))
            prefix[longer] = mix(prefix[longer] + w3[longer])
            yield pa.RecordBatch.from_arrays(
                [pa.array((prefix % np.uint64(groups)).astype(np.int32)), pa.array([lang] * len(n), pa.string()), _signed(w1), _signed(w2), _signed(w3), pa.array(n)],
                ["group", "lang", "w1", "w2", "w3", "n"],
            )

    return docs.mapInArrow(count, "group int, lang string, w1 long, w2 long, w3 long, n long")


def subtree_counts(leaves: pa.Table) -> pa.Table:
    """The nodes at depth two and three above one group's leaves, with the totals of the leaves below each."""
    tree = leaves.sort_by([(c, "ascending") for c in ("lang", "w1", "w2", "w3")]).combine_chunks()
    langs = tree["lang"].chunk(0).dictionary_encode()
    path = np.stack([langs.indices.to_numpy(), *(tree[c].to_numpy() for c in ("w1", "w2", "w3"))])
    n, nodes = tree["n"].to_numpy(), []
    new = np.ones(len(n), bool)
    new[1:] = (path[:3, 1:] != path[:3, :-1]).any(0)
    for depth in (2, 3):
        if depth == 3:
            new[1:] |= path[3, 1:] != path[3, :-1]
        first = np.flatnonzero(new)
        totals = np.add.reduceat(n, first)
        third = path[3, first] if depth == 3 else np.zeros(len(first), np.int64)
        kept = third != 0 if depth == 3 else np.ones(len(first), bool)
        nodes.append((first[kept], third[kept], totals[kept]))
    first, third, totals = (np.concatenate(c) for c in zip(*nodes))
    return pa.table({"lang": langs.dictionary.take(pa.array(path[0, first])), "w1": path[1, first], "w2": path[2, first], "w3": third, "n": totals})


def phrase_counts(docs: DataFrame, counts: DataFrame, min_count: int, budget: int) -> DataFrame:
    """``lang``, ``w1``, ``w2``, ``w3`` (0 in pairs) and ``a`` for every phrase that occurs ``min_count`` times."""
    words = Prefixes.of(counts, min_count, budget)
    pairs = Prefixes.of(saved(pair_counts(docs, words).where(F.col("n") >= min_count), "pairs"), min_count, budget)
    total = counts.agg(F.sum("n")).first()[0] or 0
    groups = -(-total // budget) + 1
    leaves = suffixes(docs, words, pairs, groups).groupBy("group")
    nodes = leaves.applyInArrow(subtree_counts, "lang string, w1 long, w2 long, w3 long, n long")
    # A pair that fills more than a group has a part of its total in each of several groups.
    return nodes.groupBy("lang", "w1", "w2", "w3").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)


def _score(left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), in integers of up to 38 digits."""
    a, b, c = (f"cast({x} AS decimal(18,0))" for x in ("a", left, right))
    return F.expr(f"({a} * {a} * 1000000) div ({b} * {c})")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, budget: int = BUDGET) -> DataFrame:
    """The phrases of two and three words of every language whose words most belong together.

    ``docs`` has ``text`` and ``lang``. Words are separated by spaces and tabs, and phrases do not
    reach across punctuation or line ends; A-Z count as a-z. ``n`` is the number of words of the
    language, ``a`` the number of times a phrase occurs, at least ``min_count``; ``l`` and ``r`` are
    those of its two parts where it is cut in the way that gives the lowest ``score``, a million times
    a * a / (l * r). A pair is left out if a longer phrase makes up half of it or more. ``rank``
    counts each language's phrases from 1 to ``top``, from the highest score on; ties go to the more
    frequent phrase, then to the first in byte order. Null texts are empty, null languages are
    ``und``, repeated rows count each time, other columns are ignored, and no words give no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = saved(word_counts(docs), "words")
    phrases = saved(phrase_counts(docs, counts, min_count, budget), "phrases")
    words = counts.where(F.col("n") >= min_count).select("lang", "word", "key", "n")
    pairs, triples = phrases.where("w3 = 0").drop("w3"), phrases.where("w3 != 0")

    def word(column: str, n: str) -> DataFrame:
        return words.select("lang", F.col("key").alias(column), F.col("n").alias(n))

    def pair(first: str, second: str, n: str) -> DataFrame:
        return pairs.select("lang", F.col("w1").alias(first), F.col("w2").alias(second), F.col("a").alias(n))

    longer = triples.select("lang", "w1", "w2", "a").union(triples.select("lang", "w2", "w3", "a"))
    longer = longer.groupBy("lang", "w1", "w2").agg(F.max("a").alias("longest"))
    free = pairs.join(longer, ["lang", "w1", "w2"], "left").where(F.col("longest").isNull() | (100 * F.col("longest") < COVERED * F.col("a")))
    two = free.join(word("w1", "l"), ["lang", "w1"]).join(word("w2", "r"), ["lang", "w2"])
    two = two.select("lang", "w1", "w2", F.lit(0).cast("long").alias("w3"), "a", "l", "r", _score("l", "r").alias("score"))
    three = triples.join(word("w1", "l1"), ["lang", "w1"]).join(pair("w2", "w3", "r1"), ["lang", "w2", "w3"])
    three = three.join(pair("w1", "w2", "l2"), ["lang", "w1", "w2"]).join(word("w3", "r2"), ["lang", "w3"])
    three = three.withColumns({"s1": _score("l1", "r1"), "s2": _score("l2", "r2")})
    one = F.col("s1") <= F.col("s2")
    three = three.select("lang", "w1", "w2", "w3", "a", F.when(one, F.col("l1")).otherwise(F.col("l2")).alias("l"), F.when(one, F.col("r1")).otherwise(F.col("r2")).alias("r"), F.least("s1", "s2").alias("score"))

    by_lang = Window.partitionBy("lang")
    # Only phrases that can be among the first need their words spelled out.
    first = two.union(three).withColumn("rank", F.rank().over(by_lang.orderBy(F.desc("score"), F.desc("a")))).where(F.col("rank") <= top).drop("rank")
    for column in ("w1", "w2", "w3"):
        spelled = words.select("lang", F.col("key").alias(column), F.col("word").alias(f"{column}_word"))
        first = first.join(spelled, ["lang", column], "left")
    phrase = F.concat_ws(" ", "w1_word", "w2_word", "w3_word")
    ranked = first.withColumn("phrase", phrase).withColumn("rank", F.row_number().over(by_lang.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of ``documents``."""
    phrases = mine_phrases(spark.read.parquet(table_path(data_dir, "documents")))
    return phrases.withColumn("rank", F.col("rank").cast("long"))
