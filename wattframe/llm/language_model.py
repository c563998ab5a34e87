"""A Katz backoff model of word pairs, learned from a corpus and applied to all of its texts.

A word's probability after another is its discounted share among the words seen there. Where the
pair is not in the model, the previous word's backoff weight scales the probability of the word
alone. The weights are chosen so that the probabilities after each word sum to one exactly.
Counts up to DISCOUNTED are reduced by Good-Turing estimates, and what single words lose goes to
the one class of unknown words. Every pair that was seen is in the model, so it grows with the corpus.

The recursion ends after one step, so a text's score is a plain sum: for each word the logarithms of
its probability and its backoff weight, and for each pair in the model its gain, which is what the
pair's own probability adds to that. Words and pairs with at least MIN_SHARE of all tokens
are frequent. There can be only 1 / MIN_SHARE of them, so every task holds their weights. The
weights of all others stay in partitioned tables and meet the texts in a join, where no key is hot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.storage import saved
from wattframe.llm.words import WordHasher, mix, text_bytes
from wattframe.sources.tables import table_path

MIN_SHARE = 2e-7
DISCOUNTED = 5
# Set in every token's hash, which makes it negative as a long; places in tables are not negative.
HASHED = np.uint64(1 << 63)
# The token after the last word of a text; no word has this hash, but for a chance of 2**-63.
END = np.uint64((1 << 64) - 1)
# Tokens that a task counts at once, tokens that it looks up at once, and rows that it hands over at once.
COUNTED_TOKENS = 4_000_000
LOOKED_UP = 250_000
HANDED_OVER = 100_000


def good_turing(types: list[int]) -> np.ndarray:
    """Factors for counts 0 to DISCOUNTED + 1, from the number of types with counts 1, 2, ...

    Katz's rule; where the numbers of types give no usable estimate, half a count is taken off.
    """
    factors = np.ones(DISCOUNTED + 2)
    first = types[0]
    tail = (DISCOUNTED + 1) * types[DISCOUNTED] / first if first else 0.0
    for c in range(1, DISCOUNTED + 1):
        ratio = (c + 1) * types[c] / (c * types[c - 1]) if types[c - 1] else 0.0
        factor = (ratio - tail) / (1 - tail) if tail < 1 else 0.0
        factors[c] = factor if 0 < factor < 1 else 1 - 0.5 / c
    return factors


class Lookup:
    """Finds 64-bit keys among many: keys of one slot stand in a short run."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(1, len(keys).bit_length()))
        slots = self._slots(keys)
        self.order = np.argsort(slots)
        self.keys = keys[self.order]
        ends = np.cumsum(np.bincount(slots, minlength=1 << (64 - int(self.shift))))
        self.starts = np.concatenate([[0], ends]).astype(np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands in ``self.keys``, or -1."""
        slots, found = self._slots(keys), np.full(len(keys), -1)
        at, end = self.starts[slots], self.starts[slots + 1]
        left = np.flatnonzero(at < end)
        at, end, keys = at[left], end[left], keys[left]
        while len(left):
            hit = self.keys[at] == keys
            found[left[hit]] = at[hit]
            more = ~hit & (at + 1 < end)
            left, at, end, keys = left[more], at[more] + 1, end[more], keys[more]
        return found


@dataclass
class Katz:
    """What every task knows of the model: its totals, and frequent words and pairs."""

    total: int  # training tokens
    types: int  # distinct training tokens
    words: Lookup  # hashes of frequent words, in the order of the arrays below
    counts: np.ndarray
    factors: np.ndarray  # Good-Turing factors of single words
    unknown: float  # probability of the class of unknown words
    least: int  # the count from which words and pairs are frequent
    weights: np.ndarray  # log10 of each frequent word's probability and backoff weight, added up
    pairs: Lookup  # keys of frequent pairs
    gains: np.ndarray  # what each of them adds to a score

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """log10 probabilities of single words with these training counts."""
        seen = self.factors[np.minimum(counts, DISCOUNTED + 1)] * np.maximum(counts, 1) / max(1, self.total)
        return np.log10(np.where(counts > 0, seen, self.unknown))

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Where frequent words stand in the arrays; the others keep their (negative) hashes."""
        at = self.words(tokens)
        return np.where(at >= 0, at, tokens.view(np.int64))


def pair_keys(first: np.ndarray, second: np.ndarray, frequent: int) -> np.ndarray:
    """A key for each pair of words, each given by its place or hash; keys are not negative.

    Most pairs are of two of the ``frequent`` words. Their places make a small number, which takes
    less room in a shuffle than a hash does.
    """
    keys, rare = first * frequent + second, (first | second) < 0
    both = mix(first[rare].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + second[rare].view(np.uint64)
    keys[rare] = (mix(both) >> np.uint64(2) | np.uint64(1 << 62)).view(np.int64)
    return keys


def _tokens(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    for text in text_bytes(texts):
        yield np.append(hasher(text) | HASHED, END)


def _counted(texts: DataFrame, totals, *keys: str) -> DataFrame:
    """How often something occurs in all texts: ``keys`` and ``n``.

    ``totals`` gives these columns for an array with the tokens of some texts, one after the other.
    """
    hasher = WordHasher.between_spaces()

    def handed_over(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        tokens = np.concatenate(parts)
        parts.clear()
        counts = _batch([*keys, "n"], totals(tokens))
        for start in range(0, len(counts), HANDED_OVER):
            yield counts.slice(start, HANDED_OVER)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for tokens in _tokens(batch.column(0), hasher):
                parts.append(tokens)
                held += len(tokens)
                if held >= COUNTED_TOKENS:
                    yield from handed_over(parts)
                    held = 0
        if parts:
            yield from handed_over(parts)

    schema = ", ".join(f"{k} long" for k in (*keys, "n"))
    return texts.mapInArrow(count, schema).groupBy(*keys).agg(F.sum("n").alias("n"))


def _batch(names: list[str], columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def _word_totals(tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    keys, n = np.unique(tokens, return_counts=True)
    return keys.view(np.int64), n


def _pair_totals(tokens: np.ndarray, katz: Katz) -> tuple[np.ndarray, ...]:
    """First words, second words and counts of the pairs inside texts.

    A pair of two frequent words stands as its key and 0.
    """
    frequent, keys, firsts, seconds = len(katz.counts), [], [], []
    for start in range(0, len(tokens), LOOKED_UP):
        piece = tokens[start : start + LOOKED_UP + 1]
        at = katz.places(piece)
        inside = piece[:-1] != END
        a, b = at[:-1][inside], at[1:][inside]
        both = (a | b) >= 0
        keys.append(pair_keys(a[both], b[both], frequent))
        firsts.append(a[~both])
        seconds.append(b[~both])
    keys, n = np.unique(np.concatenate(keys), return_counts=True)
    a, b = np.concatenate(firsts), np.concatenate(seconds)
    _, one, m = np.unique(pair_keys(a, b, frequent), return_index=True, return_counts=True)
    return np.concatenate([keys, a[one]]), np.concatenate([np.zeros_like(keys), b[one]]), np.concatenate([n, m])


def _types_by_count() -> list[Column]:
    return [F.count_if(F.col("n") == c).alias(f"n{c}") for c in range(1, DISCOUNTED + 2)]


def _with_rare(pairs: DataFrame, side: str, table: DataFrame, name: str) -> DataFrame:
    """``pairs`` with the value of the rare word on one side from ``table``, as ``name``.

    Frequent words get null: their values are in every task, and they would be hot keys here.
    """
    values = table.select(F.col("key").alias(side), F.col("value").cast("double").alias(name))
    rare = pairs.where(F.col(side) < 0).join(values, side, "left")
    return rare.unionByName(pairs.where(F.col(side) >= 0).withColumn(name, F.lit(None).cast("double")))


def _values(batch: pa.RecordBatch, side: str, name: str, frequent: np.ndarray) -> np.ndarray:
    """The value of the word on one side of each pair, whether it is frequent or rare."""
    at = batch.column(side).to_numpy()
    values = batch.column(name).to_numpy(zero_copy_only=False).astype(float)
    values[at >= 0] = frequent[at[at >= 0]]
    return values


def train(texts: DataFrame, min_share: float = MIN_SHARE) -> tuple[Katz, DataFrame]:
    """The model of a table with the column ``text``: its frequent part, and the table of all the rest.

    The table has ``key``, ``n`` (the count of a word, null for a pair) and ``weight``. ``min_share``
    only decides what is kept where; scores do not depend on it.
    """
    watch = Observation()
    sums = F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("types")
    counts = saved(_counted(texts, _word_totals, "key").observe(watch, *sums, *_types_by_count()), "word-counts")
    seen = watch.get
    total, types = seen["total"], seen["types"]
    factors = good_turing([seen[f"n{c}"] for c in range(1, DISCOUNTED + 2)])
    # What the discounts take from single words is left for unknown ones.
    known = sum(factors[c] * c * seen[f"n{c}"] for c in range(1, DISCOUNTED + 1))
    rest = total - sum(c * seen[f"n{c}"] for c in range(1, DISCOUNTED + 1))
    unknown = max(1 - (known + rest) / total, 0.5 / (total + 1)) if total else 1.0
    factors = factors * ((1 - unknown) * total / (known + rest) if total else 1.0)

    # In a small corpus too, what was seen once stays in the tables.
    least = max(2, math.ceil(min_share * total))
    frequent = counts.where(F.col("n") >= least).toArrow()
    words, often = frequent["key"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    found, none = Lookup(words), np.zeros(0)
    model = Katz(total, types, found, often[found.order], factors, unknown, least, none, Lookup(none.astype(np.int64)), none)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    watch = Observation()
    size = len(words)
    pairs = _counted(texts, lambda tokens: _pair_totals(tokens, shared.value), "a", "b")
    pairs = pairs.observe(watch, *_types_by_count())
    frequent_pair = (F.col("a") >= 0) & (F.col("b") >= 0)
    second = F.when(frequent_pair, F.col("a") % max(1, size)).otherwise(F.col("b"))
    first = F.when(frequent_pair, F.expr(f"a div {max(1, size)}")).otherwise(F.col("a"))
    pairs = saved(pairs.select(first.alias("a"), second.alias("b"), "n"), "word-pairs")
    seen = watch.get
    pair_factors = good_turing([seen[f"n{c}"] for c in range(1, DISCOUNTED + 2)])
    rare = counts.where(F.col("n") < least)

    def shares(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each pair's second word after the first one, and that of it alone."""
        katz, n = shared.value, batch.column("n").to_numpy()
        before, after = (_values(batch, s, f"n_{s}", katz.counts) for s in "ab")
        # One more occurrence of each first word is set aside, so that something is left to back off to.
        share = pair_factors[np.minimum(n, DISCOUNTED + 1)] * n / (before + 1)
        return share, 10 ** katz.alone(after.astype(np.int64))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch(["a", "share", "single"], [batch.column("a"), *shares(batch)])

    values = rare.select("key", F.col("n").alias("value"))
    has_rare, none = (F.col("a") < 0) | (F.col("b") < 0), F.lit(None).cast("double")
    joined = _with_rare(_with_rare(pairs.where(has_rare), "a", values, "n_a"), "b", values, "n_b")
    counted = saved(joined, "rare-pairs").unionByName(pairs.where(~has_rare).withColumns({"n_a": none, "n_b": none}))
    weighed = counted.mapInArrow(weigh, "a long, share double, single double")
    left, unseen = (F.greatest(1 - F.sum(c), F.lit(1e-12)) for c in ("share", "single"))
    backoff = saved(weighed.groupBy(F.col("a").alias("key")).agg(F.log10(left / unseen).alias("value")), "backoff-weights")
    known = backoff.where("key >= 0").toArrow()
    weights = np.zeros(size)
    weights[known["key"].to_numpy()] = known["value"].to_numpy()
    backs = texts.sparkSession.sparkContext.broadcast(weights)

    def gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, b), (share, single) = (batch.column(c).to_numpy() for c in "ab"), shares(batch)
            gains = np.log10(share) - np.log10(single) - _values(batch, "a", "back", backs.value)
            yield _batch(["key", "n", "weight"], [pair_keys(a, b, size), batch.column("n"), gains])

    rare_backs = backoff.where("key < 0")
    gains = saved(_with_rare(counted, "a", rare_backs, "back").mapInArrow(gain, "key long, n long, weight double"), "pair-gains")
    best = gains.where(F.col("n") >= least).toArrow()
    found = Lookup(best["key"].to_numpy())
    model = replace(model, weights=weights + model.alone(model.counts), pairs=found, gains=best["weight"].to_numpy()[found.order])
    share = F.element_at(F.array(*map(F.lit, factors.tolist())), (F.least("n", F.lit(DISCOUNTED + 1)) + 1).cast("int")) * F.col("n") / max(1, total)
    rare_words = rare.join(rare_backs, "key", "left").select("key", "n", (F.log10(share) + F.coalesce("value", F.lit(0.0))).alias("weight"))
    rare_pairs = gains.where(F.col("n") < least).select("key", F.lit(None).cast("long").alias("n"), "weight")
    return model, rare_words.union(rare_pairs)


def _score_parts(texts: list[np.ndarray], katz: Katz) -> tuple[np.ndarray, ...]:
    """What the frequent words and pairs of some texts, given as tokens, add to their scores, and all the rest.

    Returns two sums for each text (base score without its constant, score), then for each rare
    word or pair in a text that text's number, the key, and how often it is there.
    """
    tokens, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    at = katz.places(tokens)
    known = at >= 0
    pairs = pair_keys(at[:-1], at[1:], len(katz.counts))
    inside = tokens[:-1] != END
    hit = np.full(len(pairs), -1)
    hit[inside] = katz.pairs(pairs[inside])
    found = hit >= 0
    base = np.bincount(owner[known], np.log10(katz.counts[at[known]] + 1.0), len(texts))
    part = np.bincount(owner[known], katz.weights[at[known]], len(texts)) + np.bincount(owner[:-1][found], katz.gains[hit[found]], len(texts))
    # Side by side, so that the rest of each text stays together and can be sorted on its own.
    both, rare = np.zeros((len(tokens), 2), np.int64), np.zeros((len(tokens), 2), bool)
    both[:, 0], both[:-1, 1], rare[:, 0], rare[:-1, 1] = at, pairs, ~known, inside & ~found
    keys, owner = both[rare], np.repeat(owner, 2)[rare.ravel()]
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    for start, end in zip(edges[:-1], edges[1:]):
        keys[start:end].sort()
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(first)
    return base.astype(float), part.astype(float), owner[first], keys[first], np.diff(np.append(first, len(keys)))


def score_texts(docs: DataFrame, model: Katz, rest: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row of ``docs``.

    ``model`` and ``rest`` come from ``train``. Tokens are the words between white space, A-Z as
    a-z, and an end. ``score`` is the log10 probability of the text, ``base_score`` that by add-one
    counts of single words. A null or blank text is just an end. Repeated rows give repeated results.
    """
    hasher = WordHasher.between_spaces()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    norm = math.log10(model.total + model.types + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        katz = shared.value
        for batch in batches:
            start, texts, held = 0, [], 0
            for end, tokens in enumerate(_tokens(batch.column(2), hasher), 1):
                texts.append(tokens)
                held += len(tokens)
                if held >= LOOKED_UP or end == len(batch):
                    yield from scored(batch.slice(start, end - start), texts, katz)
                    start, texts, held = end, [], 0

    def scored(rows: pa.RecordBatch, texts: list[np.ndarray], katz: Katz) -> Iterator[pa.RecordBatch]:
        """One row for each text with its frequent part, then one for each rare word or pair in it."""
        base, part, owner, keys, times = _score_parts(texts, katz)
        n_tokens = np.array([len(t) for t in texts])
        rare = np.bincount(owner, times * (keys < 0), len(texts))
        yield _batch(names, [rows.column(0), rows.column(1), rows.column(1), n_tokens, base - (n_tokens - rare) * norm, part])
        for start in range(0, len(keys), HANDED_OVER):
            some = slice(start, start + HANDED_OVER)
            at = pa.array(owner[some])
            empty = pa.nulls(len(at), pa.float64())
            yield _batch(names, [rows.column(0).take(at), rows.column(1).take(at), keys[some], times[some], empty, empty])

    names = ["doc_id", "row", "key", "times", "base", "part"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    parts = numbered.mapInArrow(read, f"doc_id {kind}, row long, key long, times long, base double, part double")
    is_text, is_word = F.col("base").isNotNull(), F.col("key") < 0
    n, times, none = F.coalesce("n", F.lit(0)), F.col("times"), F.lit(0.0)
    n_tokens = F.sum(F.when(is_text, times).otherwise(0))
    return (
        parts.join(rest, "key", "left")
        .groupBy("row", "doc_id")
        .agg(
            n_tokens.alias("n_tokens"),
            (n_tokens - F.sum(F.when(is_word & (n == 0), times).otherwise(0))).alias("n_known"),
            F.sum(F.coalesce("base", F.when(is_word, times * (F.log10(n + 1.0) - norm)), none)).alias("base_score"),
            F.sum(F.coalesce("part", times * F.col("weight"), F.when(is_word, times * math.log10(model.unknown)), none)).alias("score"),
        )
        .drop("row")
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by a model of those that are not held out (a seventh, by hash of the id)."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    model, rest = train(docs.where(~held_out).select("text"))
    return score_texts(docs, model, rest).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
