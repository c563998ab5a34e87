"""Finds the passages of a benchmark in documents with a prefix-filtered set join.

A passage is a window of consecutive item words. It is treated as a set of short shingles, all
of which a document must contain, so one of them is a sufficient prefix for the join:

1. The shingles of all windows are ordered by rarity, and each window is indexed under its
   rarest shingle only.
2. Every shingle of a document is looked up in that index.
3. The place of the shingle in the window fixes where the window would lie in the document.
   Windows that would begin before the document or end after it are dropped.
4. The rest are verified over the whole window.

The index goes to the executors in blocks of a fixed number of item words, so a benchmark of
any size takes bounded memory; documents are never shuffled by their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.words import WordHasher, text_bytes, windows
from wattframe.sources.tables import table_path

WINDOW = 13
SHINGLE = 3
# Item words in one block of the index (about 100 bytes each on an executor).
BLOCK_WORDS = 1_000_000


class WindowIndex:
    """The windows of some benchmark items, each found by its rarest shingle."""

    def __init__(self, items: list[tuple[object, np.ndarray]], window: int, shingle: int):
        """``items``: (item id, hashes of its words)."""
        places: dict[int, list[tuple[int, int, int]]] = {}
        seen = Counter(int(s) for _, words in items for s in set(windows(words, min(shingle, len(words))).tolist()))
        self.sizes = sorted({min(shingle, len(words)) for _, words in items if len(words)})
        self.lengths: dict[tuple[int, int], int] = {}
        self.ids = [i for i, _ in items]
        for number, (_, words) in enumerate(items):
            if not len(words):
                continue
            size, length = min(shingle, len(words)), min(window, len(words))
            shingles, whole = windows(words, size).tolist(), windows(words, length).tolist()
            for start, value in enumerate(whole):
                inside = range(start, start + length - size + 1)
                rarest = min(inside, key=lambda k: (seen[shingles[k]], shingles[k]))
                places.setdefault(shingles[rarest], []).append((rarest - start, length, number, value))
        keys = np.array(sorted(places), np.uint64)
        self.keys = keys
        self.first = np.cumsum([0] + [len(places[int(k)]) for k in keys])
        rows = [p for k in keys for p in places[int(k)]]
        self.offset, self.length, self.item = (np.array([r[i] for r in rows], np.int64) for i in range(3))
        self.value = np.array([r[3] for r in rows], np.uint64)
        # One bit for each possible 20 low bits of a key: most shingles of a document stop here.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(keys & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, lengths, items) of the windows that occur in a document."""
        at, entries = [], []
        for size in self.sizes:
            shingles = windows(words, size)
            spots = np.flatnonzero(self.maybe[(shingles & np.uint64(0xFFFFF)).astype(np.int64)])
            slot = np.searchsorted(self.keys, shingles[spots])
            slot[slot == len(self.keys)] = 0
            same = self.keys[slot] == shingles[spots]
            spots, slot = spots[same], slot[same]
            n = self.first[slot + 1] - self.first[slot]
            at.append(np.repeat(spots, n))
            entries.append(np.repeat(self.first[slot] - np.cumsum(n) + n, n) + np.arange(n.sum()))
        if not at or not sum(map(len, at)):
            return (np.zeros(0, np.int64),) * 3
        entry = np.concatenate(entries)
        start, length = np.concatenate(at) - self.offset[entry], self.length[entry]
        fits = (start >= 0) & (start + length <= len(words))
        entry, start, length = entry[fits], start[fits], length[fits]
        right = np.zeros(len(entry), bool)
        for n in np.unique(length):
            here = np.flatnonzero(length == n)
            spots, back = np.unique(start[here], return_inverse=True)
            passages = np.stack([words[spots + k] for k in range(n)], 1)
            values = np.concatenate([windows(p, n) for p in passages])
            right[here] = values[back] == self.value[entry[here]]
        return start[right], length[right], self.item[entry[right]]


def _blocks(benchmark: DataFrame, hasher: WordHasher, window: int, shingle: int) -> Iterator[WindowIndex]:
    items, words = [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        hashes = hasher(np.frombuffer((row.text or "").encode(), np.uint8))
        items.append((row.item_id, hashes))
        words += len(hashes)
        if words >= BLOCK_WORDS:
            yield WindowIndex(items, window, shingle)
            items, words = [], 0
    yield WindowIndex(items, window, shingle)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """For every document the benchmark passages in it: ``doc_id``, ``n_words``, ``n_hit``, ``items``.

    Words are runs of letters, digits and non-ASCII characters, whatever their case. A passage
    is ``window`` consecutive words of an item, or the whole item if it has fewer. ``n_hit``
    counts document words inside at least one passage, ``items`` holds the ids of the items
    found, as sorted strings without repeats. Null and empty texts have no words; an item without
    words is never found; repeated documents give repeated rows; more columns are ignored.
    """
    hasher = WordHasher.letters_and_digits()
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(index) for index in _blocks(benchmark, hasher, window, shingle)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, items = [], [], []
            for text in text_bytes(batch.column(1)):
                words = hasher(text)
                hit, found = None, set()
                for block in blocks:
                    start, length, item = block.value.hits(words)
                    if len(start):
                        edges = np.zeros(len(words) + 1, np.int64) if hit is None else hit
                        np.add.at(edges, start, 1)
                        np.add.at(edges, start + length, -1)
                        hit = edges
                        found |= {str(block.value.ids[i]) for i in np.unique(item)}
                n_words.append(len(words))
                n_hit.append(0 if hit is None else int((np.cumsum(hit) > 0).sum()))
                items.append(sorted(found))
            columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "items"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc_id {kind}, n_words long, n_hit long, items array<string>")


def is_contaminated():
    """At least one word in twenty lies in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document comes from ``benchmark``, and from which items."""
    docs, items = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return find_passages(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
