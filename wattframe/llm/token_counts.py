"""Token counts that survive edits: only what an edit touches is encoded again.

A byte-pair tokenizer first splits a text by a pattern into pre-tokens and then encodes each one
on its own, so a text's token count is a sum over pre-tokens. A document's segment tree keeps
such sums: its leaves are runs of LEAF pre-tokens with their length in characters and their
tokens, and every inner node holds the sums of its two halves.

After an edit, pre-tokens before it are unchanged but for the last one or two, whose pattern looks
ahead. Encoding therefore starts at the leaf before the edit and stops at the first old leaf
boundary after it where old and new pre-tokens fall into step. The leaves between are replaced,
and the sums above them are added up anew.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from wattframe.llm.secret_scan import MAX_CHARS_PER_TOKEN, SPLIT, _encoder, spans_of
from wattframe.sources.tables import table_path

LEAF = 64
PRE_TOKEN = regex.compile(SPLIT)
# Stands in for a secret that is taken out of a text.
REDACTED = "[redacted]"

Leaf = tuple[int, int]  # characters, tokens


def leaves_of(text: str, ranks: str, start: int = 0, ends: frozenset | set = frozenset()) -> list[Leaf]:
    """The leaves of a text from ``start``, the beginning of a pre-token, to its end or the first of ``ends``.

    A leaf never ends in white space, since how that is split depends on what follows.
    """
    encode, leaves, first, end, n = _encoder(ranks).encode_ordinary, [], start, start, 0
    for m in PRE_TOKEN.finditer(text, start):
        end, n = m.end(), n + 1
        if end in ends or n >= LEAF and not text[end - 1].isspace():
            leaves.append((end - first, len(encode(text[first:end]))))
            first, n = end, 0
            if end in ends:
                return leaves
    if n:
        leaves.append((end - first, len(encode(text[first:end]))))
    return leaves


def tree_of(leaves: list[Leaf]) -> list[list[Leaf]]:
    """All levels of the segment tree, from the leaves to the root."""
    levels = [leaves or [(0, 0)]]
    while len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([(sum(c for c, _ in row[i : i + 2]), sum(t for _, t in row[i : i + 2])) for i in range(0, len(row), 2)])
    return levels


def edited(text: str, leaves: list[Leaf], start: int, end: int, new: str, ranks: str) -> tuple[str, list[Leaf], int]:
    """Replaces ``text[start:end]`` by ``new``: (text, leaves, characters that were encoded again)."""
    result = text[:start] + new + text[end:]
    bounds = list(accumulate((c for c, _ in leaves), initial=0))
    first = max(0, bisect_right(bounds, start) - 2)  # the leaf before the one with the edit
    shift = len(result) - len(text)
    after = {b + shift: i for i, b in enumerate(bounds) if b > end}
    fresh = leaves_of(result, ranks, bounds[first] if leaves else 0, after.keys())
    reached = (bounds[first] if leaves else 0) + sum(c for c, _ in fresh)
    rest = leaves[after[reached] :] if reached in after else []
    return result, leaves[:first] + fresh + rest, sum(c for c, _ in fresh)


def count_redacted(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Tokens of every text before and after its secrets are taken out.

    Returns ``doc_id``, ``n_tokens``, ``n_edits``, ``n_tokens_redacted`` and ``n_chars_encoded``, the characters
    that the edits made it encode again. Overlapping findings are one edit. Null and empty
    texts have no tokens and no edits; repeated rows give repeated results.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def count(text: str) -> tuple[int, int, int, int]:
        leaves = leaves_of(text, ranks)
        before, again, edits = tree_of(leaves)[-1][0][1], 0, []
        for start, _, end in spans_of(text, ranks, MAX_CHARS_PER_TOKEN):
            if edits and start < edits[-1][1]:
                edits[-1][1] = max(end, edits[-1][1])
            else:
                edits.append([start, end])
        for start, end in reversed(edits):  # from the last on, so that places stay valid
            text, leaves, n = edited(text, leaves, start, end, REDACTED, ranks)
            again += n
        return before, len(edits), tree_of(leaves)[-1][0][1], again

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [count(text.as_py() or "") for text in batch.column(1)]
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", "n_tokens", "n_edits", "n_tokens_redacted", "n_chars_encoded"]
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(read, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:]))


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every document, with and without its secrets."""
    return count_redacted(spark.read.parquet(table_path(data_dir, "documents")))
