"""Finds secrets in texts: known shapes, and random strings that a tokenizer cannot compress.

Words and identifiers made of words fall into a few long tokens of a byte-pair vocabulary.
Keys and passwords are random, so they need about one token for every two characters. A long
run of key characters with so few characters per token is reported as ``dense``, unless it is
a digest, a UUID or a plain number, which are random but no secrets.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.sources.tables import table_path

# Kinds of findings, in the order in which findings with the same start are listed.
KINDS = ("assign", "access", "hex", "dense")

ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# Random by nature but no secrets: digests of the usual lengths, UUIDs and numbers.
HARMLESS = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)"
)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MAX_CHARS_PER_TOKEN = 2.2
SPANS = "array<struct<kind:string,start:int,end:int>>"


@cache
def _encoder(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def spans_of(text: str, ranks: str, max_chars_per_token: float) -> list[tuple[int, int, str]]:
    """(start, index of kind, end) of every finding in one text, sorted."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(1) - m.start(1) >= 6]
    for run in LONG_RUN.finditer(text):
        start, end = run.span()
        known = [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text, start, end)]
        known += [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text, start, end)]
        found += known
        value = run.group()
        if any(a < end and start < b for a, _, b in found) or HARMLESS.fullmatch(value):
            continue
        if re.search("[A-Za-z]", value) and re.search("[0-9]", value):
            if len(value) <= max_chars_per_token * len(_encoder(ranks).encode_ordinary(value)):
                found.append((start, 3, end))
    return sorted(found)


def find_secrets(docs: DataFrame, ranks: str | None = None, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, every finding as (kind, start, end).

    ``ranks`` is a tiktoken rank file that every executor can open; by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. Offsets count code points,
    ends are exclusive, and spans are sorted by start and kind. Each text is searched whole. A
    null or empty text has no spans; repeated rows give repeated results; further columns of
    ``docs`` are ignored.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            rows = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans_of(t.as_py() or "", ranks, max_chars_per_token)]
                for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by known shape, all spans, and a digest of the known ones."""
    found = find_secrets(spark.read.parquet(table_path(data_dir, "documents")))
    known = F.filter("spans", lambda s: s.kind != "dense")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("dense"),
    )
