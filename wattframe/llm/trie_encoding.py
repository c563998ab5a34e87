"""Byte-pair encoding and decoding, with the work on shared prefixes of words done once.

A byte-pair tokenizer merges the bytes of a word step by step, by the order of its merges. The result
can also be found from left to right. Cut a word's last token off, and the tokens that remain are
the encoding of the shorter word. So the last token of every prefix says everything: it leads to
the place where it begins, and that place has a last token of its own.

Distinct words are put into a trie, in which every node is a prefix and keeps its last token. A
depth-first walk fills new nodes in: of the vocabulary's tokens that end at a node, the last token is
the one that the merges keep apart from the last token before it. Words that share a prefix
share its nodes. Each task has a trie of its own, so texts are read once and never move.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from wattframe.sources.tables import table_path

# A task starts a new trie when its trie has this many nodes (about 150 bytes each).
MAX_NODES = 200_000
# It keeps the encodings of up to this many pieces of text (about 200 bytes each), also those of words from earlier tries.
MAX_KNOWN = 250_000
NEVER = float("inf")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> str:
    """The letter that stands for each of the 256 bytes in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves; the rest take the letters from U+0100 on, in order.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class Vocabulary:
    """Tokens and merges of a byte-level tokenizer file, and which tokens can stand next to each other."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model, self.added = parts["model"], {t["content"]: t["id"] for t in parts["added_tokens"]}
        plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if not plain or parts["normalizer"] or parts["pre_tokenizer"]["type"] != "ByteLevel" or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError(f"{path} is not a plain byte-level byte-pair tokenizer")
        self.ids: dict[str, int] = model["vocab"]
        # How each token is made: (order of the merge, left part, right part).
        self.made, self.order = {}, {}
        for order, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.made.setdefault(left + right, (order, left, right))
            self.order[left, right] = order
        # Lengths of the tokens that may end in two or three given letters, longest first.
        ends: dict[str, set[int]] = {}
        for token in self.made.keys() & self.ids.keys():
            ends.setdefault(token[-3:], set()).add(len(token))
        for end in ends:
            if len(end) == 3 and end[1:] in self.made:
                ends[end].add(2)
        self.lengths = {end: sorted(n, reverse=True) for end, n in ends.items()}
        self.codes = {t: i.to_bytes(4, "little") for t, i in self.ids.items()}
        # Each token as the one string that all nodes share.
        self.tokens = {t: t for t in self.ids}
        self.apart = lru_cache(1 << 16)(self._apart)
        self.edge = cache(self._edge)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts at one end of a token, from the single letter up, each with the merge that uses it up."""
        parts, used = [], NEVER
        while True:
            parts.append((token, used))
            if len(token) == 1:
                return parts[::-1]
            used, token = self.made[token][0], self.made[token][side]

    def _apart(self, left: str, right: str) -> bool:
        """Whether the merges leave two neighbouring tokens as they are.

        Follows both sides of the border through the merges in their order, and looks for one that
        would join them. Of equal merges, the one further left comes first.
        """
        before, after = self.edge(left, 2), self.edge(right, 1)
        i = j = 0
        while True:
            (a, a_used), (b, b_used) = before[i], after[j]
            joined = self.order.get((a, b), NEVER)
            if joined < a_used and joined <= b_used and joined != NEVER:
                return False
            if a_used == b_used == NEVER:
                return True
            if a_used <= b_used:
                i += 1
            else:
                j += 1


class Trie:
    """Prefixes of words. Node 0 is the empty one; each has its last token and the node where that begins."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # The child of a node by a letter, under 512 * node + letter.
        self.children: dict[int, int] = {}
        self.token: list[str] = [""]
        self.begins = [0]

    def insert(self, words: list[str]) -> list[bytes]:
        """Adds words in sorted order, which walks the trie depth first, and returns their encodings.

        An encoding is the ids as little-endian 32-bit numbers, one after the other.
        """
        codes, tokens, lengths, apart = self.vocabulary.codes, self.vocabulary.tokens, self.vocabulary.lengths, self.vocabulary.apart
        children, last, begins, found = self.children, self.token, self.begins, []
        previous, path = "", [0]
        for word in words:
            # The nodes of what a word shares with the one before it are still in the path. Only the first letters are compared.
            shared = min(len(previous), 40)
            while not word.startswith(previous[:shared]):
                shared -= 1
            del path[shared + 1 :]
            node, previous = path[shared], word
            for depth, letter in enumerate(map(ord, word[shared:]), shared + 1):
                edge = node << 9 | letter
                child = children.get(edge)
                if child is None:
                    child = children[edge] = len(last)
                    token, start = tokens[word[depth - 1]], node
                    for n in lengths.get(word[max(depth - 3, 0) : depth]) or lengths.get(word[max(depth - 2, 0) : depth], ()):
                        if n <= depth:
                            longer, before = tokens.get(word[depth - n : depth]), path[depth - n]
                            if longer and (not before or apart(last[before], longer)):
                                token, start = longer, before
                                break
                    last.append(token)
                    begins.append(start)
                path.append(child)
                node = child
            ids = []
            while node:
                ids.append(codes[last[node]])
                node = begins[node]
            found.append(b"".join(reversed(ids)))
        return found


# Characters of common scripts by their kind, as ranges. Unicode had them all long ago, so every tokenizer sees them alike.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ʯЀ-ҁぁ-ゖァ-ヺ一-龥가-힣"
DIGITS = "0-9²³¹¼½¾"
MARKS = "!-/:-@\\[-`{-~¡-©«-±´¶-¸»¿×÷‐-‧‰-⁞、-〃〈-〠"
BLANKS = " \t\n\r"


class Encoder:
    """Encodes texts as the tokenizer of a file does, without special tokens of its own."""

    # A space before anything but white space always begins a new pre-token.
    parts = re.compile(r" (?=\S)")
    # Texts of common characters alone, and the pre-tokens in them.
    common = re.compile(f"[{LETTERS}{DIGITS}{MARKS}{BLANKS}]*")
    pre_tokens = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[{MARKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.pre_tokenizer = Tokenizer.from_file(path).pre_tokenizer
        self.letters = dict(enumerate(byte_letters()))
        self.blank = self.letters[ord(" ")]
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.vocabulary.added, key=len, reverse=True))) + ")") if self.vocabulary.added else None
        self.trie = Trie(self.vocabulary)
        self._forget()

    def _forget(self) -> None:
        self.known = {t: i.to_bytes(4, "little") for t, i in self.vocabulary.added.items()}

    def _words(self, piece: str) -> list[str]:
        """The pre-tokens of a piece, in the letters of the vocabulary."""
        if piece.isascii() and piece[1:].isalpha() and piece[0] == " ":  # most pieces
            return [self.blank + piece[1:]]
        if self.common.fullmatch(piece):
            return [word.encode().decode("latin-1").translate(self.letters) for word in self.pre_tokens.findall(piece)]
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(piece)]

    def _pieces(self, text: str) -> list[str]:
        """Parts of a text that are encoded independently of each other; joined, they are the text."""
        pieces = []
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                pieces.append(part)
            elif self.common.fullmatch(part):
                pieces += self.pre_tokens.findall(part)
            elif part:
                first, *rest = self.parts.split(part)
                pieces += [first, *map(" ".__add__, rest)]
        return pieces

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.trie.token) > MAX_NODES:
            self.trie = Trie(self.vocabulary)
        if len(self.known) > MAX_KNOWN:
            self._forget()
        pieces = [self._pieces(text) for text in texts]
        fresh = {p: self._words(p) for p in set().union(*pieces) - self.known.keys()}
        words = sorted(set().union(*fresh.values()))
        ids = dict(zip(words, self.trie.insert(words)))
        for piece, parts in fresh.items():
            self.known[piece] = b"".join([ids[w] for w in parts])
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


class Decoder:
    """Turns ids back into texts; ids that the vocabulary lacks are left out."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        values = {letter: i for i, letter in enumerate(byte_letters())}
        texts = {i: bytes(map(values.__getitem__, token)) for token, i in parts["model"]["vocab"].items()}
        texts |= {token["id"]: token["content"].encode() for token in parts["added_tokens"]}
        self.parts = [texts.get(i, b"") for i in range(1 + max(texts))]

    def __call__(self, ids: np.ndarray) -> str:
        known = ids[ids < len(self.parts)].tolist()
        return b"".join(map(self.parts.__getitem__, known)).decode(errors="replace")


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    """A process keeps its encoder, and with it the trie, from batch to batch."""
    return Encoder(path)


@lru_cache(1)
def _decoder(path: str) -> Decoder:
    return Decoder(path)


def _texts_at_a_time(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in lists of about ``size`` characters, or one longer text; null texts are empty."""
    some, n = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        n += len(some[-1])
        if n >= size:
            yield some
            some, n = [], 0
    yield some


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of every text of ``docs`` as little-endian 32-bit numbers in a row.

    ``tokenizer`` is the file of a byte-level byte-pair tokenizer. The strings of its special tokens are
    special tokens where they occur in a text; none are added. Null and empty texts have no tokens,
    repeated rows give repeated rows, and other columns are ignored.
    """
    path = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in _texts_at_a_time(batch.column(1)):
                ids = pa.array(_encoder(path)(texts), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), ids], ["doc_id", "ids"])
                start += len(texts)

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_texts(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with ``text``, what its ``ids`` spell; missing ids spell an empty text."""
    path = tokenizer or default_tokenizer()
    names = [*encoded.columns, "text"]
    place = names.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_decoder(path)(np.frombuffer(ids.as_py() or b"", "<u4")) for ids in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("text", StringType())]))


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and digest of every document's tokens, and the digest of the text that they decode to."""
    decoded = decode_texts(encode_texts(spark.read.parquet(table_path(data_dir, "documents"))))
    size = F.floor(F.octet_length("ids") / 4).alias("n_tokens")
    return decoded.select("doc_id", size, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
