"""Encoding by trie against the tokenizers library; all texts are made up for the test."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wattframe.llm import trie_encoding as T


def packed(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(T.default_tokenizer())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    parts = ["a", " ", "  ", "\n", "\t", "é", "日本", "'s", "'LL", "12", "<|endoftext|>", "<|endof", "\xa0", "\x85", "\x1c", " ", "!?", "the", " of", "\r\n", "\x00", "😀", "½", "_", " New"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([1, 5, 40]))) for _ in range(3000)]
    return texts + ["".join(rng.choice("etaoin shr") for _ in range(500)) for _ in range(100)] + ["ab1" * 30000, "a" * 50000, "", None]


def test_tokens_equal_the_library(spark, library, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("text AS ids", "*")
    rows = {r.doc_id: r for r in T.decode_texts(T.encode_texts(docs)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(rows[i].ids) == packed(ids) and rows[i].text == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_any_word_is_encoded_as_by_merges(library):
    rng = random.Random(4)
    vocabulary = T.Vocabulary(T.default_tokenizer())
    tokens = sorted(vocabulary.ids)
    words = {"".join(rng.choice(tokens) for _ in range(rng.randint(1, 4))) for _ in range(5000)}
    words |= {"".join(rng.choice("aab") for _ in range(rng.randint(1, 12))) for _ in range(500)}
    words = sorted(words)
    trie = T.Trie(vocabulary)
    for word, code in zip(words, trie.insert(words)):
        assert np.frombuffer(code, "<u4").tolist() == [t.id for t in library.model.tokenize(word)]
    size = len(trie.token)
    assert trie.insert(words[:10]) and len(trie.token) == size < sum(map(len, words))


def test_broken_characters_decode_as_by_the_library(spark, library):
    ids = library.encode("日本", add_special_tokens=False).ids
    some = [ids[:-1], ids[1:], []]
    rows = spark.createDataFrame([*((packed(i),) for i in some), (None,)], "ids binary").coalesce(1)
    assert [r.text for r in T.decode_texts(rows).collect()] == [library.decode(i, skip_special_tokens=False) for i in some] + [""]


def test_report_digests(spark, library, tmp_path):
    texts = ["two words", None, "", "é <|endoftext|>"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    report = T.encoding_report(spark, str(tmp_path))
    assert report.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    for r in report.collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r[1:] == (len(ids), hashlib.sha256(packed(ids)).hexdigest(), hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest())


def test_common_characters_part_words_as_the_library_does():
    encoder = T.Encoder(T.default_tokenizer())
    common = [c for c in map(chr, range(0x10000)) if not 0xD800 <= ord(c) < 0xE000 and encoder.common.fullmatch(c)]
    assert len(common) > 30000
    for c in common:
        text = f"{c}a{c}1{c}!{c} {c}  {c}\n{c}'s{c} \n"
        assert encoder._words(text) == [word for word, _ in encoder.pre_tokenizer.pre_tokenize_str(text)], hex(ord(c))


def test_words_outlive_their_trie(monkeypatch):
    monkeypatch.setattr(T, "MAX_NODES", 3)
    encoder = T.Encoder(T.default_tokenizer())
    text = "Seen before, then again."
    first = encoder([text])
    assert len(encoder.trie.token) > 3
    assert encoder([text]) == first and len(encoder.trie.token) == 1
