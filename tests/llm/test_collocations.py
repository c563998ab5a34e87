"""Phrases against a plain count of every phrase; all texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from wattframe.llm.collocations import mine_phrases, phrase_report

KINDS = "text string, lang string, word string, n string"


def plain_phrases(rows, min_count, top=2000):
    """The same result from one dictionary of all phrases."""
    seen, sizes, covered, found = Counter(), Counter(), Counter(), defaultdict(list)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            seen.update((lang or "und", *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    often = {p: a for p, a in seen.items() if len(p) > 2 and a >= min_count}
    for (lang, *words), a in often.items():
        if len(words) == 3:
            for pair in ((lang, *words[:2]), (lang, *words[1:])):
                covered[pair] = max(covered[pair], a)
    for (lang, *words), a in often.items():
        if 100 * covered[(lang, *words)] < 50 * a:
            cuts = [(seen[(lang, *words[:k])], seen[(lang, *words[k:])]) for k in range(1, len(words))]
            l, r = min(cuts, key=lambda c: 10**6 * a * a // (c[0] * c[1]))
            found[lang].append((-(10**6 * a * a // (l * r)), -a, " ".join(words).encode(), l, r))
    return sorted((lang, i, p.decode(), -a, l, r, sizes[lang], -s) for lang in found for i, (s, a, p, l, r) in enumerate(sorted(found[lang])[:top], 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words, ends = ["New", "york", "is", "Été", "a", "été", " x", "in", "of", "the"], [" ", " ", " ", "\t", "  ", ", ", ".\n", "\r"]
    texts = ["".join(rng.choice(words[: rng.choice([3, 6, 10])]) + rng.choice(ends) for _ in range(rng.choice([0, 1, 9, 60]))) for _ in range(300)]
    # One long text, one common passage, and words that occur on one side only.
    texts += ["new york is big " * 5000, *["all the same words here"] * 200, None, "", "?!", *["rare pair"] * 12]
    return [(text, rng.choice(["en", "en", None, "und", "de"]), "x", "y") for text in texts]


@pytest.mark.parametrize("budget", [1_000_000, 500])
def test_phrases_equal_a_plain_count(spark, rows, budget):
    docs = spark.createDataFrame(rows, KINDS)
    want = plain_phrases([r[:2] for r in rows], 10, top=40)
    assert len(want) > 50
    assert sorted(map(tuple, mine_phrases(docs, top=40, budget=budget).collect())) == want


def test_report_of_a_table_without_phrases_is_empty(spark, tmp_path):
    for name, rows in (("none", []), ("rare", [("one two three", "en", "x", "y")])):
        spark.createDataFrame(rows, KINDS).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        report = phrase_report(spark, f"{tmp_path}/{name}")
        assert report.collect() == []
    assert report.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), *((c, "bigint") for c in ("a", "l", "r", "n", "score"))]
