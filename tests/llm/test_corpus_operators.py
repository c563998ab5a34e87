"""Joins, search, language model, mixing and sharding against brute force on small made-up rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattframe.llm.components import connected_components
from wattframe.llm.language_model import Lookup, good_turing, score_texts, train
from wattframe.llm.ngram_join import similar_groups
from wattframe.llm.sharding import shard_documents
from wattframe.llm.source_mixing import capped_targets, mixed, plan_mix, route
from wattframe.llm.vector_search import top_matches, whole_weights


def _components(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = defaultdict(set)
    for r in rows:
        groups[r.component].add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 130))]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_groups_equal_all_pairs(documents, words, percent):
    rng = random.Random(words)
    texts = [None, "", "  ", "one", "One", "one two", " ".join(map(str, range(3000)))]
    # Short texts of frequent words that never stand side by side in both.
    texts += ["x y", "x z y", *(f"{w} {i}a {i}b {i}c {i}d {w}{i}" for w in "xyz" for i in range(70))]
    for _ in range(12):
        base = [f"v{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(12):  # copies with zero to three changed, dropped or added words
            copy = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randrange(2)] = [f"v{rng.randrange(400)}"] * rng.randrange(2)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = _components(links, range(len(sets)))
    rows = similar_groups(documents(texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(90, 12))
    vectors[40:50] = vectors[3]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100, None), (120, [float("nan")] * 12), (140, [None] + [1.0] * 11)]
    weights = whole_weights(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = defaultdict(list)
    for r in top_matches(weights, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(64 * vectors).astype(int)
    expected = {}
    for q in range(0, 90, 20):
        best = sorted(((-int(whole[q] @ whole[i]), i) for i in range(90) if i != q))[:20]
        expected[q] = [(i, -s) for s, i in best]
    assert got == expected


def test_search_with_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (20, [3])], "vec_id long, weights array<long>")
    assert sorted(map(tuple, top_matches(rows, F.col("vec_id") % 20 == 0).collect())) == [(0, 1, 20, 3), (20, 1, 0, 3)]
    assert top_matches(rows.where("vec_id < 0"), F.lit(True)).collect() == []


def _katz(tokens, model):
    """A plain backoff model of the same counts: a function for the probability of a word after another."""
    seen = Counter(w for t in tokens for w in t)
    pairs = Counter(p for t in tokens for p in zip(t, t[1:]))
    discounts = good_turing([sum(n == c for n in pairs.values()) for c in range(1, 7)])

    def alone(word):
        return 10 ** model.alone(np.array([seen[word]]))[0]

    def after(first, word):
        if first == "":
            return alone(word)
        kept = {b: discounts[min(n, 6)] * n / (seen[first] + 1) for (a, b), n in pairs.items() if a == first}
        if word in kept:
            return kept[word]
        return alone(word) * (1 - sum(kept.values())) / (1 - sum(map(alone, kept)))

    return seen, after


@pytest.mark.parametrize("min_share", [1e-9, 0.02, 0.2, 1.0])
def test_language_model_equals_a_plain_one_wherever_its_parts_are_kept(documents, min_share):
    rng = random.Random(4)
    texts = ["a b a b c", "a b", "B c d", None, "", "a " * 30, "a b"]
    texts += [" ".join(rng.choice("abcdefghijkl") + rng.choice("xy") * rng.randrange(2) for _ in range(rng.randrange(40))) for _ in range(30)]
    model, rest = train(documents(texts).select("text"), min_share)
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    seen, after = _katz(tokens, model)
    assert (model.total, model.types) == (sum(seen.values()), len(seen))
    # After each word, the probabilities of all known words and of the unknown class sum to one.
    for first in ["", *filter(None, seen)]:
        assert sum(after(first, w) for w in [*seen, "zzz"]) == pytest.approx(1)
    scored = [*texts, "zzz a", "zzz zzz b a"]
    rows = score_texts(documents(scored), model, rest).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(scored)))
    for r in rows:
        words = [*(scored[r.doc_id] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in seen for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (model.total + model.types + 1)) for w in words))
        assert r.score == pytest.approx(sum(math.log10(after(a, b)) for a, b in zip(["", *words], words)))


def test_lookup_finds_exactly_the_keys_it_holds():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 1000):
        keys = np.unique(rng.integers(0, 1 << 62, size))
        found = Lookup(keys)
        asked = np.concatenate([keys, rng.integers(0, 1 << 62, 500)])
        at = found(asked)
        assert ((at >= 0) == np.isin(asked, keys)).all()
        assert (found.keys[at[at >= 0]] == asked[at >= 0]).all()
        assert (keys[found.order] == found.keys).all()


def test_language_model_of_no_texts(documents):
    docs = documents(["a b", None])
    model, rest = train(docs.where("doc_id < 0").select("text"))
    assert {(r.n_tokens, r.n_known, r.score) for r in score_texts(docs, model, rest).collect()} == {(3, 0, 0.0), (1, 0, 0.0)}
    assert score_texts(docs.where("doc_id < 0"), model, rest).count() == 0


def test_word_order_improves_the_score(documents):
    docs = documents(["the quick fox jumps over a lazy dog"] * 30 + ["dog lazy a over jumps fox quick the"])
    rows = score_texts(docs, *train(docs.where("doc_id < 30").select("text"))).orderBy("doc_id").collect()
    assert rows[0].score > rows[0].base_score and rows[0].score > rows[30].score


def test_targets_are_shared_again_above_the_cap():
    assert capped_targets([100, 10, 100], [5, 2, 1]) == pytest.approx([150, 30, 30])
    assert capped_targets([0, 0], [5, 2]) == [0, 0]
    targets = capped_targets([1000, 10, 10], [1, 5, 5])
    assert targets == pytest.approx([960, 30, 30])


def test_flow_uses_overlaps_before_repeats():
    # Source 0 has its own 10 words and shares 20 with source 1, which has none of its own.
    assert route([([0], 10), ([0, 1], 20)], [12, 18]) == [10, 20]
    assert route([([0], 10), ([0, 1], 20)], [30, 20]) in ([20, 30], [10, 40])
    assert route([([0], 0)], [0]) == [0]


def test_mix_comes_near_its_targets_and_repeats_itself(documents):
    rng = random.Random(5)
    texts = [("w " * rng.randrange(1, 60), rng.choice("aaaaabc")) for _ in range(300)] + [(None, "a"), ("w w", None)]
    docs = documents(texts)
    rows = [(r.doc_id, r.text, r.source) for r in mixed(docs).collect()]
    assert sorted(rows, key=str) == sorted(((r.doc_id, r.text, r.source) for r in mixed(docs).collect()), key=str)
    sizes, taken = Counter(), Counter()
    for text, source in texts:
        sizes[source] += len((text or "").split())
    for _, text, source in rows:
        taken[source] += len((text or "").split())
    names = ["a", "b", "c", None]
    targets = capped_targets([sizes[n] for n in names], [5, 2, 1, 5])
    assert max(Counter(i for i, _, _ in rows).values()) <= 3
    assert all(abs(taken[n] - t) <= 0.01 * t for n, t in zip(names, targets))
    assert mixed(docs.where("doc_id < 0")).count() == 0


def test_mix_finds_room_for_long_documents_and_goes_on_after_those_that_do_not_fit(spark):
    # In this order 90 short documents come before a long one, and 5 equal rows after it.
    rows = [(i << 52, 100) for i in range(90)] + [(90 << 52, 100_000)] + [(91 << 52, 90)] * 5 + [(i << 52, 100) for i in range(92, 1000)]
    sized = spark.createDataFrame(rows, "order long, size long").withColumn("members", F.array(F.lit("a")))
    for quota in (100_350, 109_000, 9_300, 50):
        mix = plan_mix(sized, {"a": quota})
        got = {(r.order >> 52): r.copies for r in mix.copies(sized, F.col("members"), F.col("order"), F.col("size")).collect()}
        left, expected = quota, {}
        places = [(i, 100_000 if i == 90 else 450 if i == 91 else 100) for i in range(1000)]
        for place, words in sorted(places, key=lambda p: -p[1] if 10 * p[1] > quota else 0):
            expected[place] = int(words <= left)
            left -= words * expected[place]
        assert got == expected


def test_shards_are_even_and_keep_copies_together(documents):
    texts = [f"text {i} " + "x" * (i * 37 % 500) for i in range(2000)]
    texts += [f"copied {i % 40}" for i in range(400)] + ["the same " * 10] * 3000 + [None, "", "y" * 30000]
    rows = shard_documents(documents(texts), shards=8).collect()
    assert len(rows) == len(texts)
    sizes, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[texts[r.doc_id]].add(r.shard)
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(places[f"copied {i}"]) > 1 for i in range(40)) == 0
    assert len(places["the same " * 10]) < 8


@pytest.mark.parametrize("common", [0, 4000])
def test_shards_are_even_where_every_text_has_copies(documents, common):
    texts = [f"text {i} " + "x" * (i * 37 % 500) for i in range(6000)] * 2 + ["the same " * 20] * common
    rows = shard_documents(documents(texts)).collect()
    sizes, places = Counter(), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        places[texts[r.doc_id]].add(r.shard)
    mean = sum(sizes.values()) / 24
    assert len(rows) == len(texts) and len(sizes) == 24
    assert all(abs(size - mean) < 0.01 * mean for size in sizes.values())
    assert sum(len(p) == 1 for p in places.values()) > 0.95 * len(places)


def test_sharding_an_empty_table(documents):
    assert shard_documents(documents(["a"]).where("doc_id < 0")).count() == 0
