import os
import random

import pytest
from helpers_llm import documents, fold, prose, words

from postsieve.llm import near_duplicates
from postsieve.llm.near_duplicates import Rule, near_duplicate_classes


def brute_force(rows, rule):
    """Set sizes and smallest reachable ids by comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        w, n = words(fold(text)), rule.words
        sets[doc_id] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(sets, key=lambda d: len(sets[d]))
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if 100 * len(sets[a]) < rule.percent * len(sets[b]):
                break
            shared = len(sets[a] & sets[b])
            if sets[a] and 100 * shared >= rule.percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(s), root(d)) for d, s in sets.items()}


def classes(df, rule):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(df, rule).collect()}


@pytest.mark.parametrize("rule", [Rule(), Rule(words=4, percent=85)])
def test_matches_all_pairs_comparison_on_documents(spark, data_root, rule):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    expected = brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], rule)
    assert len({c for _, c in expected.values()}) < len(expected)
    assert classes(docs, rule) == expected


def test_finds_every_link_near_the_threshold_at_every_size(spark):
    rng, texts = random.Random(3), ["", None, " \t\n", "one", "One", "one two", "x" * 200_000]
    for size in (*range(2, 40), 60, 90, 150, 400, 900):
        for _ in range(4):
            base = prose(rng, size).split()
            texts.append(" ".join(base))
            for edits in (1, 1 + size // 60, 1 + size // 45):
                copy = list(base)
                for _ in range(edits):
                    at = rng.randrange(len(copy) + 1)
                    copy[at : at + rng.randrange(2)] = [f"new{rng.randrange(999)}"] * rng.randrange(2)
                texts.append(" ".join(copy))
    texts += texts[::7]
    expected = brute_force(list(enumerate(texts)), Rule(words=4, percent=85))
    for most_slices in (48, None):
        assert classes(documents(spark, texts), Rule(words=4, percent=85, most_slices=most_slices)) == expected


def test_a_chain_of_links_in_one_crowded_tile_is_followed(spark):
    """Each copy changes a further place, so the ends of the chain aren't alike."""
    rng = random.Random(5)
    base = prose(rng, 300, 5000).split()
    texts = []
    for i in range(90):
        base[(i * 7) % 300] = f"changed{i}"
        texts.append(" ".join(base))
    rng.shuffle(texts)
    rule = Rule(words=4, percent=85)
    assert classes(documents(spark, texts), rule) == brute_force(list(enumerate(texts)), rule)


def test_copies_of_one_text_with_few_and_many_edits(spark):
    """A crowd in which some members link with the closest copy, some only with each other, some with none."""
    rng = random.Random(8)
    base, texts = prose(rng, 200, 5000).split(), []
    for i in range(250):
        copy = list(base)
        for _ in range(rng.randrange(12)):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([[], [f"e{rng.randrange(99)}"], [f"e{rng.randrange(99)}", copy[at]]])
        texts.append(" ".join(copy))
        if i % 5 == 0:
            copy[rng.randrange(len(copy))] = "sibling"
            texts.append(" ".join(copy))
    for rule in (Rule(words=4, percent=85), Rule(words=3, percent=90)):
        expected = brute_force(list(enumerate(texts)), rule)
        assert len({c for _, c in expected.values()}) > 20
        assert classes(documents(spark, texts), rule) == expected


def test_copies_of_similar_templates_meet_heads_not_each_other(spark, monkeypatch):
    """Templates share most words without linking. Twice the copies make about twice the comparisons."""
    compared = []

    def counting(pairs, texts, rule, compare=near_duplicates._compare):
        pairs = pairs.cache()
        compared[-1] += pairs.count()
        return compare(pairs, texts, rule)

    monkeypatch.setattr(near_duplicates, "_compare", counting)
    rng, rule = random.Random(6), Rule(words=4, percent=85)
    base = prose(rng, 300, 5000).split()
    templates = [base[:210] + prose(rng, 90, 5000).split() for _ in range(3)]
    for copies in (100, 200):
        texts = []
        for i in range(3 * copies):
            copy = list(templates[i % 3])
            copy[rng.randrange(len(copy))] = f"edit{i}"
            texts.append(" ".join(copy))
        compared.append(0)
        expected = brute_force(list(enumerate(texts)), rule)
        assert len({c for _, c in expected.values()}) == 3
        assert classes(documents(spark, texts), rule) == expected
    assert compared[0] < 30 * 300 and compared[1] < 2.5 * compared[0]


def test_empty_table_and_odd_keys(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (7, "A b c"), (7, "other words here")]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, None), (4, 4), (4, 4), (7, 4), (7, 4)]
