"""Experiments from end to end: naive Bayes rows recomputed on dense rows, saved models used again."""

from __future__ import annotations

import math
from collections import Counter

import dense_bayes
import pytest
from postsieve.plans import experiment
from postsieve.plans.corpus import Corpus


def term_counts(tokens: list[str], kind: str) -> Counter:
    if kind == "trigram":
        return Counter(" ".join(tokens[i : i + 3]) for i in range(len(tokens) - 2))
    return Counter(t for t in tokens if len(t) >= 3)


def weights(counts: dict, train: dict, kind: str) -> dict:
    """Term weights of all posts, with the vocabulary and document frequencies of the training posts."""
    df = Counter(t for d in train for t in counts[d])
    known = {d: {t: n for t, n in c.items() if t in df} for d, c in counts.items()}
    if kind != "tfidf":
        return known
    return {d: {t: n / sum(c.values()) * math.log2(len(train) / df[t]) for t, n in c.items()} for d, c in known.items()}


def test_feature_vectors_cover_training_and_test_posts(spark, sf0001):
    corpus = Corpus(spark, sf0001)
    counts = {r["doc_id"]: term_counts(list(r["tokens"]), "tf") for r in corpus.labeled_tokens.collect()}
    rows = experiment.feature_vectors(spark, sf0001).collect()
    terms = {t for r in rows if r["split"] == "train" for t in counts[r["doc_id"]]}
    df = Counter(t for r in rows if r["split"] == "train" for t in counts[r["doc_id"]])
    ranked = sorted(terms, key=lambda t: (-df[t], t))
    for r in rows:
        assert r["n_terms"] == r["features"].size == len(ranked)
        got = {ranked[i]: v for i, v in zip(r["features"].indices, r["features"].values)}
        assert got == {t: n for t, n in counts[r["doc_id"]].items() if t in terms}
    assert {r["doc_id"] for r in rows if r["split"] == "test"} == {r["doc_id"] for r in corpus.test.collect()}


def test_weighting_relevant_posts_keeps_the_test_set(spark, sf0001):
    rows = experiment.tree_class_weights(spark, sf0001).collect()
    assert sorted((r["relevant_weight"], r["class"]) for r in rows) == [
        (w, c) for w in (1, 10) for c in ("Not Relevant", "Relevant")
    ]
    assert len({sum(r["n_predicted"] for r in rows if r["relevant_weight"] == w) for w in (1, 10)}) == 1
