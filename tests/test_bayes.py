"""Sparse Gaussian naive Bayes against the hand-worked case and a dense NumPy version."""

from __future__ import annotations

import math

import numpy as np
import pytest
from dense_bayes import dense_scores
from pyspark.sql import functions as F

from postsieve.operators import bayes, features

TRAIN = {1: (0, 1), 2: (2, 3), 3: (1, 0), 4: (3, 0)}
TRAIN_LABELS = [(1, 0), (2, 0), (3, 1), (4, 1)]
TEST = {11: (2, 0), 12: (0, 0), 13: (2, 1), 14: (1, 2)}
EXPECTED = {
    11: (-4.474171, 0.628960, 0.993959),
    12: (-4.474171, -0.371040, 0.983748),
    13: (-3.724171, -554.926595, 0.0),
    14: (-3.224171, -5.715217, 0.076488),
}


def _cells(spark, rows):
    data = [(d, t, float(x)) for d, xs in rows.items() for t, x in zip(("ta", "tb"), xs) if x]
    return spark.createDataFrame(data, "doc_id bigint, term string, tf double")


def test_statistics_small_case(spark):
    labels = spark.createDataFrame(TRAIN_LABELS, "doc_id bigint, label int")
    stats = {(r["label"], r["term"]): r for r in bayes.fit(_cells(spark, TRAIN), labels).collect()}
    assert len(stats) == 4
    assert stats[(0, "ta")]["mean"] == pytest.approx(1.0) and stats[(0, "tb")]["mean"] == pytest.approx(2.0)
    assert stats[(0, "ta")]["sd"] == pytest.approx(math.sqrt(2)) and stats[(0, "tb")]["sd"] == pytest.approx(math.sqrt(2))
    assert stats[(1, "tb")]["sd"] == pytest.approx(0.03) and stats[(1, "tb")]["mean"] == 0.0
    assert stats[(1, "ta")]["prior"] == pytest.approx(0.5) and stats[(1, "ta")]["n_docs"] == 2


def test_scores_posteriors_and_acceptance(spark):
    labels = spark.createDataFrame(TRAIN_LABELS, "doc_id bigint, label int")
    stats = bayes.fit(_cells(spark, TRAIN), labels)
    docs = spark.createDataFrame([(d,) for d in TEST], "doc_id bigint")
    scored = bayes.label_with_confidence(bayes.scores(stats, _cells(spark, TEST), docs))
    got = {r["doc_id"]: r for r in scored.collect()}
    for d, (s0, s1, p1) in EXPECTED.items():
        assert got[d]["score_0"] == pytest.approx(s0, abs=1e-6)
        assert got[d]["score_1"] == pytest.approx(s1, abs=1e-6)
        conf = got[d]["confidence"]
        assert (p1 if got[d]["predicted"] == 1 else 1 - p1) == pytest.approx(conf, abs=1e-6)
    accepted = {d: r["predicted"] for d, r in got.items() if r["confidence"] >= 0.95}
    assert accepted == {11: 1, 12: 1, 13: 0}
    post = {(r["doc_id"], r["label"]): r["posterior"] for r in bayes.posteriors(bayes.scores(stats, _cells(spark, TEST), docs)).collect()}
    assert post[(14, 0)] == pytest.approx(0.923512, abs=1e-6)
    assert post[(11, 0)] == pytest.approx(0.006041, abs=1e-6)


def test_tie_goes_to_class_zero_with_confidence_half(spark):
    scored = spark.createDataFrame([(1, -2.0, -2.0)], "doc_id bigint, score_0 double, score_1 double")
    r = bayes.label_with_confidence(scored).first()
    assert r["predicted"] == 0 and r["confidence"] == pytest.approx(0.5)


def test_sparse_scores_equal_dense_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.poisson(0.6, size=(60, 12)).astype(float)
    y = np.array([i % 3 == 0 for i in range(60)], dtype=int)
    train, test = np.arange(40), np.arange(40, 60)
    cells = spark.createDataFrame(
        [(int(d), f"t{j:02d}", float(x[d, j])) for d in range(60) for j in range(12) if x[d, j]],
        "doc_id bigint, term string, tf double",
    )
    labels = spark.createDataFrame([(int(d), int(y[d])) for d in train], "doc_id bigint, label int")
    # The vocabulary is every term; a term absent from all training rows still scores.
    vocab = spark.createDataFrame([(f"t{j:02d}",) for j in range(12)], "term string")
    stats = bayes.fit(cells, labels, vocab=vocab)
    docs = spark.createDataFrame([(int(d),) for d in test], "doc_id bigint")
    got = {r["doc_id"]: (r["score_0"], r["score_1"]) for r in bayes.scores(stats, cells, docs).collect()}
    want = dense_scores(x[train], y[train], x[test])
    for i, d in enumerate(test):
        assert got[int(d)][0] == pytest.approx(want[i][0], abs=1e-6)
        assert got[int(d)][1] == pytest.approx(want[i][1], abs=1e-6)


def test_incremental_fit_equals_refit(spark):
    rng = np.random.default_rng(11)
    x = rng.poisson(0.8, size=(30, 8))
    cells = spark.createDataFrame(
        [(d, f"t{j}", float(x[d, j])) for d in range(30) for j in range(8) if x[d, j]],
        "doc_id bigint, term string, tf double",
    )
    first = spark.createDataFrame([(d, d % 2) for d in range(20)], "doc_id bigint, label int")
    second = spark.createDataFrame([(d, (d // 3) % 2) for d in range(20, 30)], "doc_id bigint, label int")
    vocab = cells.select("term").distinct()
    grown = bayes.RunningSums.of(cells.join(first, "doc_id", "left_semi"), first).add(
        cells.join(second, "doc_id", "left_semi"), second
    )
    a = {(r["label"], r["term"]): r for r in grown.statistics(vocab).collect()}
    b = {(r["label"], r["term"]): r for r in bayes.fit(cells, first.unionByName(second), vocab=vocab).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for col in ("n_docs", "prior", "mean", "sd"):
            assert a[k][col] == pytest.approx(b[k][col], abs=1e-9)


def test_wide_sums_state_gives_same_statistics(spark):
    labels = spark.createDataFrame(TRAIN_LABELS, "doc_id bigint, label int")
    cells = _cells(spark, TRAIN)
    long = {(r["label"], r["term"]): r for r in bayes.fit(cells, labels).collect()}
    wide = bayes.statistics_from_wide_sums(bayes.wide_sums(cells, labels), bayes.class_sizes(labels))
    for r in wide.collect():
        k = (r["label"], r["term"])
        assert r["mean"] == pytest.approx(long[k]["mean"]) and r["sd"] == pytest.approx(long[k]["sd"])
    assert F is not None


def test_pool_posts_are_scored_in_one_pass_with_their_columns(spark):
    """Posts without terms or with unknown terms only get a score too."""
    rows = [(1, "a", ["good", "good", "rare"]), (2, None, []), (3, "b", ["unknown"]), (4, "b", ["poor", "good"])]
    posts = spark.createDataFrame(rows, "doc_id long, source string, tokens array<string>")
    train = spark.createDataFrame(
        [(11, "good", 2), (12, "good", 1), (12, "poor", 1), (13, "poor", 3), (14, "rare", 1)],
        "doc_id long, term string, tf long",
    )
    labels = spark.createDataFrame([(11, 1), (12, 1), (13, 0), (14, 0)], "doc_id long, label int")
    stats = bayes.fit(train, labels)
    carried = posts.select(F.struct("doc_id", "source").alias("doc_id"), "tokens")
    got = bayes.scores_of_all(stats, features.term_counts(carried, keep_empty=True)).select("doc_id.*", "score_0", "score_1")
    want = bayes.scores(stats, features.term_counts(posts), posts).join(posts.select("doc_id", "source"), "doc_id")
    want = {r["doc_id"]: r for r in want.collect()}
    assert {r["doc_id"] for r in got.collect()} == {1, 2, 3, 4}
    for r in got.collect():
        w = want[r["doc_id"]]
        assert (r["source"], r["score_0"], r["score_1"]) == (w["source"], pytest.approx(w["score_0"]), pytest.approx(w["score_1"]))
