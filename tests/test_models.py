"""Every learner fits a separable set without error and labels held-out rows correctly."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from postsieve.operators import models, sampling
from postsieve.operators.vectors import FeatureSpace
from postsieve.session import run_dir

# Made-up posts: three marker words per class and shared filler words.
MARKERS = {0: ["traffic", "concert", "football"], 1: ["wheeze", "inhaler", "cough"]}
FILLER = ["today", "city", "people", "morning", "really", "going"]


def _posts(n_per_class, seed):
    rng = random.Random(seed)
    rows = []
    for label in (0, 1):
        for i in range(n_per_class):
            words = rng.sample(FILLER, 3) + rng.sample(MARKERS[label], 2)
            rows.append((label * 1000 + i + seed * 10000, label, words))
    return rows


def features_of(spark, train, *others):
    """The feature space of ``train``, then the cells and vectors of each table of term lists."""
    counts = [df.select("doc_id", F.explode("terms").alias("term")).groupBy("doc_id", "term") for df in (train, *others)]
    counts = [c.agg(F.count(F.lit(1)).alias("tf")) for c in counts]
    folder = run_dir(spark, "test_models")
    space = FeatureSpace.fit("tf", counts[0], train.count(), folder)
    cells = [space.weights(c) for c in counts]
    sets = zip(cells, (train, *others))
    return space, [(c, space.save_vectors(c, df.drop("terms"), f"{folder}/{i}")) for i, (c, df) in enumerate(sets)]


@pytest.fixture(scope="module")
def separable(spark):
    train = spark.createDataFrame(_posts(40, 1), "doc_id bigint, label int, terms array<string>")
    test = spark.createDataFrame(_posts(10, 2), "doc_id bigint, label int, terms array<string>")
    space, sets = features_of(spark, train, test)
    return space, *sets


@pytest.mark.parametrize("name", ["svm", "random_forest", "tree", "maxent"])
def test_mllib_learners_separate(spark, separable, name):
    _, (_, train), (_, test) = separable
    model = models.fit_mllib(name, train)
    for rows in (train, test):
        pred = models.predict_mllib(model, rows).join(rows.select("doc_id", "label"), "doc_id")
        assert pred.count() == rows.count()
        assert pred.filter(F.col("predicted") != F.col("label")).count() == 0
        if name != "svm":
            assert pred.filter((F.col("confidence") < 0.5) | (F.col("confidence") > 1)).count() == 0


@pytest.mark.parametrize("n_noise", [0, 2500])
def test_stabilised_lda_uses_every_term(spark, n_noise):
    """One term separates the classes; thousands of others are in one post each."""
    noise = [f"noise{i}" for i in range(n_noise)]
    rows = [(i, i % 3 // 2, ["marker"] * (i % 3 == 2) + noise[i * 40 : i * 40 + 40]) for i in range(60)]
    train = spark.createDataFrame(rows, "doc_id bigint, label int, terms array<string>")
    space, [(cells, vectors)] = features_of(spark, train)
    lda = models.StabilisedLDA.fit(vectors)
    got = {r.doc_id: r.predicted for r in lda.predict(cells, train.select("doc_id")).collect()}
    assert lda.n_features == space.n_terms == 1 + min(n_noise, 2400)
    if not n_noise:
        assert got == {i: label for i, label, _ in rows}


def test_stabilised_lda_separates(spark, separable):
    space, (_, train), (cells, test) = separable
    lda = models.StabilisedLDA.fit(train)
    pred = lda.predict(cells, test.select("doc_id")).join(test.select("doc_id", "label"), "doc_id")
    assert pred.count() == 20
    assert pred.filter(F.col("predicted") != F.col("label")).count() == 0
    assert lda.n_components >= 1 and lda.n_features <= space.n_terms


def test_vectors_hold_every_known_cell(spark, separable):
    space, *sets = separable
    for cells, vectors in sets:
        expected = {(r.doc_id, r["rank"] - 1, r.w) for r in cells.collect()}
        rows = vectors.collect()
        got = {(r.doc_id, int(i), v) for r in rows for i, v in zip(r.features.indices, r.features.values)}
        assert got == expected and all(r.features.size == space.n_terms for r in rows)


def test_training_posts_are_limited_by_hash(spark):
    rows = spark.range(50).withColumnRenamed("id", "doc_id")
    kept = {r.doc_id for r in sampling.at_most(rows, 20).collect()}
    assert len(kept) == 20 and kept == {r.doc_id for r in sampling.at_most(rows.repartition(7), 20).collect()}
    assert sampling.at_most(rows, 50).count() == 50
