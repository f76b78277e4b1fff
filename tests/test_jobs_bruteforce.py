"""Term-table jobs recomputed by brute force in pandas from the token lists they start from."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from postsieve.plans import bayes_jobs, experiment
from postsieve.plans.corpus import Corpus


@pytest.fixture(scope="module")
def token_lists(spark, sf001):
    rows = Corpus(spark, sf001).labeled_tokens.collect()
    return {r["doc_id"]: list(r["tokens"]) for r in rows}


def test_pool_source_profile_adds_up(spark, sf0001):
    from pyspark.sql import functions as F

    from postsieve.plans import bayes_jobs

    profile = bayes_jobs.pool_source_profile(spark, sf0001)
    corpus = Corpus(spark, sf0001)
    preds = bayes_jobs.pool_predictions(corpus)
    totals = profile.agg(F.sum("n_pool"), F.sum("n_predicted_relevant"), F.sum("n_confident_relevant")).first()
    assert totals[0] == corpus.raw_pool.count()
    assert totals[1] == preds.filter("predicted = 1").count()
    assert totals[2] == preds.filter("predicted = 1 AND confidence >= 0.95").count()
    assert profile.count() == corpus.raw_pool.select("source").distinct().count()


def test_loaded_naive_bayes_model_scores_as_before(spark, sf0001):
    key = ["doc_id", "predicted", F.round("score_0", 9), F.round("score_1", 9)]
    before = bayes_jobs.nb_predict(spark, sf0001).select(*key).collect()
    assert sorted(bayes_jobs.model_roundtrip(spark, sf0001).select(*key).collect()) == sorted(before)


def test_experiments_are_ranked_by_f1_of_the_relevant_class(spark, monkeypatch):
    f1 = {"tf": 0.5, "tfidf": None, "trigram": 0.7}

    def report(corpus, kind):
        rows = [("m1", c, 0.1, 0.2, f1[kind]) for c in ("Relevant", "Not Relevant")] + [("m2", "Relevant", 0.1, 0.2, 0.6)]
        return spark.createDataFrame(rows, "model string, class string, precision double, recall double, f1 double")

    monkeypatch.setattr(experiment, "run_experiment", report)
    rows = sorted(experiment.compare_experiments(spark, "unused").collect(), key=lambda r: r["rank"])
    assert [(r["features"], r["model"]) for r in rows] == [
        ("trigram", "m1"), ("tf", "m2"), ("tfidf", "m2"), ("trigram", "m2"), ("tf", "m1"), ("tfidf", "m1")
    ]


def test_reliable_source_experiment_tries_posts_of_trusted_clients(spark, sf0001, monkeypatch):
    monkeypatch.setattr(experiment, "run_experiment", lambda corpus, kind, classified, name: classified)
    got = {r["doc_id"] for r in experiment.experiment_reliable_sources(spark, sf0001).collect()}
    rows = Corpus(spark, sf0001).classified.collect()
    trusted = {r["source"] for r in rows if r["label"] == 1}
    assert got == {r["doc_id"] for r in rows if r["source"] in trusted}
