"""Saved reports and threshold tables agree with what the jobs return."""

from __future__ import annotations

import pytest

from postsieve.operators.models import MLLIB_MODELS
from postsieve.plans import bayes_jobs, experiment
from postsieve.plans.corpus import Corpus
from postsieve.session import run_dir


@pytest.fixture(scope="module")
def saved(spark, sf0001):
    out = run_dir(spark, "test_reports")
    corpus = Corpus(spark, sf0001)
    report = {(r["model"], r["class"]): r for r in experiment.run_experiment(corpus, "trigram", out=out).collect()}
    return corpus, report, experiment.read_reports(spark, out).collect()


def test_saved_reports_hold_every_model_and_class(saved):
    corpus, report, rows = saved
    assert {(r["model"], r["class"]) for r in rows} == set(report)
    assert len(rows) == 2 * (1 + len(MLLIB_MODELS))
    sizes = {r["label"]: r["count"] for r in corpus.test.groupBy("label").count().collect()}
    assert all(r["n_actual"] == sizes[int(r["class"] == "Relevant")] for r in rows)


def test_metrics_follow_from_the_saved_matrix(saved):
    _, report, rows = saved
    by_key = {(r["model"], r["class"]): r for r in rows}
    for (model, name), r in by_key.items():
        both = [by_key[model, c] for c in ("Not Relevant", "Relevant")]
        cell = "pred_relevant" if name == "Relevant" else "pred_not_relevant"
        predicted, right = sum(b[cell] for b in both), r[cell]
        correct = both[0]["pred_not_relevant"] + both[1]["pred_relevant"]
        assert r["accuracy"] == pytest.approx(correct / sum(b["n_actual"] for b in both))
        assert r["precision"] == (pytest.approx(right / predicted) if predicted else None)
        assert r["recall"] == pytest.approx(right / r["n_actual"])
        for metric in ("accuracy", "precision", "recall", "f1", "f2"):
            assert r[metric] == report[model, name][metric]


def test_thresholds_count_what_each_would_accept(spark, sf0001):
    corpus = Corpus(spark, sf0001)
    test = bayes_jobs.test_predictions(corpus).collect()
    pool = bayes_jobs.pool_predictions(corpus).collect()
    rows = bayes_jobs.acceptance_thresholds(spark, sf0001).collect()
    assert len(rows) == 14
    for r in rows:
        c = int(r["class"] == "Relevant")
        accepted = [t for t in test if t["predicted"] == c and t["confidence"] >= r["threshold_pct"] / 100]
        right = sum(t["actual"] == c for t in accepted)
        assert (r["n_test"], r["n_correct"]) == (len(accepted), right)
        assert r["precision"] == (right / len(accepted) if accepted else None)
        assert r["n_pool"] == sum(p["predicted"] == c and p["confidence"] >= r["threshold_pct"] / 100 for p in pool)
