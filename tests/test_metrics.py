"""Confusion cells and per-class metrics on the worked 50/10/5/35 case."""

from __future__ import annotations

import pytest

from postsieve.operators import metrics


def _pred(spark, cells):
    rows = []
    for (a, p), n in cells.items():
        rows += [(a, p)] * n
    return spark.createDataFrame(rows, "actual int, predicted int")


def test_worked_case(spark):
    counts = metrics.confusion_counts(_pred(spark, {(0, 0): 50, (0, 1): 10, (1, 0): 5, (1, 1): 35}))
    m = {r["class"]: r for r in metrics.class_metrics(counts).collect()}
    nr, r = m["Not Relevant"], m["Relevant"]
    assert nr["accuracy"] == pytest.approx(0.85) and r["accuracy"] == pytest.approx(0.85)
    assert (round(nr["precision"], 6), round(nr["recall"], 6)) == (0.909091, 0.833333)
    assert (round(r["precision"], 6), round(r["recall"], 6)) == (0.777778, 0.875)
    assert (round(nr["f1"], 6), round(nr["f2"], 6)) == (0.869565, 0.847458)
    assert (round(r["f1"], 6), round(r["f2"], 6)) == (0.823529, 0.853659)
    assert (round(nr["specificity"], 6), round(r["specificity"], 6)) == (0.875, 0.833333)
    assert (nr["n_total"], nr["n_actual"], nr["n_predicted"], nr["tp"], nr["correct"], nr["wrong"]) == (100, 60, 55, 50, 85, 15)
    grid = {(x["actual"], x["predicted"]): x["n"] for x in metrics.confusion_matrix(counts).collect()}
    assert grid == {
        ("Not Relevant", "Not Relevant"): 50,
        ("Not Relevant", "Relevant"): 10,
        ("Relevant", "Not Relevant"): 5,
        ("Relevant", "Relevant"): 35,
    }


def test_class_never_predicted(spark):
    counts = metrics.confusion_counts(_pred(spark, {(0, 0): 7, (1, 0): 3}))
    r = {x["class"]: x for x in metrics.class_metrics(counts).collect()}["Relevant"]
    assert r["recall"] == 0.0 and r["precision"] is None and r["f1"] is None and r["f2"] is None
    grid = {(x["actual"], x["predicted"]): x["n"] for x in metrics.confusion_matrix(counts).collect()}
    assert grid[("Relevant", "Relevant")] == 0 and len(grid) == 4


def test_empty_predictions_give_null_ratios(spark):
    counts = metrics.confusion_counts(spark.createDataFrame([], "actual int, predicted int"))
    for x in metrics.class_metrics(counts).collect():
        assert x["n_total"] == 0 and x["accuracy"] is None and x["precision"] is None
