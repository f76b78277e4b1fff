"""Confusion matrices and per-class test metrics for two classes.

Counts come from one aggregation pass with four conditional sums, so a class
that is never predicted still has its cells (as zeros) and no grid join is
needed. Every ratio uses ``try_divide``: an undefined ratio is null, not an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.operators.posts import CLASS_NAMES

CELLS = [(a, p) for a in (0, 1) for p in (0, 1)]


def confusion_counts(pred: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key group with ``c{actual}{predicted}`` cell counts."""
    keys = keys or []
    aggs = [
        F.coalesce(
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), 1).otherwise(0)), F.lit(0)
        ).cast("bigint").alias(f"c{a}{p}")
        for a, p in CELLS
    ]
    if keys:
        return pred.groupBy(*keys).agg(*aggs)
    return pred.agg(*aggs)


def confusion_matrix(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(keys..., actual, predicted, n)``: four rows per group, class names as text."""
    keys = keys or []
    cells = F.array(
        *[
            F.struct(
                F.lit(CLASS_NAMES[a]).alias("actual"), F.lit(CLASS_NAMES[p]).alias("predicted"), F.col(f"c{a}{p}").alias("n")
            )
            for a, p in CELLS
        ]
    )
    return counts.select(*keys, F.explode(cells).alias("cell")).select(*keys, "cell.actual", "cell.predicted", "cell.n")


def f_score(precision: Column, recall: Column, beta: float) -> Column:
    b2 = beta * beta
    return F.try_divide((1 + b2) * precision * recall, b2 * precision + recall)


def class_metrics(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per class: margins, accuracy, precision, recall, F1, F2 and specificity."""
    keys = keys or []
    total = sum((F.col(f"c{a}{p}") for a, p in CELLS), F.lit(0)).cast("bigint")
    correct = (F.col("c00") + F.col("c11")).cast("bigint")
    rows = []
    for c in (0, 1):
        o = 1 - c
        tp = F.col(f"c{c}{c}")
        n_actual = F.col(f"c{c}0") + F.col(f"c{c}1")
        n_predicted = F.col(f"c0{c}") + F.col(f"c1{c}")
        tn = F.col(f"c{o}{o}")
        fp = F.col(f"c{o}{c}")
        precision = F.try_divide(tp.cast("double"), n_predicted.cast("double"))
        recall = F.try_divide(tp.cast("double"), n_actual.cast("double"))
        rows.append(
            F.struct(
                F.lit(CLASS_NAMES[c]).alias("class"),
                total.alias("n_total"),
                n_actual.cast("bigint").alias("n_actual"),
                n_predicted.cast("bigint").alias("n_predicted"),
                tp.cast("bigint").alias("tp"),
                correct.alias("correct"),
                (total - correct).cast("bigint").alias("wrong"),
                F.try_divide(correct.cast("double"), total.cast("double")).alias("accuracy"),
                precision.alias("precision"),
                recall.alias("recall"),
                f_score(precision, recall, 1.0).alias("f1"),
                f_score(precision, recall, 2.0).alias("f2"),
                F.try_divide(tn.cast("double"), (tn + fp).cast("double")).alias("specificity"),
                F.try_divide(n_actual.cast("double"), total.cast("double")).alias("actual_share"),
                F.try_divide(n_predicted.cast("double"), total.cast("double")).alias("predicted_share"),
            )
        )
    return counts.select(*keys, F.explode(F.array(*rows)).alias("m")).select(*keys, "m.*")


REPORT_COLUMNS = ["class", "accuracy", "precision", "recall", "f1", "f2"]
EXPERIMENT_COLUMNS = ["class", "n_actual", "n_predicted", "tp", "accuracy", "precision", "recall", "f1", "f2"]


def performance_report(pred: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or []
    return class_metrics(confusion_counts(pred, keys), keys).select(*keys, *REPORT_COLUMNS)
