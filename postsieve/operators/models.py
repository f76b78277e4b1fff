"""Classifiers over sparse term features: MLlib's linear learners, trees and a stabilised LDA.

Features are sparse vectors over the training vocabulary. A model has one number or more per
term on the driver, so training sets are limited: see ``sampling.MAX_TRAINING_POSTS``.

The stabilised linear discriminant (after Läuter, Glimm and Kropf, 1998) needs no
dense rows: overall and per-class moments and the correlation matrix come from
Spark aggregates, the p x p eigen-problem and the k x k discriminant are solved
on the driver, and the result folds back into one coefficient per term, so test
posts are scored by a sparse join like naive Bayes.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.operators import bayes
from postsieve.operators.trees import Growth, TermTrees
from postsieve.session import join_path

SEED = 42
SVM_COST = 3.0
FOREST_TREES = 200
MAX_DEPTH = 30
TREE_MIN_ROWS = 5
# The discriminant is fitted on the driver to at most this many training posts,
# chosen by a hash of their ids, with every term that they hold.
SLDA_MAX_ROWS = 4000
SLDA_COLUMN_BLOCK = 2000
# Added to the within-class scatter, relative to its mean variance: where a
# direction separates the classes perfectly, the scatter alone can't be inverted.
SLDA_RIDGE = 1e-6
COEFFICIENTS = "rank int, u_0 double, u_1 double"
MLLIB_MODELS = ("svm", "random_forest", "tree", "slda", "maxent")
TREE_MODELS = {
    "random_forest": Growth(n_trees=FOREST_TREES, forest=True, max_depth=MAX_DEPTH, seed=SEED),
    "tree": Growth(entropy=True, min_rows=TREE_MIN_ROWS, max_depth=MAX_DEPTH, seed=SEED),
}
ROWS_PER_TRAINING_PARTITION = 200_000
# Convergence tolerance of the SVM solver, as is usual. A tenth of it takes five times as long for the same labels.
SVM_TOLERANCE = 1e-3


def build_learner(name: str, n_train: int):
    if name == "svm":
        # C-SVM with cost C equals a hinge loss averaged over n rows with L2 weight 1/(C n).
        return LinearSVC(
            regParam=1.0 / (SVM_COST * max(n_train, 1)), standardization=False, maxIter=200, tol=SVM_TOLERANCE
        )
    if name == "maxent":
        return LogisticRegression(regParam=0.0, maxIter=200, standardization=False)
    raise ValueError(name)


def fit_mllib(name: str, train: DataFrame, relevant_weight: int = 1):
    """Fit a learner on ``(doc_id, features, label)`` rows; a relevant row counts ``relevant_weight`` times.

    MLlib's learners run one Spark job per iteration, so the training rows are
    cached in partitions sized by row count: small sets do not pay per-task
    overhead hundreds of times, large sets still spread over many tasks.
    MLlib's trees would keep each row with all its zeros, so trees have a learner of their own.
    """
    if name in TREE_MODELS:
        return TermTrees.fit(train, replace(TREE_MODELS[name], relevant_weight=relevant_weight))
    rows = train.select("features", F.col("label").cast("double").alias("label"))
    n = rows.count()
    learner = build_learner(name, n)
    if relevant_weight != 1:
        rows = rows.withColumn("weight", F.when(F.col("label") == 1, float(relevant_weight)).otherwise(1.0))
        learner = learner.setWeightCol("weight")
    cached = rows.repartition(max(1, -(-n // ROWS_PER_TRAINING_PARTITION))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return learner.fit(cached)
    finally:
        cached.unpersist()


def with_answers(model, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the struct ``name (predicted, confidence)``; confidence is null for the SVM (no probability)."""
    if isinstance(model, TermTrees):
        return model.label(rows, name)
    out = model.transform(rows)
    sure = F.array_max(vector_to_array("probability")) if "probability" in out.columns else F.lit(None)
    answer = F.struct(F.col("prediction").cast("int").alias("predicted"), sure.cast("double").alias("confidence"))
    return out.withColumn(name, answer).drop("prediction", "rawPrediction", "probability")


def predict_mllib(model, rows: DataFrame) -> DataFrame:
    """``(doc_id, predicted, confidence)`` of each row."""
    return with_answers(model, rows, "answer").select("doc_id", "answer.predicted", "answer.confidence")


class StabilisedLDA:
    """Two-class LDA on the principal components (eigenvalue > 1) of standardised features."""

    def __init__(self, coefficients: DataFrame, intercepts: dict[int, float], n_components: int, n_features: int):
        self.coefficients = coefficients  # (rank, u_0, u_1), term ranks from 1
        self.intercepts = intercepts
        self.n_components = n_components
        self.n_features = n_features

    @classmethod
    def fit(cls, train: DataFrame, max_rows: int = SLDA_MAX_ROWS) -> "StabilisedLDA":
        """Fit to ``(doc_id, features, label)`` rows.

        The components come from the rows x rows matrix of inner products, which has the same
        eigenvalues as the terms x terms correlations, so the vocabulary may be large.
        """
        spark = train.sparkSession
        chosen = train.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("features", "label").collect()
        labels = np.array([int(r["label"]) for r in chosen])
        n, p = len(chosen), chosen[0]["features"].size if chosen else 0
        sparse = [(r["features"].indices, r["features"].values) for r in chosen]
        owner = np.repeat(np.arange(n), [len(i) for i, _ in sparse])
        column = np.concatenate([i for i, _ in sparse]) if n else np.zeros(0, int)
        value = np.concatenate([v for _, v in sparse]) if n else np.zeros(0)
        mean = np.bincount(column, value, p) / max(n, 1)
        deviation = np.bincount(column, (value - mean[column]) ** 2, p) + (n - np.bincount(column, minlength=p)) * mean**2
        keep = np.flatnonzero(deviation > 1e-12)
        if not len(keep) or n < 3:
            return cls(spark.createDataFrame([], COEFFICIENTS), {0: 0.0, 1: -1.0}, 0, 0)
        mu, sd = mean[keep], np.sqrt(deviation[keep] / (n - 1))
        place = np.full(p, -1)
        place[keep] = np.arange(len(keep))
        at = place[column]

        def standardised(first: int) -> np.ndarray:
            last = min(first + SLDA_COLUMN_BLOCK, len(keep))
            block = np.zeros((n, last - first))
            inside = (at >= first) & (at < last)
            block[owner[inside], at[inside] - first] = value[inside]
            return (block - mu[first:last]) / sd[first:last]

        blocks = range(0, len(keep), SLDA_COLUMN_BLOCK)
        gram = sum(z @ z.T for z in map(standardised, blocks)) / (n - 1)
        eigval, eigvec = np.linalg.eigh(gram)
        order = np.argsort(-eigval)
        k = max(1, int(np.sum(eigval > 1.0 + 1e-9)))
        lam, rows = eigval[order[:k]], eigvec[:, order[:k]]
        P = np.vstack([standardised(first).T @ rows for first in blocks]) / np.sqrt((n - 1) * lam)

        scores = rows * np.sqrt((n - 1) * lam)
        counts = {int(c): int(m) for c, m in zip(*np.unique(labels, return_counts=True))}
        proj = {c: scores[labels == c].mean(axis=0) for c in counts}
        total = (n - 1) * np.diag(lam)
        between = sum(cnt * np.outer(proj[c], proj[c]) for c, cnt in counts.items())
        within = (total - between) / max(n - len(counts), 1) + SLDA_RIDGE * lam.mean() * np.eye(k)
        within_inv = np.linalg.inv(within)
        coef, intercepts = {}, {}
        for c in (0, 1):
            if c not in counts:
                coef[c] = np.zeros(len(keep))
                intercepts[c] = -math.inf
                continue
            a = within_inv @ proj[c]
            b = -0.5 * float(proj[c] @ a) + math.log(counts[c] / n)
            w = P @ a
            u = w / sd
            coef[c] = u
            intercepts[c] = b - float(mu @ u)
        table = spark.createDataFrame(
            [(int(i) + 1, float(coef[0][j]), float(coef[1][j])) for j, i in enumerate(keep)], COEFFICIENTS
        )
        return cls(table, intercepts, k, len(keep))

    def predict(self, weights: DataFrame, docs: DataFrame) -> DataFrame:
        """``(doc_id, predicted, confidence)`` from a sparse join of post cells ``(doc_id, rank, w)`` to coefficients."""
        cells = weights.join(docs.select("doc_id"), "doc_id", "left_semi").join(self.coefficients, "rank")
        x = F.col("w")
        sums = cells.groupBy("doc_id").agg(F.sum(x * F.col("u_0")).alias("d0"), F.sum(x * F.col("u_1")).alias("d1"))
        scored = docs.select("doc_id").join(sums, "doc_id", "left").select(
            "doc_id",
            (F.lit(self.intercepts[0]) + F.coalesce("d0", F.lit(0.0))).alias("score_0"),
            (F.lit(self.intercepts[1]) + F.coalesce("d1", F.lit(0.0))).alias("score_1"),
        )
        return bayes.label_with_confidence(scored).select("doc_id", "predicted", "confidence")

    def save(self, path: str) -> None:
        self.coefficients.write.mode("overwrite").parquet(join_path(path, "coefficients"))
        about = (self.intercepts[0], self.intercepts[1], self.n_components, self.n_features)
        about = self.coefficients.sparkSession.createDataFrame([about], "b_0 double, b_1 double, components int, features int")
        about.coalesce(1).write.mode("overwrite").parquet(join_path(path, "about"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StabilisedLDA":
        about = spark.read.parquet(join_path(path, "about")).first()
        coefficients = spark.read.parquet(join_path(path, "coefficients"))
        return cls(coefficients, {0: about["b_0"], 1: about["b_1"]}, about["components"], about["features"])
