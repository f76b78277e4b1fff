"""Supervised experiments: six classifiers on one feature set, per-class test metrics.

The vocabulary and document frequencies come from the balanced training posts
only, and test posts are weighted with those training statistics, so nothing
about the test posts leaks into the features. doc_id is never a feature.
Every run writes a confusion matrix and a metrics file per model, the prepared
features and the fitted models under its own folder. ``Committee.load`` reads the
models back, ready to label new posts.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsieve.operators import metrics, models, sampling
from postsieve.operators.committee import BY_VECTOR, Committee, by_member
from postsieve.operators.posts import NEGATIVE, POSITIVE
from postsieve.operators.profile import table_shape
from postsieve.operators.vectors import KINDS, FeatureSpace
from postsieve.plans.corpus import Corpus
from postsieve.plans.preparation import reliable_sources
from postsieve.session import join_path, run_dir
from postsieve.sources import store


class Prepared:
    """A feature space fitted to the training posts, and the cells and vectors of both sets.

    ``counts`` has ``(doc_id, term, tf)`` of all posts.
    """

    def __init__(self, kind: str, counts: DataFrame, balanced: DataFrame, test: DataFrame, out: str):
        train = counts.join(balanced.select("doc_id"), "doc_id", "left_semi")
        self.space = FeatureSpace.fit(kind, train, balanced.count(), join_path(out, "models"))
        used = balanced.select("doc_id").unionByName(test.select("doc_id"))
        weights = self.space.weights(counts.join(used, "doc_id", "left_semi"))
        self.weights = store.roundtrip(counts.sparkSession, weights, join_path(out, "features"), "cells")
        self.train = self.space.save_vectors(self.weights, balanced, join_path(out, "features", "train"))
        self.test = self.space.save_vectors(self.weights, test, join_path(out, "features", "test"))


def evaluate(predictions: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (model, class): margins and metrics on the test posts."""
    joined = predictions.join(test.select("doc_id", F.col("label").alias("actual")), "doc_id")
    counts = metrics.confusion_counts(joined, ["model"])
    return counts, metrics.class_metrics(counts, ["model"])


def run_experiment(
    corpus: Corpus, kind: str, classified: DataFrame | None = None, name: str | None = None, out: str | None = None
) -> DataFrame:
    """Split, balance, weight, fit six models and report per-class test metrics.

    Reports, features and models go to ``out``, by default a new folder.
    """
    spark = corpus.spark
    classified = classified if classified is not None else corpus.classified
    split = sampling.train_test_split(classified.select("doc_id", "label")).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.filter(F.col("split") == "train").select("doc_id", "label")
    test = split.filter(F.col("split") == "test").select("doc_id", "label")
    balanced = sampling.at_most(sampling.undersample_majority(train)).persist(StorageLevel.MEMORY_AND_DISK)
    out = out or run_dir(spark, name or f"experiment_{kind}")
    table_shape("labeled_posts", corpus.raw_labeled).write.mode("overwrite").parquet(join_path(out, "profile"))
    sampling.class_counts(split, balanced).write.mode("overwrite").parquet(join_path(out, "class_counts"))
    counts = corpus.labeled_trigram_dtm if kind == "trigram" else corpus.labeled_dtm
    prepared = Prepared(kind, counts, balanced, test, out)
    committee = Committee.fit(prepared.space, prepared.weights, prepared.train).save(join_path(out, "models"))
    labelled = by_member(committee.label(prepared.weights, prepared.test))
    predictions = store.roundtrip(spark, labelled, out, "predictions")
    counts, per_class = evaluate(predictions, test)
    store.write_report_csv(metrics.confusion_matrix(counts, ["model"]), join_path(out, "confusion"), ["model"])
    report = per_class.select("model", *metrics.EXPERIMENT_COLUMNS)
    store.write_report_csv(report, join_path(out, "metrics"), ["model"])
    path = join_path(out, "report")
    report.write.mode("overwrite").parquet(path)
    for used in (split, balanced):
        used.unpersist()
    return spark.read.parquet(path)


def experiment_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six classifiers on unigram counts of labelled posts."""
    return run_experiment(Corpus(spark, data_dir), "tf")


def experiment_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six classifiers on TF-IDF weights of labelled posts."""
    return run_experiment(Corpus(spark, data_dir), "tfidf")


def experiment_trigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six classifiers on word-trigram counts of labelled posts."""
    return run_experiment(Corpus(spark, data_dir), "trigram")


def experiment_reliable_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unigram-count experiment on posts from trusted clients only."""
    corpus = Corpus(spark, data_dir)
    return run_experiment(corpus, "tf", reliable_sources(corpus.classified), "experiment_reliable_sources")


def compare_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eighteen feature-and-model combinations ranked by F1 on the relevant class."""
    corpus = Corpus(spark, data_dir)
    parts = [
        run_experiment(corpus, kind).filter(F.col("class") == "Relevant").select(
            F.lit(kind).alias("features"), "model", "precision", "recall", "f1"
        )
        for kind in KINDS
    ]
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # Eighteen rows: a window without partition is fine here.
    order = Window.orderBy(F.col("f1").desc_nulls_last(), "features", "model")
    return allrows.withColumn("rank", F.row_number().over(order).cast("int"))


def read_reports(spark: SparkSession, out: str) -> DataFrame:
    """The confusion-matrix and metrics files that an experiment saved under ``out``, one row per model and class."""
    cells = store.read_report_csv(spark, join_path(out, "confusion"), "actual string, predicted string, n bigint, model string")
    saved = store.read_report_csv(
        spark,
        join_path(out, "metrics"),
        "class string, n_actual bigint, n_predicted bigint, tp bigint, accuracy double, precision double, recall double, "
        "f1 double, f2 double, model string",
    )
    matrix = cells.groupBy("model", F.col("actual").alias("class")).agg(
        F.sum(F.when(F.col("predicted") == NEGATIVE, F.col("n")).otherwise(0)).alias("pred_not_relevant"),
        F.sum(F.when(F.col("predicted") == POSITIVE, F.col("n")).otherwise(0)).alias("pred_relevant"),
        F.sum("n").alias("n_actual"),
    )
    return matrix.join(saved.drop("n_actual", "n_predicted", "tp"), ["model", "class"])


def experiment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three feature experiments and read the reports that they save back as one table."""
    corpus = Corpus(spark, data_dir)
    root = run_dir(spark, "experiment_reports")
    reports = []
    for kind in KINDS:
        run_experiment(corpus, kind, out=join_path(root, kind))
        reports.append(read_reports(spark, join_path(root, kind)).select(F.lit(kind).alias("features"), "*"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named properties of each model that the unigram-count experiment saved."""
    out = run_dir(spark, "model_summary")
    run_experiment(Corpus(spark, data_dir), "tf", out=out)
    rows = Committee.load(spark, join_path(out, "models")).summary()
    return spark.createDataFrame(rows, "model string, property string, value string")


def _unigram_sets(corpus: Corpus, job: str) -> Prepared:
    """Unigram-count features of the balanced training posts and the test posts."""
    return Prepared("tf", corpus.labeled_dtm, sampling.at_most(corpus.balanced), corpus.test, run_dir(corpus.spark, job))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse unigram-count vectors over the training vocabulary, with split and label.

    This is the layout that the learners consume: ``features`` is a
    sparse vector whose index i counts the training term of rank i + 1, the most
    widespread first; ``n_terms`` is the vocabulary size. doc_id is carried, never a feature.
    """
    prepared = _unigram_sets(Corpus(spark, data_dir), "feature_vectors")
    train = prepared.train.select("doc_id", F.lit("train").alias("split"), "label", "features")
    test = prepared.test.select("doc_id", F.lit("test").alias("split"), "label", "features")
    return train.unionByName(test).withColumn("n_terms", F.lit(prepared.space.n_terms))


def single_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``(doc_id, actual, predicted, confidence)`` of one learner on unigram counts."""
    prepared = _unigram_sets(Corpus(spark, data_dir), f"{name}_classifier")
    if name in BY_VECTOR:
        pred = models.predict_mllib(models.fit_mllib(name, prepared.train), prepared.test)
    else:
        pred = models.StabilisedLDA.fit(prepared.train).predict(prepared.weights, prepared.test)
    return prepared.test.select("doc_id", F.col("label").alias("actual")).join(pred, "doc_id")


def svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear soft-margin SVM (cost 3) on unigram counts; the SVM gives no probability."""
    return single_model(spark, data_dir, "svm").drop("confidence")


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 200 trees on unigram counts, with the forest's class probability."""
    return single_model(spark, data_dir, "random_forest")


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entropy-split tree with at least five training rows per child."""
    return single_model(spark, data_dir, "tree").drop("confidence")


def tree_class_weights(spark: SparkSession, data_dir: str, weights: tuple[int, ...] = (1, 10)) -> DataFrame:
    """Test metrics of the classification tree when a relevant training post counts once and ten times."""
    prepared = _unigram_sets(Corpus(spark, data_dir), "tree_class_weights")
    actual = prepared.test.select("doc_id", F.col("label").alias("actual"))
    reports = []
    for weight in weights:
        tree = models.fit_mllib("tree", prepared.train, weight)
        counts = metrics.confusion_counts(models.predict_mllib(tree, prepared.test).join(actual, "doc_id"))
        report = metrics.class_metrics(counts).select(*metrics.EXPERIMENT_COLUMNS)
        reports.append(report.select(F.lit(weight).alias("relevant_weight"), "*"))
    return reduce(DataFrame.unionByName, reports)


def slda_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stabilised linear discriminant on the leading principal components of the counts."""
    return single_model(spark, data_dir, "slda")


def maxent_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression (maximum entropy) on unigram counts."""
    return single_model(spark, data_dir, "maxent")
