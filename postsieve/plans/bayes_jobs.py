"""Naive Bayes jobs: fit on the balanced training posts, score test and pool posts,
and report test metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.operators import bayes, cleaning, features, metrics, sampling, trends
from postsieve.operators.posts import CLASS_NAMES
from postsieve.plans.corpus import Corpus
from postsieve.session import join_path, run_dir

CONFIDENCE_THRESHOLD = 0.95
COMPARED_THRESHOLDS = (50, 60, 70, 80, 90, 95, 99)


def fitted_statistics(corpus: Corpus) -> DataFrame:
    """Statistics over the balanced training posts and the terms they hold."""
    return bayes.fit(corpus.labeled_dtm, corpus.balanced).persist()


def test_predictions(corpus: Corpus, stats: DataFrame | None = None) -> DataFrame:
    """``(doc_id, actual, predicted, score_0, score_1)`` for every test post."""
    stats = stats if stats is not None else fitted_statistics(corpus)
    scored = bayes.scores(stats, corpus.labeled_dtm, corpus.test)
    labeled = bayes.label_with_confidence(scored)
    return labeled.join(corpus.test.withColumnRenamed("label", "actual"), "doc_id").select(
        "doc_id", "actual", "predicted", "score_0", "score_1", "confidence"
    )


def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes statistics per class and term on the balanced training posts."""
    return fitted_statistics(Corpus(spark, data_dir))


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class and both class scores of every test post."""
    return test_predictions(Corpus(spark, data_dir)).drop("confidence")


def nb_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior probability of each class for every test post."""
    corpus = Corpus(spark, data_dir)
    scored = bayes.scores(fitted_statistics(corpus), corpus.labeled_dtm, corpus.test)
    return bayes.posteriors(scored)


def label_with_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every test post with the posterior of that class."""
    return test_predictions(Corpus(spark, data_dir)).select("doc_id", "predicted", "confidence")


def pool_predictions(corpus: Corpus, stats: DataFrame | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, line_no, carried..., predicted, confidence)`` for every pool post.

    Each post's columns travel with its terms, so the pool is numbered once and never joined with itself.
    """
    stats = stats if stats is not None else fitted_statistics(corpus)
    posts = corpus.pool.select(F.struct("doc_id", "line_no", *carried).alias("doc_id"), "text")
    cells = features.term_counts(cleaning.clean_tokens(posts, corpus.stop), keep_empty=True)
    return bayes.label_with_confidence(bayes.scores_of_all(stats, cells)).select("doc_id.*", "predicted", "confidence")


def label_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every pool post with the naive Bayes model and write the labelled pool."""
    corpus = Corpus(spark, data_dir)
    out = join_path(run_dir(spark, "label_pool"), "labeled_pool")
    pool_predictions(corpus).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def pool_source_profile(spark: SparkSession, data_dir: str, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Per posting client of the pool: volume and how often the model calls its posts relevant.

    Complements the labelled rates of ``source_relevance_rates`` with the whole
    unlabelled pool, so clients that rarely appear among labelled posts can be
    judged too. Counts are partial per task before the shuffle by source, so a
    client that writes a large share of the pool is not gathered in one task.
    """
    corpus = Corpus(spark, data_dir)
    preds = pool_predictions(corpus, carried=("source",))
    is_pos = F.col("predicted") == 1
    profile = preds.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pool"),
        F.sum(F.when(is_pos, 1).otherwise(0)).cast("bigint").alias("n_predicted_relevant"),
        F.sum(F.when(is_pos & (F.col("confidence") >= threshold), 1).otherwise(0)).cast("bigint").alias(
            "n_confident_relevant"
        ),
    )
    return profile.withColumn(
        "predicted_relevant_share",
        F.try_divide(F.col("n_predicted_relevant").cast("double"), F.col("n_pool").cast("double")),
    )


def confident_rows(spark: SparkSession, data_dir: str, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Pool predictions with confidence at least the threshold, as new labels."""
    preds = pool_predictions(Corpus(spark, data_dir))
    return preds.filter(F.col("confidence") >= threshold).select(
        "doc_id", F.col("predicted").alias("label"), "confidence"
    )


def acceptance_thresholds(
    spark: SparkSession, data_dir: str, percents: tuple[int, ...] = COMPARED_THRESHOLDS
) -> DataFrame:
    """What each confidence threshold would accept: test posts, how many of them rightly, and pool posts.

    Every post is counted once, at the highest threshold that it reaches. Only these few counts
    are then added up over the thresholds below.
    """
    corpus = Corpus(spark, data_dir)
    stats = fitted_statistics(corpus)
    percents = tuple(sorted(percents))
    reached = sum((F.col("confidence") >= p / 100).cast("int") for p in percents)
    test = test_predictions(corpus, stats).select(
        "predicted", "confidence", F.lit(1).alias("test"), (F.col("actual") == F.col("predicted")).cast("int").alias("right")
    )
    pool = pool_predictions(corpus, stats).select("predicted", "confidence", F.lit(0).alias("test"), F.lit(0).alias("right"))
    counts = test.union(pool).groupBy("predicted", reached.alias("reached")).agg(
        F.sum("test").alias("n_test"), F.sum("right").alias("n_correct"), F.sum(1 - F.col("test")).alias("n_pool")
    )
    levels = [(p, i, c, name) for i, p in enumerate(percents, 1) for c, name in CLASS_NAMES.items()]
    levels = spark.createDataFrame(levels, "threshold_pct int, level int, predicted int, class string")
    accepted = counts.filter("reached > 0").withColumn("level", F.explode(F.sequence(F.lit(1), "reached")))
    totals = levels.join(accepted, ["level", "predicted"], "left").groupBy("threshold_pct", "class").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in ("n_test", "n_correct", "n_pool")]
    )
    precision = F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double"))
    return totals.select("threshold_pct", "class", "n_test", "n_correct", precision.alias("precision"), "n_pool")


def relevance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many pool posts there are and how many the model calls relevant, also over the week up to it."""
    preds = pool_predictions(Corpus(spark, data_dir), carried=("created_at",))
    return trends.daily_trend(preds.select(trends.utc_day(F.col("created_at")).alias("day"), "predicted"))


def nb_incremental_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics after adding the confident rows of pool batch 1 to the running sums.

    The sums of the balanced training posts are kept; the accepted batch adds its
    own sums and class counts, and the vocabulary grows by its terms.
    """
    corpus = Corpus(spark, data_dir)
    stats = fitted_statistics(corpus)
    batch = sampling.assign_batches(corpus.pool.select("doc_id")).filter(F.col("batch") == 1)
    # A batch has a fixed number of posts, so its ids can be sent to every task; only its posts are cleaned.
    posts = corpus.pool.join(F.broadcast(batch.select("doc_id")), "doc_id", "left_semi")
    cells = features.term_counts(cleaning.clean_tokens(posts, corpus.stop), keep_empty=True).persist()
    preds = bayes.label_with_confidence(bayes.scores_of_all(stats, cells))
    accepted = preds.filter(F.col("confidence") >= CONFIDENCE_THRESHOLD).select(
        "doc_id", F.col("predicted").alias("label")
    )
    accepted_cells = cells.filter("term IS NOT NULL").join(accepted.select("doc_id"), "doc_id", "left_semi")
    state = bayes.RunningSums.of(corpus.labeled_dtm, corpus.balanced).add(accepted_cells, accepted)
    train_terms = corpus.labeled_dtm.join(corpus.balanced.select("doc_id"), "doc_id", "left_semi").select("term")
    vocab = train_terms.unionByName(accepted_cells.select("term")).distinct()
    return state.statistics(vocab)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted statistics, load them back and score the test posts."""
    corpus = Corpus(spark, data_dir)
    path = join_path(run_dir(spark, "model_roundtrip"), "naive_bayes")
    bayes.save(fitted_statistics(corpus), path)
    loaded = bayes.load(spark, path)
    return test_predictions(corpus, loaded).select("doc_id", "predicted", "score_0", "score_1")


def _test_counts(corpus: Corpus) -> DataFrame:
    return metrics.confusion_counts(test_predictions(corpus))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test posts by actual and predicted class name, all four cells."""
    return metrics.confusion_matrix(_test_counts(Corpus(spark, data_dir)))


def _class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.class_metrics(_test_counts(Corpus(spark, data_dir)))


def confusion_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column sums, diagonal, correct and wrong counts per class."""
    return _class_metrics(spark, data_dir).select(
        "class", "n_total", "n_actual", "n_predicted", "tp", "correct", "wrong"
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted share of each class among test predictions."""
    return _class_metrics(spark, data_dir).select("class", "actual_share", "predicted_share")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test posts labelled correctly."""
    return _class_metrics(spark, data_dir).filter(F.col("class") == "Relevant").select("n_total", "accuracy")


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _class_metrics(spark, data_dir).select("class", "precision", "recall")


def f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _class_metrics(spark, data_dir).select("class", "f1", "f2")


def specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """True negatives over all actual negatives, per class."""
    return _class_metrics(spark, data_dir).select("class", "specificity")


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and F2 per class of the naive Bayes model."""
    return _class_metrics(spark, data_dir).select(*metrics.REPORT_COLUMNS)
