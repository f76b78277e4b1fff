"""Jobs that follow breathing trouble, and how well models recognise it, over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.operators.backtest import backtest
from postsieve.operators.episodes import episodes
from postsieve.operators.trends import utc_day
from postsieve.plans.bayes_jobs import pool_predictions
from postsieve.plans.corpus import Corpus


def breathing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of relevant pool posts per author, so that people who post often don't distort the picture."""
    posts = pool_predictions(Corpus(spark, data_dir), carried=("user_id", "created_at")).filter("predicted = 1")
    return episodes(posts.select("user_id", utc_day(F.col("created_at")).alias("day")).dropna())


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of the labelled posts of past months recognises relevant posts in each month."""
    corpus = Corpus(spark, data_dir)
    month = F.trunc(utc_day(F.col("created_at")), "month").alias("month")
    posts = corpus.classified.select("doc_id", "label", month).filter("month IS NOT NULL")
    return backtest(posts, corpus.labeled_dtm, "month")
