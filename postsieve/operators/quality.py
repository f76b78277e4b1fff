"""Data-quality checks: dominant authors, copied texts, label conflicts, split leakage.

Copies are found by grouping on a normalised text, never by pairing posts, so a
template posted a million times is one group with counts, not a million squared
pairs. Per-text counts are aggregated first and joined back to the (smaller)
post side; adaptive execution splits a hot text's partition if it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.text import normalize_text


def author_activity(labeled: DataFrame, pool: DataFrame) -> DataFrame:
    """Per user_id: labelled posts, pool rows, distinct texts, share of the pool."""
    n_pool_total = pool.count()
    rows = labeled.select("user_id", "text", F.lit(1).alias("l"), F.lit(0).alias("q")).unionByName(
        pool.select("user_id", "text", F.lit(0).alias("l"), F.lit(1).alias("q"))
    )
    counts = rows.groupBy("user_id").agg(F.sum("l").cast("bigint").alias("n_labeled"), F.sum("q").cast("bigint").alias("n_pool"))
    # Distinct texts in two explicit steps: (user, text) pairs spread over all
    # tasks by both keys, then a partial count per user, so one busy account
    # never gathers its texts in a single task.
    texts = (
        rows.filter(F.col("text").isNotNull())
        .groupBy("user_id", "text")
        .agg(F.lit(1).alias("one"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_texts"))
    )
    joined = counts.join(texts, counts["user_id"].eqNullSafe(texts["user_id"]), "left").select(
        counts["user_id"], "n_labeled", "n_pool", F.coalesce(texts["n_texts"], F.lit(0)).cast("bigint").alias("n_texts")
    )
    share = F.try_divide(F.col("n_pool").cast("double"), F.lit(float(n_pool_total))) if n_pool_total else F.lit(None)
    return joined.withColumn("pool_share", share.cast("double"))


def duplicate_text_groups(labeled: DataFrame, pool: DataFrame) -> DataFrame:
    """Normalised texts held by two or more posts, with their label mix."""
    rows = labeled.select(normalize_text(F.col("text")).alias("norm_text"), "label", F.lit(0).alias("q")).unionByName(
        pool.select(normalize_text(F.col("text")).alias("norm_text"), F.lit(None).cast("int").alias("label"), F.lit(1).alias("q"))
    )
    groups = (
        rows.filter(F.col("norm_text").isNotNull())
        .groupBy("norm_text")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.sum(1 - F.col("q")).cast("bigint").alias("n_labeled"),
            F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("n_pos"),
            F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("bigint").alias("n_neg"),
            F.sum("q").cast("bigint").alias("n_pool"),
        )
    )
    return groups.filter(F.col("n_posts") >= 2)


def label_conflicts(classified: DataFrame) -> DataFrame:
    """Posts whose normalised text also appears in a post of the other class."""
    posts = classified.select("doc_id", "label", normalize_text(F.col("text")).alias("norm_text")).filter(
        F.col("norm_text").isNotNull()
    )
    per_text = (
        posts.groupBy("norm_text")
        .agg(
            F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("n1"),
            F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("n0"),
        )
        .filter((F.col("n1") > 0) & (F.col("n0") > 0))
    )
    return posts.join(per_text, "norm_text").select(
        "doc_id",
        "label",
        "norm_text",
        F.when(F.col("label") == 1, F.col("n0")).otherwise(F.col("n1")).cast("bigint").alias("n_other"),
    )


def split_leakage(split: DataFrame, texts: DataFrame) -> DataFrame:
    """Test posts whose normalised text also occurs among training posts."""
    posts = split.join(texts.select("doc_id", "text"), "doc_id").select(
        "doc_id", "split", "label", normalize_text(F.col("text")).alias("norm_text")
    ).filter(F.col("norm_text").isNotNull())
    train = (
        posts.filter(F.col("split") == "train")
        .groupBy("norm_text")
        .agg(
            F.count(F.lit(1)).alias("n_train"),
            F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("n_train_1"),
        )
    )
    test = posts.filter(F.col("split") == "test")
    joined = test.join(train, "norm_text")
    same = F.when(F.col("label") == 1, F.col("n_train_1")).otherwise(F.col("n_train") - F.col("n_train_1"))
    return joined.select(
        "doc_id", F.col("n_train").cast("bigint").alias("n_train_copies"), (same == F.col("n_train")).alias("label_agrees")
    )
