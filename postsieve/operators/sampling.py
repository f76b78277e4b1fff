"""Reproducible, exact splits and samples.

Random draws are replaced by a seeded hash order: rows are ordered by the MD5 of
'<seed>:<doc_id>' and the first k are taken, with k computed in exact rational
arithmetic. The result does not depend on partitioning, task retries or the
engine, and the sizes are exact, unlike Bernoulli sampling.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.ranking import exact_share, positions_by_hash, positions_by_key

SEED = 42
TRAIN_FRACTION = Fraction(3, 5)
NEGATIVES_PER_POSITIVE = Fraction(13, 5)
POOL_SAMPLE_FRACTION = Fraction(7, 1000)
BATCH_SIZE = 500
# Experiments learn from at most this many labelled posts, chosen by a hash of their ids. This
# bounds the vocabulary, and with it the models, which have to fit in the driver's memory.
MAX_TRAINING_POSTS = 1_000_000


def train_test_split(labeled: DataFrame, seed: int = SEED, fraction=TRAIN_FRACTION) -> DataFrame:
    """Add ``split``: 'train' for the first floor(n * fraction) rows in hash order, else 'test'."""
    n = labeled.count()
    k = exact_share(n, fraction)
    ranked = positions_by_hash(labeled, "doc_id", seed, name="_pos")
    return ranked.withColumn("split", F.when(F.col("_pos") <= k, "train").otherwise("test")).drop("_pos")


def undersample_majority(train: DataFrame, ratio=NEGATIVES_PER_POSITIVE) -> DataFrame:
    """All label-1 rows and the floor(ratio * positives) label-0 rows with the lowest doc_id."""
    counts = train.groupBy("label").count().collect()
    p = next((r["count"] for r in counts if r["label"] == 1), 0)
    positives = train.filter(F.col("label") == 1)
    if p == 0:
        return positives
    k = exact_share(p, ratio)
    negatives = positions_by_key(train.filter(F.col("label") == 0), "doc_id", name="_pos")
    return positives.unionByName(negatives.filter(F.col("_pos") <= k).drop("_pos"))


def at_most(rows: DataFrame, limit: int = MAX_TRAINING_POSTS, seed: int = SEED) -> DataFrame:
    """``rows`` if there are no more than ``limit``, else the first ``limit`` in hash order."""
    if rows.count() <= limit:
        return rows
    return positions_by_hash(rows, "doc_id", seed, name="_pos").filter(F.col("_pos") <= limit).drop("_pos")


def sample_exact(pool: DataFrame, seed: int = SEED, fraction=POOL_SAMPLE_FRACTION) -> DataFrame:
    """Exactly floor(m * fraction) rows in hash order, without replacement."""
    m = pool.count()
    k = exact_share(m, fraction)
    return positions_by_hash(pool, "doc_id", seed, name="_pos").filter(F.col("_pos") <= k).drop("_pos")


def assign_batches(pool: DataFrame, size: int = BATCH_SIZE, include_partial: bool = False) -> DataFrame:
    """Add ``batch``: consecutive runs of ``size`` rows in doc_id order, from 1.

    Rows of a last, partial batch are left out unless ``include_partial``.
    """
    m = pool.count()
    full = m // size
    ranked = positions_by_key(pool, "doc_id", name="_pos")
    out = ranked.withColumn("batch", (F.floor((F.col("_pos") - 1) / size) + 1).cast("int"))
    if not include_partial:
        out = out.filter(F.col("batch") <= full)
    return out.drop("_pos")


def class_counts(split: DataFrame, balanced: DataFrame) -> DataFrame:
    """``(split, label, n)`` for train, balanced and test, zero-filled: six rows."""
    sets = split.select("split", "label").unionByName(balanced.select(F.lit("balanced").alias("split"), "label"))
    aggs = [
        F.coalesce(F.sum(F.when((F.col("split") == s) & (F.col("label") == c), 1).otherwise(0)), F.lit(0))
        .cast("bigint")
        .alias(f"{s}_{c}")
        for s in ("train", "balanced", "test")
        for c in (0, 1)
    ]
    wide = sets.agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(s).alias("split"), F.lit(c).alias("label"), F.col(f"{s}_{c}").alias("n"))
            for s in ("train", "balanced", "test")
            for c in (0, 1)
        ]
    )
    return wide.select(F.explode(cells).alias("r")).select("r.split", "r.label", "r.n")
