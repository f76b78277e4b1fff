"""Jobs that split, balance, sample and batch posts reproducibly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators import sampling
from postsieve.plans.corpus import Corpus


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """60% train and 40% test of classified posts, disjoint, in seeded hash order."""
    return Corpus(spark, data_dir).split.select("doc_id", "split", "label")


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """All relevant training posts and the first 2.6 times as many others by id."""
    return Corpus(spark, data_dir).balanced.select("doc_id", "label")


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 0.7% of the pool in seeded hash order."""
    pool = Corpus(spark, data_dir).pool.select("doc_id", "line_no")
    return sampling.sample_exact(pool)


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full consecutive batches of 500 pool posts in id order."""
    pool = Corpus(spark, data_dir).pool.select("doc_id")
    return sampling.assign_batches(pool, sampling.BATCH_SIZE)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class in the training split, the balanced set and the test split."""
    corpus = Corpus(spark, data_dir)
    return sampling.class_counts(corpus.split, corpus.balanced)


# SQL statements of the results (DuckDB dialect) over the input tables as views.

CLASSIFIED_POSTS_SQL = """
SELECT DISTINCT id AS doc_id,
       CAST(CASE WHEN relevant = 'Relevant' THEN 1 WHEN relevant = 'Not Relevant' THEN 0 END AS INTEGER) AS label
FROM labeled_posts WHERE relevant IN ('Relevant', 'Not Relevant')
"""

HASH_SPLIT_SQL = f"""
WITH c AS ({CLASSIFIED_POSTS_SQL}),
     r AS (SELECT doc_id, label, row_number() OVER (ORDER BY md5('42:' || CAST(doc_id AS VARCHAR)), doc_id) AS pos,
                  count(*) OVER () AS n FROM c)
SELECT doc_id, CASE WHEN pos <= (3 * n) // 5 THEN 'train' ELSE 'test' END AS split, label FROM r
"""

BALANCED_TRAIN_SQL = f"""
WITH t AS (SELECT doc_id, label FROM ({HASH_SPLIT_SQL}) WHERE split = 'train'),
     p AS (SELECT count(*) AS p FROM t WHERE label = 1),
     neg AS (SELECT doc_id, label, row_number() OVER (ORDER BY doc_id) AS pos FROM t WHERE label = 0)
SELECT doc_id, label FROM t WHERE label = 1
UNION ALL
SELECT doc_id, label FROM neg, p WHERE p.p > 0 AND pos <= (13 * p.p) // 5
"""

POOL_SAMPLE_SQL = """
WITH pool AS (SELECT (SELECT coalesce(max(id), 0) FROM labeled_posts) + row_number() OVER (ORDER BY line_no) AS doc_id,
                     line_no FROM pool_posts),
     r AS (SELECT doc_id, line_no, row_number() OVER (ORDER BY md5('42:' || CAST(doc_id AS VARCHAR)), doc_id) AS pos,
                  count(*) OVER () AS m FROM pool)
SELECT CAST(doc_id AS BIGINT) AS doc_id, line_no FROM r WHERE pos <= (7 * m) // 1000
"""

POOL_BATCHES_SQL = """
WITH r AS (SELECT (SELECT coalesce(max(id), 0) FROM labeled_posts) + row_number() OVER (ORDER BY line_no) AS doc_id,
                  row_number() OVER (ORDER BY line_no) AS pos, count(*) OVER () AS m FROM pool_posts)
SELECT CAST(doc_id AS BIGINT) AS doc_id, CAST((pos - 1) // 500 + 1 AS INTEGER) AS batch
FROM r WHERE (pos - 1) // 500 + 1 <= m // 500
"""

SPLIT_CLASS_COUNTS_SQL = f"""
WITH s AS (SELECT split, label FROM ({HASH_SPLIT_SQL})
           UNION ALL SELECT 'balanced', label FROM ({BALANCED_TRAIN_SQL})),
     grid AS (SELECT * FROM (VALUES ('train'), ('balanced'), ('test')) a(split), (VALUES (0), (1)) b(label))
SELECT grid.split, CAST(grid.label AS INTEGER) AS label, CAST(count(s.label) AS BIGINT) AS n
FROM grid LEFT JOIN s ON s.split = grid.split AND s.label = grid.label
GROUP BY grid.split, grid.label
"""
