"""Jobs that profile the input tables and check the data for copies and leaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.text import char_length
from postsieve.operators import cleaning, profile, quality, sketches
from postsieve.plans.corpus import Corpus
from postsieve.session import ship_package
from postsieve.sources.tables import SCHEMAS, table_path

CATEGORY_COLUMNS = {
    "labeled_posts": ["source", "relevant", "user_id", "time_zone", "place"],
    "pool_posts": ["source", "user_id", "time_zone", "place"],
}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with types, row and column counts and nulls of each input table."""
    out = None
    for name in SCHEMAS:
        shape = profile.table_shape(name, spark.read.parquet(table_path(data_dir, name)))
        out = shape if out is None else out.unionByName(shape)
    return out


def _measures(corpus: Corpus) -> list[tuple[str, str, DataFrame]]:
    return [
        ("labeled_posts", "id", corpus.raw_labeled.select(F.col("id").alias("v"))),
        ("labeled_posts", "text_length", corpus.raw_labeled.select(char_length(F.col("text")).alias("v"))),
        ("pool_posts", "line_no", corpus.raw_pool.select(F.col("line_no").alias("v"))),
        ("pool_posts", "text_length", corpus.raw_pool.select(char_length(F.col("text")).alias("v"))),
    ]


def _summary(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    corpus = Corpus(spark, data_dir)
    rows = [profile.numeric_summary(t, m, v, exact=exact) for t, m, v in _measures(corpus)]
    return spark.createDataFrame(rows, profile.SUMMARY_SCHEMA)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, exact quartiles, mean, max and missing count of ids and text lengths."""
    return _summary(spark, data_dir, exact=True)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with mergeable approximate quartiles, for very large tables."""
    return _summary(spark, data_dir, exact=False)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six most frequent values of each categorical column of both post tables."""
    corpus = Corpus(spark, data_dir)
    long = profile.unpivot_columns(corpus.raw_labeled, "labeled_posts", CATEGORY_COLUMNS["labeled_posts"]).unionByName(
        profile.unpivot_columns(corpus.raw_pool, "pool_posts", CATEGORY_COLUMNS["pool_posts"])
    )
    return profile.top_values(long, ["table_name", "column_name"], 6)


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author across both exports, to expose automated and dominant accounts."""
    corpus = Corpus(spark, data_dir)
    return quality.author_activity(corpus.labeled, corpus.raw_pool)


def duplicate_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts posted more than once across both exports, reposts undone, with label mix."""
    corpus = Corpus(spark, data_dir)
    return quality.duplicate_text_groups(corpus.labeled, corpus.raw_pool)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts whose text also appears with the other label."""
    return quality.label_conflicts(Corpus(spark, data_dir).classified)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test posts whose text also occurs among training posts."""
    corpus = Corpus(spark, data_dir)
    return quality.split_leakage(corpus.split, corpus.labeled)


def pool_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms held by at least 1% of pool posts, with their document frequency."""
    corpus = Corpus(spark, data_dir)
    return sketches.heavy_terms(corpus.pool_line_tokens, corpus.raw_pool.count())


def approx_pool_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool size and an estimate of its number of distinct terms."""
    ship_package(spark)
    corpus = Corpus(spark, data_dir)
    posts = corpus.raw_pool.select(F.col("line_no").alias("doc_id"), "text")
    return sketches.vocabulary_size_estimate(cleaning.unstemmed_tokens(posts, corpus.stop))


# SQL statements of the results (DuckDB dialect) over the input tables as views.

NUMERIC_SUMMARY_SQL = """
WITH m AS (
  SELECT 'labeled_posts' AS table_name, 'id' AS measure, CAST(id AS DOUBLE) AS v FROM labeled_posts
  UNION ALL SELECT 'labeled_posts', 'text_length', CAST(length(text) AS DOUBLE) FROM labeled_posts
  UNION ALL SELECT 'pool_posts', 'line_no', CAST(line_no AS DOUBLE) FROM pool_posts
  UNION ALL SELECT 'pool_posts', 'text_length', CAST(length(text) AS DOUBLE) FROM pool_posts)
SELECT table_name, measure, CAST(count(v) AS BIGINT) AS n, CAST(count(*) - count(v) AS BIGINT) AS n_null,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM m GROUP BY table_name, measure
"""

TOP_CATEGORY_VALUES_SQL = """
WITH cells AS (
  SELECT 'labeled_posts' AS table_name, c.column_name, c.value
  FROM labeled_posts, unnest([{'column_name': 'source', 'value': source}, {'column_name': 'relevant', 'value': relevant},
                              {'column_name': 'user_id', 'value': user_id}, {'column_name': 'time_zone', 'value': time_zone},
                              {'column_name': 'place', 'value': place}]) AS u(c)
  UNION ALL
  SELECT 'pool_posts', c.column_name, c.value
  FROM pool_posts, unnest([{'column_name': 'source', 'value': source}, {'column_name': 'user_id', 'value': user_id},
                           {'column_name': 'time_zone', 'value': time_zone}, {'column_name': 'place', 'value': place}]) AS u(c)),
counts AS (SELECT table_name, column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL
           GROUP BY table_name, column_name, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value) AS rank FROM counts)
SELECT table_name, column_name, CAST(rank AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS n FROM ranked WHERE rank <= 6
"""

AUTHOR_ACTIVITY_SQL = """
WITH rows_ AS (SELECT user_id, text, 1 AS l, 0 AS q FROM (SELECT DISTINCT id, user_id, text FROM labeled_posts)
               UNION ALL SELECT user_id, text, 0, 1 FROM pool_posts)
SELECT user_id, CAST(sum(l) AS BIGINT) AS n_labeled, CAST(sum(q) AS BIGINT) AS n_pool,
       CAST(count(DISTINCT text) AS BIGINT) AS n_texts,
       CAST(sum(q) AS DOUBLE) / (SELECT count(*) FROM pool_posts) AS pool_share
FROM rows_ GROUP BY user_id
"""

# Lower-case, drop one leading 'rt @handle:' with the blanks after it,
# collapse whitespace runs, trim; empty becomes null.
NORM_TEXT_SQL = (
    r"nullif(trim(regexp_replace(regexp_replace(lower({col}), '^rt @[^ \t\n\r\f\v]*?:[ \t\n\r\f\v]*', ''),"
    r" '[ \t\n\r\f\v]+', ' ', 'g'), ' '), '')"
)

LABELED_NORM_SQL = f"""
SELECT DISTINCT id AS doc_id,
       CAST(CASE WHEN relevant = 'Relevant' THEN 1 WHEN relevant = 'Not Relevant' THEN 0 END AS INTEGER) AS label,
       {NORM_TEXT_SQL.format(col="text")} AS norm_text
FROM labeled_posts
"""

DUPLICATE_TEXT_GROUPS_SQL = f"""
WITH rows_ AS (SELECT norm_text, label, 0 AS q FROM ({LABELED_NORM_SQL})
               UNION ALL SELECT {NORM_TEXT_SQL.format(col="text")}, NULL, 1 FROM pool_posts)
SELECT norm_text, CAST(count(*) AS BIGINT) AS n_posts, CAST(sum(1 - q) AS BIGINT) AS n_labeled,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_pos, CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_neg,
       CAST(sum(q) AS BIGINT) AS n_pool
FROM rows_ WHERE norm_text IS NOT NULL GROUP BY norm_text HAVING count(*) >= 2
"""

LABEL_CONFLICTS_SQL = f"""
WITH p AS (SELECT * FROM ({LABELED_NORM_SQL}) WHERE label IS NOT NULL AND norm_text IS NOT NULL)
SELECT a.doc_id, a.label, a.norm_text, CAST(count(*) AS BIGINT) AS n_other
FROM p a JOIN p b ON a.norm_text = b.norm_text AND a.label <> b.label
GROUP BY a.doc_id, a.label, a.norm_text
"""

SPLIT_LEAKAGE_SQL = f"""
WITH c AS (SELECT * FROM ({LABELED_NORM_SQL}) WHERE label IS NOT NULL),
     r AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(doc_id AS VARCHAR)), doc_id) AS pos,
                  count(*) OVER () AS n FROM c),
     s AS (SELECT doc_id, label, norm_text, CASE WHEN pos <= (3 * n) // 5 THEN 'train' ELSE 'test' END AS split FROM r),
     tr AS (SELECT norm_text, count(*) AS n_train, count(*) FILTER (WHERE label = 1) AS n_train_1
            FROM s WHERE split = 'train' AND norm_text IS NOT NULL GROUP BY norm_text)
SELECT t.doc_id, CAST(tr.n_train AS BIGINT) AS n_train_copies,
       CASE WHEN t.label = 1 THEN tr.n_train_1 = tr.n_train ELSE tr.n_train_1 = 0 END AS label_agrees
FROM s t JOIN tr ON t.norm_text = tr.norm_text WHERE t.split = 'test'
"""
