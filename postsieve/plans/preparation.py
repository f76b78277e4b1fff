"""Jobs that validate, number and profile the post exports by client.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.operators import posts, ranking
from postsieve.plans.corpus import Corpus
from postsieve.session import join_path, run_dir
from postsieve.sources import store
from postsieve.sources.tables import LABELED_POSTS_SCHEMA, POOL_POSTS_SCHEMA, read_csv_export


def ingest_labeled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate labels, collapse verbatim copies and write the labelled-post table.

    Rows whose label names no class are written to a quarantine table with their
    raw value, and the counts of rows read, copies dropped and rows quarantined
    go to a small log beside them.
    """
    corpus = Corpus(spark, data_dir)
    out = run_dir(spark, "ingest_labeled_posts")
    validated = corpus.labeled.select(*posts.LABELED_COLUMNS)
    validated.write.mode("overwrite").parquet(join_path(out, "labeled_posts"))
    written = spark.read.parquet(join_path(out, "labeled_posts"))
    written.filter(F.col("label").isNull()).select("doc_id", "label_raw").write.mode("overwrite").parquet(
        join_path(out, "quarantine")
    )
    counts = posts.ingest_counts(corpus.raw_labeled, written)
    store.write_log(spark, join_path(out, "counts"), json.dumps(counts))
    return written


def ingest_pool_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the pool after the largest labelled id, in file order, and write it."""
    corpus = Corpus(spark, data_dir)
    out = join_path(run_dir(spark, "ingest_pool_posts"), "pool_posts")
    corpus.pool.select(*posts.POOL_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words to remove: stop-list words minus keep-list words, exact comparison."""
    return Corpus(spark, data_dir).stop


def stage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated labelled posts as an intermediate table and read them back."""
    corpus = Corpus(spark, data_dir)
    return store.roundtrip(spark, corpus.labeled.select(*posts.LABELED_COLUMNS), run_dir(spark, "stage_roundtrip"))


def labeled_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post of both exports marked 'labeled' (a class label) or 'pool'."""
    corpus = Corpus(spark, data_dir)
    both = corpus.labeled.select("doc_id", "label").unionByName(corpus.pool.select("doc_id", "label"))
    return both.select(
        "doc_id", F.when(F.col("label").isNotNull(), "labeled").otherwise("pool").alias("part"), "label"
    )


def filter_by_label(spark: SparkSession, data_dir: str, value: int = 1) -> DataFrame:
    """The labelled posts of one class; null labels never match."""
    return Corpus(spark, data_dir).labeled.filter(F.col("label") == value).select("doc_id", "source", "text")


def order_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct labelled id with its 1-based position in ascending order."""
    ids = Corpus(spark, data_dir).labeled.select("doc_id")
    return ranking.positions_by_key(ids, "doc_id", name="position")


def _positive_sources(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("label") == 1).select(F.col("source").alias("_src")).distinct()


def reliable_sources(classified: DataFrame) -> DataFrame:
    """All positives, and negatives whose client also posted a positive (null matches null)."""
    sources = _positive_sources(classified)
    negatives = classified.filter(F.col("label") == 0)
    kept = negatives.join(sources, negatives["source"].eqNullSafe(sources["_src"]), "left_semi")
    return classified.filter(F.col("label") == 1).unionByName(kept)


def reliable_source_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every positive post and the negatives from clients that posted a positive."""
    return reliable_sources(Corpus(spark, data_dir).classified).select("doc_id", "source", "label")


def ingest_csv_exports(spark: SparkSession, labeled_path: str, pool_path: str) -> DataFrame:
    """Read both exports from CSV files and write them as one table of posts.

    Labelled posts keep their id and copies collapse; pool posts are numbered after them in file
    order and have no label. All other values stay as they are in the files.
    """
    out = run_dir(spark, "ingest_csv_exports")
    labeled = store.roundtrip(spark, read_csv_export(spark, labeled_path, LABELED_POSTS_SCHEMA), out, "labeled")
    pool = store.roundtrip(spark, read_csv_export(spark, pool_path, POOL_POSTS_SCHEMA), out, "pool")
    columns = [name for name in LABELED_POSTS_SCHEMA.names if name != "id"]
    numbered = ranking.positions_by_key(pool, "line_no", name="position").withColumn("relevant", F.lit(None).cast("string"))
    doc_id = (F.lit(posts.max_labeled_id(labeled)) + F.col("position")).cast("bigint").alias("doc_id")
    combined = labeled.dropDuplicates(["id"]).select(F.col("id").alias("doc_id"), *columns)
    return store.roundtrip(spark, combined.unionByName(numbered.select(doc_id, *columns)), out, "posts")


def distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with at least one relevant labelled post, and how many they posted."""
    positives = Corpus(spark, data_dir).labeled.filter(F.col("label") == 1)
    return positives.groupBy("source").agg(F.count(F.lit(1)).alias("n_pos"))


def source_relevance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client over both exports: labelled volume, positives, pool volume, positive share."""
    corpus = Corpus(spark, data_dir)
    labeled = corpus.labeled.select(
        "source",
        F.when(F.col("label").isNotNull(), 1).otherwise(0).alias("l"),
        F.when(F.col("label") == 1, 1).otherwise(0).alias("p"),
        F.lit(0).alias("q"),
    )
    pool = corpus.raw_pool.select("source", F.lit(0).alias("l"), F.lit(0).alias("p"), F.lit(1).alias("q"))
    rates = labeled.unionByName(pool).groupBy("source").agg(
        F.sum("l").cast("bigint").alias("n_labeled"),
        F.sum("p").cast("bigint").alias("n_pos"),
        F.sum("q").cast("bigint").alias("n_pool"),
    )
    return rates.withColumn("pos_share", F.try_divide(F.col("n_pos").cast("double"), F.col("n_labeled").cast("double")))


# SQL statements of the results (DuckDB dialect) over the four input tables as views; each
# states what its job returns, for tests that compare the two.

VALIDATED_LABELED_POSTS_SQL = """
SELECT DISTINCT id AS doc_id, source, created_at, text, user_id, relevant AS label_raw,
       CAST(CASE WHEN relevant = 'Relevant' THEN 1 WHEN relevant = 'Not Relevant' THEN 0 END AS INTEGER) AS label
FROM labeled_posts
"""

NUMBERED_POOL_SQL = """
SELECT CAST((SELECT coalesce(max(id), 0) FROM labeled_posts)
            + row_number() OVER (ORDER BY line_no) AS BIGINT) AS doc_id,
       line_no, source, created_at, text, user_id, CAST(NULL AS INTEGER) AS label
FROM pool_posts
"""

STOP_WORDS_SQL = r"""
WITH stop AS (SELECT DISTINCT unnest(regexp_extract_all(line, '[^ \t\n\r\f\v]+')) AS word FROM stop_list),
     keep AS (SELECT DISTINCT unnest(regexp_extract_all(line, '[^ \t\n\r\f\v]+')) AS word FROM keep_list)
SELECT word FROM stop WHERE word NOT IN (SELECT word FROM keep)
"""

LABELED_PARTITION_SQL = f"""
WITH l AS ({VALIDATED_LABELED_POSTS_SQL}), p AS ({NUMBERED_POOL_SQL}),
     both_ AS (SELECT doc_id, label FROM l UNION ALL SELECT doc_id, label FROM p)
SELECT doc_id, CASE WHEN label IS NOT NULL THEN 'labeled' ELSE 'pool' END AS part, label FROM both_
"""

RELEVANT_POSTS_SQL = f"""
SELECT doc_id, source, text FROM ({VALIDATED_LABELED_POSTS_SQL}) WHERE label = 1
"""

ID_POSITIONS_SQL = """
SELECT id AS doc_id, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS position
FROM (SELECT DISTINCT id FROM labeled_posts)
"""

RELIABLE_SOURCE_POSTS_SQL = f"""
WITH c AS (SELECT * FROM ({VALIDATED_LABELED_POSTS_SQL}) WHERE label IS NOT NULL)
SELECT doc_id, source, label FROM c WHERE label = 1
UNION ALL
SELECT doc_id, source, label FROM c
WHERE label = 0 AND EXISTS (SELECT 1 FROM c p WHERE p.label = 1 AND p.source IS NOT DISTINCT FROM c.source)
"""

POSITIVE_SOURCES_SQL = f"""
SELECT source, CAST(count(*) AS BIGINT) AS n_pos
FROM ({VALIDATED_LABELED_POSTS_SQL}) WHERE label = 1 GROUP BY source
"""

SOURCE_RELEVANCE_RATES_SQL = f"""
WITH rows_ AS (
  SELECT source, CASE WHEN label IS NOT NULL THEN 1 ELSE 0 END AS l, CASE WHEN label = 1 THEN 1 ELSE 0 END AS p, 0 AS q
  FROM ({VALIDATED_LABELED_POSTS_SQL})
  UNION ALL SELECT source, 0, 0, 1 FROM pool_posts)
SELECT source, CAST(sum(l) AS BIGINT) AS n_labeled, CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(q) AS BIGINT) AS n_pool,
       CAST(sum(p) AS DOUBLE) / nullif(sum(l), 0) AS pos_share
FROM rows_ GROUP BY source
"""
