"""Turn raw documents into a tokenized training mix.

Each stage takes the documents that the stage before kept and returns those it keeps. ``run``
writes every stage's result as Parquet to the shared work folder and continues from the written
table, so a lost executor never costs more than the stage in progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm import exact_dedup, jobs, mixing, near_duplicates, quality, sentencepiece
from postsieve.llm.store import Workspace
from postsieve.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic or poor than good."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    # Other columns go by their number for a while, so that none has the name of a grade.
    numbered = {c: c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)}
    model = quality.train(quality.labelled(docs, labels))
    graded = quality.grade_documents(docs.toDF(*numbered.values()), model)
    kept = graded.filter(F.col("top_probability") >= jobs.LEAST_TOP_PROBABILITY)
    return kept.select(*(F.col(number).alias(c) for c, number in numbered.items()))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate class: 5-word n-grams, similarity of 0.8 or more."""
    return docs.join(near_duplicates.near_duplicates(docs), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document of the mix."""
    return sentencepiece.encode_documents(docs, jobs.sentencepiece_model())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = jobs.documents(spark, data_dir)
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir))
    return docs
