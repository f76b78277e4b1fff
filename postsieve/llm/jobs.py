"""One job per operator over the corpus tables ``documents``, ``labels`` and ``conversations``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm import (
    exact_dedup,
    fill_in_middle,
    importance,
    language_model,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    sentencepiece,
    sharding,
)
from postsieve.sources.tables import table_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 8
LEAST_TOP_PROBABILITY = 0.5

KEPT_COPIES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM folded
WINDOW same AS (PARTITION BY text)
"""


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def sentencepiece_model(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate class: 4-word shingles, Jaccard similarity of 0.85 or more."""
    rule = near_duplicates.Rule(words=4, percent=85)
    return near_duplicates.near_duplicate_classes(documents(spark, data_dir), rule)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weighted 1, 2, 3 in turn."""
    return mixing.mixing_plan(documents(spark, data_dir), SOURCE_WEIGHTS)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected grade, from 0 (toxic) over 1 (poor) to 2 (good), and whether it is kept."""
    docs = documents(spark, data_dir)
    model = quality.train(quality.labelled(docs, spark.read.parquet(table_path(data_dir, "labels"))))
    graded = quality.grade_documents(docs.select("doc_id", "text"), model)
    kept = (F.col("top_probability") >= LEAST_TOP_PROBABILITY).alias("kept")
    return graded.select("doc_id", "expected_grade", "top_probability", kept)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(documents(spark, data_dir), N_SHARDS)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece tokens of every document."""
    return sentencepiece.encode_documents(documents(spark, data_dir), sentencepiece_model())


def passages_of_earlier_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    return repeated_passages.repeated_passages(documents(spark, data_dir))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, with one in seven held out of training by the CRC-32 of its id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return language_model.score_documents(documents(spark, data_dir).withColumn("held_out", held_out))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document as rearranged for filling in its middle, and of the text restored from that."""
    rows = fill_in_middle.fill_in_middle(documents(spark, data_dir))
    return rows.select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents so that their words are distributed like those of the benchmark."""
    return importance.resample(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has personal data."""
    found = personal_data.personal_data(documents(spark, data_dir))
    return found.withColumn("base_sha256", F.sha2("seeds", 256)).drop("seeds")
