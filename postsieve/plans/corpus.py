"""The shared tables every job starts from, derived once per run.

A ``Corpus`` reads the four input tables from a folder and derives the validated
labelled posts, the numbered pool, the stop words, token lists, term counts and
the train/test/balanced sets on first use. Sets that several steps of one job
read (the split, the labelled term counts) are persisted so they are computed
once; they stay recomputable from their lineage if an executor is lost.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.operators import cleaning, features, posts, sampling
from postsieve.sources.tables import read_table


class Corpus:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    # Inputs -------------------------------------------------------------
    @cached_property
    def raw_labeled(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "labeled_posts")

    @cached_property
    def raw_pool(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "pool_posts")

    @cached_property
    def stop(self) -> DataFrame:
        words = cleaning.stop_words(
            read_table(self.spark, self.data_dir, "stop_list"), read_table(self.spark, self.data_dir, "keep_list")
        )
        return words.persist(StorageLevel.MEMORY_AND_DISK)

    # Validated posts ----------------------------------------------------
    @cached_property
    def labeled(self) -> DataFrame:
        """One row per distinct id, label 1, 0 or null."""
        return posts.validate_labeled(self.raw_labeled).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def max_id(self) -> int:
        return posts.max_labeled_id(self.raw_labeled)

    @cached_property
    def pool(self) -> DataFrame:
        """Pool rows numbered after the largest labelled id.

        Not cached: the pool is the largest table, so each job re-reads only the
        columns it needs, and repeated uses inside one plan share the shuffle.
        """
        return posts.number_pool(self.raw_pool, self.max_id)

    @cached_property
    def classified(self) -> DataFrame:
        """Labelled posts whose label names a class."""
        return self.labeled.filter(F.col("label").isNotNull())

    @cached_property
    def all_posts(self) -> DataFrame:
        """Labelled and pool posts together: ``(doc_id, text, label)``."""
        return self.labeled.select("doc_id", "text", "label").unionByName(self.pool.select("doc_id", "text", "label"))

    # Tokens and term counts ---------------------------------------------
    @cached_property
    def labeled_tokens(self) -> DataFrame:
        return cleaning.clean_tokens(self.labeled, self.stop, "supervised").persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def labeled_dtm(self) -> DataFrame:
        return features.term_counts(self.labeled_tokens).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def labeled_trigram_dtm(self) -> DataFrame:
        return features.trigram_counts(self.labeled_tokens)

    @cached_property
    def pool_line_tokens(self) -> DataFrame:
        """Pool token lists keyed by line_no, for jobs that need no post ids."""
        docs = self.raw_pool.select(F.col("line_no").alias("doc_id"), "text")
        return cleaning.clean_tokens(docs, self.stop, "supervised")

    # Splits ---------------------------------------------------------------
    @cached_property
    def split(self) -> DataFrame:
        """``(doc_id, label, split)`` over classified posts."""
        return sampling.train_test_split(self.classified.select("doc_id", "label")).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    @cached_property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("split") == "train").select("doc_id", "label")

    @cached_property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("split") == "test").select("doc_id", "label")

    @cached_property
    def balanced(self) -> DataFrame:
        return sampling.undersample_majority(self.train).persist(StorageLevel.MEMORY_AND_DISK)
