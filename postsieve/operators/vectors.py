"""Feature spaces: ranked vocabularies and the sparse vectors over them, built on the executors.

A term's place in the vocabulary is its rank by document frequency, so the vocabulary is a table that
posts are joined to, not a list on the driver. The non-zero cells of a post are gathered into one
sparse vector, whose length is the number of terms. Vectors pass through Parquet, which stores them as
the plain columns that they consist of; what is read back is what the MLlib learners take.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve.operators import features
from postsieve.session import join_path

KINDS = ("tf", "tfidf", "trigram")
SPARSE = 0  # how MLlib's vector columns mark sparse vectors


@dataclass(frozen=True)
class FeatureSpace:
    """What turns cleaned posts into features: the kind of weight, the terms and the number of training posts.

    ``terms`` has ``term, df, rank`` of every term of the training posts, ranked from 1.
    """

    kind: str
    terms: DataFrame
    n_terms: int
    n_train: int

    @classmethod
    def fit(cls, kind: str, counts: DataFrame, n_train: int, path: str) -> "FeatureSpace":
        """Learn the terms from ``counts (doc_id, term, tf)`` of the training posts and save them under ``path``."""
        spark = counts.sparkSession
        features.term_frequencies(counts).write.mode("overwrite").parquet(join_path(path, "frequencies"))
        ranked = features.rank_terms(spark.read.parquet(join_path(path, "frequencies")))
        ranked.select("term", "df", "rank").write.mode("overwrite").parquet(join_path(path, "terms"))
        described = spark.createDataFrame([(kind, n_train)], "kind string, n_train bigint")
        described.coalesce(1).write.mode("overwrite").parquet(join_path(path, "space"))
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSpace":
        terms = spark.read.parquet(join_path(path, "terms"))
        about = spark.read.parquet(join_path(path, "space")).first()
        return cls(about["kind"], terms, terms.count(), about["n_train"])

    def counts(self, tokens: DataFrame) -> DataFrame:
        """``(doc_id, term, tf)`` of token lists, in the terms of this kind."""
        return features.trigram_counts(tokens) if self.kind == "trigram" else features.term_counts(tokens)

    def weights(self, counts: DataFrame) -> DataFrame:
        """``(doc_id, term, rank, w)`` of the known terms in ``counts``."""
        known = counts.join(self.terms, "term")
        if self.kind != "tfidf":
            return known.select("doc_id", "term", "rank", F.col("tf").cast("double").alias("w"))
        return features.weighted(known, self.n_train, "rank").select("doc_id", "term", "rank", F.col("tfidf").alias("w"))

    def save_vectors(self, weights: DataFrame, docs: DataFrame, path: str) -> DataFrame:
        """``docs`` with ``features``, saved under ``path``; a post without known terms has an empty vector."""
        cells = F.array_sort(F.collect_list(F.struct((F.col("rank") - 1).alias("i"), "w")))
        gathered = weights.groupBy("doc_id").agg(cells.alias("cells"))
        vector = F.struct(
            F.lit(SPARSE).cast("tinyint").alias("type"),
            F.lit(self.n_terms).alias("size"),
            F.coalesce("cells.i", F.array().cast("array<int>")).alias("indices"),
            F.coalesce("cells.w", F.array().cast("array<double>")).alias("values"),
        )
        rows = docs.join(gathered, "doc_id", "left").select(*docs.columns, vector.alias("features"))
        rows.write.mode("overwrite").parquet(path)
        schema = StructType([*docs.schema.fields]).add("features", VectorUDT())
        return docs.sparkSession.read.schema(schema).parquet(path)
