"""Single-pass term statistics for very large unlabelled pools.

Document frequency is counted from each post's distinct terms (deduplicated
inside the row, so no shuffle is needed for that), then aggregated partially
per task. Vocabulary size uses HyperLogLog++ sketches, which merge across tasks
in constant memory.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.text import stem_word
from postsieve.operators.features import MIN_TERM_CHARS


def distinct_terms(tokens: DataFrame, min_chars: int = MIN_TERM_CHARS) -> DataFrame:
    """``(doc_id, term)`` once per post and term of at least ``min_chars`` characters."""
    terms = F.array_distinct(F.filter("tokens", lambda t: F.char_length(t) >= min_chars))
    return tokens.select("doc_id", F.explode(terms).alias("term"))


def heavy_terms(tokens: DataFrame, n_posts: int, share=Fraction(1, 100)) -> DataFrame:
    """Terms held by at least ``share`` of the posts, with their document frequency.

    The counts are exact: per-task partial counts merge in one shuffle of at most
    one row per task and term.
    """
    f = Fraction(share)
    df = distinct_terms(tokens).groupBy("term").agg(F.count(F.lit(1)).alias("df_est"))
    # df >= n * share, compared in integers: df * denominator >= n * numerator.
    return df.filter(F.col("df_est") * F.lit(f.denominator) >= F.lit(n_posts * f.numerator))


def vocabulary_size_estimate(unstemmed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: number of posts and an estimate of the number of distinct terms.

    ``unstemmed`` has ``tokens`` before stemming. Each different word is stemmed once, not at every occurrence.
    """
    words = unstemmed.select(F.explode("tokens").alias("word")).distinct()
    terms = words.select(stem_word("word").alias("term")).filter(F.char_length("term") >= MIN_TERM_CHARS)
    estimate = terms.agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("n_terms_est"))
    return estimate.select(F.lit(unstemmed.count()).cast("bigint").alias("n_posts"), "n_terms_est")
