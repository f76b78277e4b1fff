"""Sparse term weights as long tables ``(doc_id, term, weight)``.

The long document-term table is the central data structure: it holds only the
non-zero cells, never a dense matrix, and every weighting is a join or window over
it. Aggregations are partial per task before the shuffle, so a frequent term
costs one row per task and document, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions import text as T
from postsieve.operators.ranking import positions_in_order

MIN_TERM_CHARS = 3
TOP_K_BUCKETS = 256


def corpus_tokens(tokens: DataFrame) -> DataFrame:
    """One row per token occurrence: ``(doc_id, pos, token)``, pos from 0."""
    return tokens.select("doc_id", F.posexplode("tokens").alias("pos", "token")).select(
        "doc_id", F.col("pos").cast("int").alias("pos"), "token"
    )


def count_in_row(lists: DataFrame, terms: Column, keep_empty: bool = False) -> DataFrame:
    """``(doc_id, term, tf)``: each distinct element of array ``terms`` with its count.

    All tokens of a post are in one row, so counting them there needs no shuffle. The
    list is sorted once and cut where its value changes, so long posts cost no more per token.
    With ``keep_empty``, a post without terms has one row with a null term. Else these rows go last of
    all: a filter on the lists, or an inner explode, would have Spark clean and stem every post twice.
    """
    ordered = lists.select("doc_id", F.sort_array(terms).alias("_terms"))
    starts = F.filter(
        F.sequence(F.lit(0), F.size("_terms") - 1), lambda i: (i == 0) | (F.get("_terms", i) != F.get("_terms", i - 1))
    )
    cut = ordered.withColumn("_starts", F.when(F.size("_terms") > 0, starts))
    counted = F.transform(
        "_starts",
        lambda s, i: F.struct(
            F.get("_terms", s).alias("term"),
            (F.coalesce(F.get("_starts", i + 1), F.size("_terms")) - s).cast("bigint").alias("tf"),
        ),
    )
    cells = cut.select("doc_id", F.explode_outer(counted).alias("c")).select("doc_id", "c.term", "c.tf")
    return cells if keep_empty else cells.filter("term IS NOT NULL")


def term_counts(tokens: DataFrame, min_chars: int = MIN_TERM_CHARS, keep_empty: bool = False) -> DataFrame:
    """``(doc_id, term, tf)`` for tokens of at least ``min_chars`` code points."""
    return count_in_row(tokens, F.filter("tokens", lambda t: F.char_length(t) >= min_chars), keep_empty)


def ascii_only(dtm: DataFrame) -> DataFrame:
    """Keep cells whose term is plain ASCII (U+0000 to U+007F)."""
    return dtm.filter(T.is_ascii(F.col("term")))


def vocabulary(dtm: DataFrame) -> DataFrame:
    """``(term, df, cf, rank)``: rank by df descending, then term by code point.

    Spark compares strings as UTF-8 bytes, which orders like code points.
    """
    return rank_terms(term_frequencies(dtm))


def term_frequencies(dtm: DataFrame) -> DataFrame:
    """``(term, df, cf)``: how many documents hold a term, and how often all of them do."""
    return dtm.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))


def rank_terms(stats: DataFrame) -> DataFrame:
    """Add a gap-free rank by df descending then term.

    ``stats`` is read several times, so it should be a written table if it is costly. The many
    terms of df 1 spread over as many tasks as the ranges of ``positions_in_order`` allow.
    """
    ranked = positions_in_order(stats.withColumn("_rare", -F.col("df")), ["_rare", "term"], "rank")
    return ranked.select("term", "df", "cf", F.col("rank").cast("int").alias("rank"))


def tfidf(dtm: DataFrame, n_docs: int, df_table: DataFrame | None = None) -> DataFrame:
    """``tf / len * log2(n_docs / df)`` per cell, with len the post's total tf.

    ``df_table`` gives (term, df) from a fitted corpus; by default df comes from
    ``dtm`` itself. Cells whose term is missing from ``df_table`` are dropped.
    """
    with_len = dtm.withColumn("len", F.sum("tf").over(Window.partitionBy("doc_id")))
    if df_table is None:
        df_table = dtm.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return _tfidf(with_len.join(df_table, "term"), n_docs)


def weighted(known: DataFrame, n_docs: int, *kept: str) -> DataFrame:
    """The ``tfidf`` of cells that have their term's ``df``; ``len`` counts these cells alone."""
    return _tfidf(known.withColumn("len", F.sum("tf").over(Window.partitionBy("doc_id"))), n_docs, *kept)


def _tfidf(cells: DataFrame, n_docs: int, *kept: str) -> DataFrame:
    weight = F.col("tf") / F.col("len") * F.log2(F.lit(float(n_docs)) / F.col("df"))
    return cells.select("doc_id", "term", "tf", "df", weight.alias("tfidf"), *kept)


def trigram_list(tokens: Column) -> Column:
    """The runs of three consecutive tokens, joined by single spaces, in order.

    Lists shorter than three give an empty array (``sequence`` would count down).
    """
    n = F.size(tokens)
    starts = F.when(n >= 3, F.sequence(F.lit(1), n - 2)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts,
        lambda p: F.concat_ws(" ", F.element_at(tokens, p), F.element_at(tokens, p + 1), F.element_at(tokens, p + 2)),
    )


def word_trigrams(tokens: DataFrame) -> DataFrame:
    """``(doc_id, pos, trigram)`` for every run of three consecutive tokens, pos from 0."""
    return tokens.select("doc_id", F.posexplode(trigram_list(F.col("tokens"))).alias("pos", "trigram")).select(
        "doc_id", F.col("pos").cast("int").alias("pos"), "trigram"
    )


def trigram_counts(tokens: DataFrame) -> DataFrame:
    """``(doc_id, term, tf)`` for word trigrams, counted inside each post's row."""
    return count_in_row(tokens, trigram_list(F.col("tokens")))


def term_class_frequency(dtm: DataFrame, labels: DataFrame) -> DataFrame:
    """Per term: posts of each class containing it, and those as shares of the class."""
    sizes = labels.agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("n_pos"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("n_neg"),
    ).first()
    n_pos, n_neg = (sizes["n_pos"] or 0), (sizes["n_neg"] or 0)
    counts = (
        dtm.join(labels.select("doc_id", "label"), "doc_id")
        .groupBy("term")
        .agg(
            F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("df_pos"),
            F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("bigint").alias("df_neg"),
        )
    )
    return counts.select(
        "term",
        "df_pos",
        "df_neg",
        (F.col("df_pos") / F.lit(n_pos)).alias("share_pos") if n_pos else F.lit(None).cast("double").alias("share_pos"),
        (F.col("df_neg") / F.lit(n_neg)).alias("share_neg") if n_neg else F.lit(None).cast("double").alias("share_neg"),
    )


def top_terms_by_class(dtm: DataFrame, labels: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms held by most posts of each class, ties by term."""
    df = (
        dtm.join(labels.select("doc_id", "label"), "doc_id")
        .groupBy("label", "term")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    # Rank inside term-hash buckets first and keep k per bucket, so the final
    # per-class ranking sees at most k rows per bucket, not the whole vocabulary.
    bucketed = df.withColumn("_b", F.pmod(F.xxhash64("term"), F.lit(TOP_K_BUCKETS)))
    inner = Window.partitionBy("label", "_b").orderBy(F.desc("df"), "term")
    short = bucketed.withColumn("_r", F.row_number().over(inner)).filter(F.col("_r") <= k)
    outer = Window.partitionBy("label").orderBy(F.desc("df"), "term")
    return (
        short.withColumn("rank", F.row_number().over(outer))
        .filter(F.col("rank") <= k)
        .select("label", F.col("rank").cast("int"), "term", "df")
    )
