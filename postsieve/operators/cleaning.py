"""Stop words and the two cleaning chains that turn post text into token lists.

Both chains are narrow: every step is a built-in expression on one row except
stemming, which maps each token list through a cached Porter2 helper in Arrow
batches. Nothing here shuffles, so a hot token or author cannot skew a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions import text as T
from postsieve.session import ship_package

# Stop lists are small configuration files. Up to this many words they travel
# with the query plan as a set of literals; a longer list is removed with a hash
# join instead, which keeps the plan small.
MAX_LITERAL_STOP_WORDS = 1_000


def words_of_lines(lines: DataFrame) -> DataFrame:
    """Distinct words of raw lines; a word is a maximal run of non-whitespace."""
    return lines.select(F.explode(T.tokenize(F.col("line"))).alias("word")).distinct()


def stop_words(stop_lines: DataFrame, keep_lines: DataFrame) -> DataFrame:
    """Words of the stop list that do not occur in the keep list (exact comparison)."""
    return words_of_lines(stop_lines).join(words_of_lines(keep_lines), "word", "left_anti")


def stop_word_list(words: DataFrame) -> list[str] | None:
    """The stop words as a list when the list is short enough to inline, else None."""
    limited = words.limit(MAX_LITERAL_STOP_WORDS + 1).collect()
    if len(limited) > MAX_LITERAL_STOP_WORDS:
        return None
    return sorted(r["word"] for r in limited)


def supervised_text(text: Column) -> Column:
    """Lower-case, drop http links, keep only letters and whitespace."""
    return T.keep_letters(T.strip_urls(T.lowercase(text)))


def self_training_text(text: Column) -> Column:
    """Lower-case, drop http links, drop ASCII punctuation, drop ASCII digits."""
    return T.strip_digits(T.strip_punctuation(T.strip_urls(T.lowercase(text))))


CHAINS = {"supervised": supervised_text, "self_training": self_training_text}


def _drop_listed(df: DataFrame, words: DataFrame) -> DataFrame:
    """Remove listed tokens with a join, for stop lists too long to inline."""
    occurrences = df.select("doc_id", F.posexplode("tokens").alias("pos", "token"))
    kept = occurrences.join(words.withColumnRenamed("word", "token"), "token", "left_anti")
    regrouped = kept.groupBy("doc_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))), lambda s: s["token"]).alias("kept")
    )
    return (
        df.join(regrouped, "doc_id", "left")
        .withColumn("tokens", F.coalesce("kept", F.array().cast("array<string>")))
        .drop("kept")
    )


def unstemmed_tokens(docs: DataFrame, stop: DataFrame, chain: str = "supervised") -> DataFrame:
    """``(doc_id, tokens)`` after cleaning and stop-word removal, before stemming."""
    listed = stop_word_list(stop)
    tokens = T.tokenize(CHAINS[chain](F.col("text")))
    if listed is not None:
        return docs.select("doc_id", T.remove_words(tokens, listed).alias("tokens"))
    return _drop_listed(docs.select("doc_id", tokens.alias("tokens")), stop)


def unstemmed_token_lists(docs: DataFrame, stop: DataFrame, chains: list[str]) -> DataFrame:
    """``(doc_id, <chain>...)``: one unstemmed token list per cleaning chain, in one pass."""
    listed = stop_word_list(stop)
    if listed is not None:
        return docs.select(
            "doc_id", *[T.remove_words(T.tokenize(CHAINS[c](F.col("text"))), listed).alias(c) for c in chains]
        )
    out = None
    for c in chains:
        part = unstemmed_tokens(docs, stop, c).withColumnRenamed("tokens", c)
        out = part if out is None else out.join(part, "doc_id")
    return out


def clean_tokens(docs: DataFrame, stop: DataFrame, chain: str = "supervised") -> DataFrame:
    """``(doc_id, tokens)``: the cleaning chain, stop words removed, Porter2 stems.

    ``docs`` needs ``doc_id`` and ``text``; null or empty text gives an empty list.
    """
    ship_package(docs.sparkSession)
    return unstemmed_tokens(docs, stop, chain).select("doc_id", T.stem_tokens("tokens").alias("tokens"))


def lower_tokens_without_stop_words(docs: DataFrame, stop: DataFrame) -> DataFrame:
    """Lower-cased text split on whitespace, stop words dropped; no other cleaning."""
    listed = stop_word_list(stop)
    tokens = T.tokenize(T.lowercase(F.col("text")))
    if listed is not None:
        return docs.select("doc_id", T.remove_words(tokens, listed).alias("tokens"))
    return _drop_listed(docs.select("doc_id", tokens.alias("tokens")), stop)
