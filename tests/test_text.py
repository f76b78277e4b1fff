"""Cleaning chains, stop words and stemming on small hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postsieve.functions import text as T
from postsieve.functions.porter2 import stem
from postsieve.operators import cleaning

SAMPLES = [
    (1, "Can't BREATHE!! PM2.5 at 300 http://t.co/Ab1 #smog @City"),
    (2, "Café ☁ naïve — 5€ $3 a+b"),
    (3, "air-quality  is\tbad\n"),
    (4, ""),
    (5, None),
    (6, "see www.air.example and xhttp://cut.example/x end"),
]


def _docs(spark):
    return spark.createDataFrame(SAMPLES, "doc_id bigint, text string")


def _no_stop(spark):
    return spark.createDataFrame([], "word string")


def _tokens(df):
    return {r["doc_id"]: list(r["tokens"]) for r in df.collect()}


@pytest.mark.parametrize(
    "word,expected",
    [
        ("breathing", "breath"),
        ("pollution", "pollut"),
        ("cities", "citi"),
        ("running", "run"),
        ("skies", "sky"),
        ("news", "news"),
        ("generously", "generous"),
        ("naïve", "naïv"),
        ("at", "at"),
    ],
)
def test_porter2_stems(word, expected):
    assert stem(word) == expected


def test_supervised_chain(spark):
    got = _tokens(cleaning.clean_tokens(_docs(spark), _no_stop(spark), "supervised"))
    assert got[1] == ["cant", "breath", "pm", "at", "smog", "citi"]
    assert got[2] == ["café", "naïv", "ab"]
    assert got[3] == ["airqual", "is", "bad"]
    assert got[4] == [] and got[5] == []
    assert got[6] == ["see", "wwwairexampl", "and", "x", "end"]


def test_supervised_chain_drops_non_letters_but_keeps_accents(spark):
    got = _tokens(cleaning.clean_tokens(_docs(spark), _no_stop(spark), "supervised"))
    assert got[2][0] == "café"
    assert "☁" not in got[2]


def test_stop_words_from_dirty_lines(spark):
    # Made-up word-list lines with the dirt real files carry.
    stop = spark.createDataFrame(
        [(1, "the\r"), (2, "The\r"), (3, "  and \r"), (4, "\r"), (5, "can't\r"), (6, "of\tto\r"), (7, "the"), (8, "air")],
        "line_no bigint, line string",
    )
    keep = spark.createDataFrame([(1, "air\r"), (2, "\r")], "line_no bigint, line string")
    words = sorted(r["word"] for r in cleaning.stop_words(stop, keep).collect())
    assert words == ["The", "and", "can't", "of", "the", "to"]


def test_stop_words_are_removed_before_stemming_keeping_order(spark):
    stop = spark.createDataFrame([("the",), ("is",)], "word string")
    docs = spark.createDataFrame([(1, "The smog is the smog")], "doc_id bigint, text string")
    assert _tokens(cleaning.clean_tokens(docs, stop, "supervised"))[1] == ["smog", "smog"]


def test_long_stop_list_join_path_matches_literal_path(spark, monkeypatch):
    stop = spark.createDataFrame([("the",), ("is",)], "word string")
    docs = _docs(spark).unionByName(spark.createDataFrame([(7, "the smog is the the smog")], "doc_id bigint, text string"))
    literal = _tokens(cleaning.unstemmed_tokens(docs, stop, "supervised"))
    monkeypatch.setattr(cleaning, "MAX_LITERAL_STOP_WORDS", 1)
    joined = _tokens(cleaning.unstemmed_tokens(docs, stop, "supervised"))
    assert literal == joined
    assert joined[7] == ["smog", "smog"]


def test_strip_urls_is_idempotent_and_case_sensitive(spark):
    df = spark.createDataFrame(
        [("go http://a.example/x now",), ("xhttps://b.example y",), ("HTTP://c.example",), ("www.d.example",), (None,)],
        "text string",
    )
    once = df.select(T.strip_urls(F.col("text")).alias("t"))
    twice = once.select(T.strip_urls(F.col("t")).alias("t"))
    a = [r["t"] for r in once.collect()]
    assert a == ["go  now", "x y", "HTTP://c.example", "www.d.example", None]
    assert a == [r["t"] for r in twice.collect()]


def test_normalize_text_undoes_one_repost_prefix(spark):
    df = spark.createDataFrame(
        [("RT @user_1: Smoke  is\tbad ",), ("smoke is bad",), ("   ",), ("rt @a: rt @b: x",)], "text string"
    )
    got = [r["n"] for r in df.select(T.normalize_text(F.col("text")).alias("n")).collect()]
    assert got == ["smoke is bad", "smoke is bad", None, "rt @b: x"]


def test_stems_kept_by_a_worker_are_limited():
    assert stem.cache_info().maxsize <= 200_000
