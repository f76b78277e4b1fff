"""Term counts, TF-IDF, trigrams and term rankings on the small weighting case."""

from __future__ import annotations

from pyspark.sql import functions as F

from postsieve.operators import features, sketches

DOCS = [(1, ["smog", "smog", "cough"]), (2, ["smog", "news"]), (3, ["smog", "cough", "air", "air"]), (4, [])]


def _tokens(spark):
    return spark.createDataFrame(DOCS, "doc_id bigint, tokens array<string>")


def test_tfidf_small_case(spark):
    dtm = features.term_counts(_tokens(spark))
    got = {(r["doc_id"], r["term"]): (r["tf"], r["df"], round(r["tfidf"], 6)) for r in features.tfidf(dtm, 4).collect()}
    assert got == {
        (1, "cough"): (1, 2, 0.333333),
        (1, "smog"): (2, 3, 0.276692),
        (2, "news"): (1, 1, 1.0),
        (2, "smog"): (1, 3, 0.207519),
        (3, "air"): (2, 1, 1.0),
        (3, "cough"): (1, 2, 0.25),
        (3, "smog"): (1, 3, 0.103759),
    }


def test_short_tokens_are_not_terms(spark):
    tokens = spark.createDataFrame([(1, ["at", "pm", "smog", "é☁x"])], "doc_id bigint, tokens array<string>")
    assert sorted(r["term"] for r in features.term_counts(tokens).collect()) == ["smog", "é☁x"]


def test_trigrams(spark):
    got = {(r["doc_id"], r["pos"]): r["trigram"] for r in features.word_trigrams(_tokens(spark)).collect()}
    assert got == {(1, 0): "smog smog cough", (3, 0): "smog cough air", (3, 1): "cough air air"}


def test_trigram_counts_sum_to_length_minus_two(spark):
    tokens = spark.createDataFrame([(1, ["a", "b", "a", "b", "a"])], "doc_id bigint, tokens array<string>")
    counts = {r["term"]: r["tf"] for r in features.trigram_counts(tokens).collect()}
    assert counts == {"a b a": 2, "b a b": 1}


def test_vocabulary_rank_is_gap_free(spark):
    dtm = features.term_counts(_tokens(spark))
    got = [(r["rank"], r["term"], r["df"], r["cf"]) for r in features.vocabulary(dtm).orderBy("rank").collect()]
    assert got == [(1, "smog", 3, 4), (2, "cough", 2, 2), (3, "air", 1, 2), (4, "news", 1, 1)]


def test_top_terms_by_class(spark):
    dtm = features.term_counts(_tokens(spark))
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0)], "doc_id bigint, label int")
    got = [(r["label"], r["rank"], r["term"], r["df"]) for r in features.top_terms_by_class(dtm, labels, 2).collect()]
    assert sorted(got) == [(0, 1, "news", 1), (0, 2, "smog", 1), (1, 1, "cough", 2), (1, 2, "smog", 2)]


def test_ascii_only_keeps_plain_terms(spark):
    dtm = spark.createDataFrame([(1, "smog", 1), (1, "café", 2), (2, "smog", 3)], "doc_id bigint, term string, tf bigint")
    assert sorted(r["term"] for r in features.ascii_only(dtm).collect()) == ["smog", "smog"]


def test_heavy_terms_are_exact_document_frequencies(spark):
    rows = [(i, ["smog", "smog"] if i % 2 else ["cough"]) for i in range(200)] + [(999, ["rare"])]
    tokens = spark.createDataFrame(rows, "doc_id bigint, tokens array<string>")
    got = {r["term"]: r["df_est"] for r in sketches.heavy_terms(tokens, 201).collect()}
    assert got == {"smog": 100, "cough": 100}


def test_vocabulary_size_estimate(spark):
    rows = [(i, [f"term{i % 5000:05d}"]) for i in range(20000)]
    tokens = spark.createDataFrame(rows, "doc_id bigint, tokens array<string>")
    r = sketches.vocabulary_size_estimate(tokens).first()
    assert r["n_posts"] == 20000
    assert abs(r["n_terms_est"] - 5000) <= 0.02 * 5000
    assert F is not None
