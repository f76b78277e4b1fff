"""Posts are cleaned once, however their terms are counted."""

from __future__ import annotations

from postsieve.operators import cleaning, features


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_stop_words_are_looked_up_in_a_set(spark):
    posts = spark.createDataFrame([(1, "w3 smog w19 W1 smog")], "doc_id bigint, text string")
    stop = spark.createDataFrame([(f"w{i}",) for i in range(20)], "word string")
    kept = cleaning.lower_tokens_without_stop_words(posts, stop)
    assert "INSET" in optimized_plan(kept) and kept.first()["tokens"] == ["smog", "smog"]
