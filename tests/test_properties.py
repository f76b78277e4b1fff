"""Properties over generated inputs: exact positions, splits, term counts and TF-IDF."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsieve.operators import features, ranking, sampling

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
WORDS = st.sampled_from(["smog", "air", "cough", "pm", "haze", "wheeze", "a", "breath", "é☁x", "news"])


@SETTINGS
@given(keys=st.sets(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=300),
       parts=st.integers(min_value=1, max_value=9), buckets=st.integers(min_value=1, max_value=12))
def test_positions_are_a_gap_free_ascending_rank(spark, keys, parts, buckets):
    df = spark.createDataFrame([(k,) for k in keys], "doc_id bigint").repartition(parts)
    got = {r["doc_id"]: r["p"] for r in ranking.positions_by_key(df, "doc_id", "p", n_buckets=buckets).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


@SETTINGS
@given(ids=st.sets(st.integers(min_value=1, max_value=10**9), min_size=1, max_size=200))
def test_split_is_exact_disjoint_and_seeded(spark, ids):
    df = spark.createDataFrame([(i, i % 2) for i in ids], "doc_id bigint, label int")
    a = {r["doc_id"]: r["split"] for r in sampling.train_test_split(df).collect()}
    b = {r["doc_id"]: r["split"] for r in sampling.train_test_split(df.repartition(3)).collect()}
    assert a == b and set(a) == ids
    assert sum(1 for s in a.values() if s == "train") == (3 * len(ids)) // 5


@SETTINGS
@given(docs=st.lists(st.lists(WORDS, max_size=12), min_size=1, max_size=25))
def test_term_counts_and_tfidf_match_python(spark, docs):
    rows = [(i, ts) for i, ts in enumerate(docs)]
    tokens = spark.createDataFrame(rows, "doc_id bigint, tokens array<string>")
    dtm = features.term_counts(tokens)
    got = {(r["doc_id"], r["term"]): r["tf"] for r in dtm.collect()}
    counts = {i: Counter(t for t in ts if len(t) >= 3) for i, ts in rows}
    assert got == {(i, t): n for i, c in counts.items() for t, n in c.items()}
    df = Counter(t for c in counts.values() for t in c)
    weights = {(r["doc_id"], r["term"]): r["tfidf"] for r in features.tfidf(dtm, len(docs)).collect()}
    for (i, t), w in weights.items():
        total = sum(counts[i].values())
        assert math.isclose(w, counts[i][t] / total * math.log2(len(docs) / df[t]), abs_tol=1e-12)
    grams = {(r["doc_id"], r["term"]): r["tf"] for r in features.trigram_counts(tokens).collect()}
    want = Counter((i, " ".join(ts[j : j + 3])) for i, ts in rows for j in range(len(ts) - 2))
    assert grams == dict(want)
    assert F is not None
