"""Exact positions, hash splits, balancing, samples and batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postsieve.operators import ranking, sampling
from postsieve.plans.preparation import reliable_sources


def _ids(spark, ids, label=None):
    return spark.createDataFrame([(i, label) for i in ids], "doc_id bigint, label int")


def test_hash_split_example(spark):
    split = sampling.train_test_split(_ids(spark, range(1, 11), 0))
    train = sorted(r["doc_id"] for r in split.filter(F.col("split") == "train").collect())
    assert train == [1, 3, 5, 6, 7, 8]


@pytest.mark.parametrize("n_pos,n_neg,expected", [(3, 10, 10), (3, 4, 7), (0, 5, 0)])
def test_undersample(spark, n_pos, n_neg, expected):
    rows = [(i, 1) for i in range(100, 100 + n_pos)] + [(i, 0) for i in range(1, n_neg + 1)]
    train = spark.createDataFrame(rows, "doc_id bigint, label int")
    kept = sampling.undersample_majority(train).collect()
    assert len(kept) == expected
    negatives = sorted(r["doc_id"] for r in kept if r["label"] == 0)
    assert negatives == list(range(1, len(negatives) + 1))


@pytest.mark.parametrize("m,full,partial", [(499, 0, 1), (500, 1, 1), (1250, 2, 3)])
def test_batches(spark, m, full, partial):
    pool = _ids(spark, range(1000, 1000 + m))
    got = sampling.assign_batches(pool, 500)
    assert got.select("batch").distinct().count() == full
    assert got.count() == full * 500
    with_partial = sampling.assign_batches(pool, 500, include_partial=True)
    assert with_partial.select("batch").distinct().count() == partial and with_partial.count() == m


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_positions_do_not_depend_on_partitioning(spark, parts):
    keys = [k * k % 100003 for k in range(1, 3001)]
    df = spark.createDataFrame([(k,) for k in keys], "doc_id bigint").repartition(parts)
    got = {r["doc_id"]: r["position"] for r in ranking.positions_by_key(df, "doc_id", n_buckets=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_sample_exact_size(spark):
    pool = _ids(spark, range(1, 1001))
    assert sampling.sample_exact(pool).count() == 7
    assert sampling.sample_exact(_ids(spark, range(1, 143))).count() == 0


def test_exact_share_uses_rational_arithmetic():
    assert ranking.exact_share(5, "0.6") == 3
    assert ranking.exact_share(1000, sampling.POOL_SAMPLE_FRACTION) == 7


def test_reliable_sources_case(spark):
    rows = [(1, "phone", 1), (2, "phone", 0), (3, "bot", 0), (4, None, 1), (5, None, 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, label int")
    assert sorted(r["doc_id"] for r in reliable_sources(df).collect()) == [1, 2, 4, 5]


def test_class_counts_always_six_rows(spark):
    split = spark.createDataFrame([(1, 1, "train")], "doc_id bigint, label int, split string")
    got = {(r["split"], r["label"]): r["n"] for r in sampling.class_counts(split, split.limit(0)).collect()}
    assert len(got) == 6 and got[("train", 1)] == 1 and got[("test", 0)] == 0
