"""The whole pipeline, and each stage, on a small table with nulls, copies and columns of its own."""

import random
from collections import Counter

import pytest
from helpers_llm import documents, prose, words
from pyspark.sql import functions as F

import corpus_pipeline
from postsieve.llm import exact_dedup, mixing, near_duplicates, quality
from postsieve.session import run_dir

CLASHING = ["_size", "_id", "_source", "row", "id", "kept_id", "hash", "bucket", "expected_grade", "top_probability"]


def with_clashing_columns(docs):
    return docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(CLASHING)])


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents: good prose, shouted rubbish, copies, near copies, a long text, empty ones and nulls."""
    rng = random.Random(9)
    good = [prose(rng, rng.randrange(60, 200), 900) for _ in range(120)]
    poor = ["BUY !!! " * rng.randrange(10, 40) for _ in range(60)]
    near = [good[i].replace("w1", "x1", 1) for i in range(10)]
    texts = good + poor + near + good[:15] + [prose(rng, 20_000, 900), "", None, "\n"]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 7 == 0, "").otherwise(F.col("source")))
    path = run_dir(spark, "test_pipeline")
    with_clashing_columns(docs).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(180)] + [(0, 1, 0), (500, 1, 0), (7, None, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).cache()
        assert left.columns == docs.columns, name
        assert left.filter(" AND ".join(f"{c} = {i}" for i, c in enumerate(CLASHING))).count() == left.count() > 0
        docs = left
    assert docs.select("doc_id").distinct().count() < before - 60


def test_whole_pipeline_gives_tokens_of_good_texts_once(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in rows}
    assert len(ids & set(range(120))) > 90 and not ids & set(range(120, 180))
    assert not ids & set(range(180, 190)) or not any({i, 180 + i} <= ids for i in range(10))


def test_pipeline_of_empty_tables(spark):
    path = run_dir(spark, "test_pipeline")
    documents(spark, []).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    assert corpus_pipeline.run(spark, path).collect() == []


def test_near_copies_leave_one_document(spark):
    rng = random.Random(4)
    base = prose(rng, 100, 900)
    docs = with_clashing_columns(documents(spark, [base, base + " more", "other text", None, None]))
    assert {r.doc_id for r in near_duplicates.near_duplicates(docs).collect()} == {1}
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert {r.doc_id for r in left.collect()} == {0, 2, 3, 4} and left.columns == docs.columns


def test_clashing_columns_pass_through_dedup_and_mixing(spark):
    rng = random.Random(7)
    texts = [prose(rng, 50) for _ in range(60)] + [None, "", ""]
    docs = with_clashing_columns(documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 2 == 0, "")))
    assert exact_dedup.without_exact_duplicates(docs).count() == 61
    mixed = mixing.mixed_documents(docs, (1, 3)).collect()
    size = Counter()
    for r in mixed:
        size[r.source] += len(words(r.text))
    assert abs(size[None] - 3 * size[""]) <= 150  # within a few documents
    plan = mixing.mixing_plan(docs, (1, 3)).collect()
    assert {round(r.target) for r in plan} == {750, 2250}


@pytest.mark.parametrize("label", [(1, 0), (0, 0), (0, 1)])
def test_grades_that_never_occur_keep_their_place(spark, label):
    docs = documents(spark, ["some text here"] * 30 + [None])
    labels = spark.createDataFrame([(i, *label) for i in range(30)], "doc_id long, quality int, toxic int")
    model = quality.train(quality.labelled(docs, labels))
    rows = quality.grade_documents(docs, model).collect()
    grade = 0 if label[1] else 1 + label[0]
    assert len(model.thresholds) == 2
    assert all((r.top_probability > 0.5) == (grade == 2) for r in rows if r.text)
    assert all(abs(r.expected_grade - grade) < 0.7 for r in rows if r.text)
