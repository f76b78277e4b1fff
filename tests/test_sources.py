"""Exports and intermediate tables keep every value: CSV with quoted multi-line fields, Parquet."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postsieve.plans.preparation import ingest_csv_exports
from postsieve.session import join_path, run_dir
from postsieve.sources import store
from postsieve.sources.tables import LABELED_POSTS_SCHEMA, POOL_POSTS_SCHEMA, read_csv_export

# Made-up posts with the characters an export has to carry through quoting.
TRICKY = [
    (1, '<a href="http://x.example" rel="nofollow">App</a>', "Sun Jun 01 03:13:48 +0000 2014", "Relevant",
     'He said "cough", then left,\nnew line\r\nand\ttab', None, "17", " ", "Town, Place"),
    (2, "web", None, None, "", "[1.5, 2.5]", None, "UTC", None),
    (3, "bot", "2014-06-01T00:41:52Z", "Not Relevant", "smog 😷 &amp; PM2.5 at 152", None, "18", None, ""),
]


def test_csv_export_round_trip(spark):
    df = spark.createDataFrame(TRICKY, LABELED_POSTS_SCHEMA)
    path = join_path(run_dir(spark, "test_csv"), "export")
    (
        df.coalesce(1).write.option("header", True).option("escape", '"').option("nullValue", "NA")
        .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    back = read_csv_export(spark, path, LABELED_POSTS_SCHEMA)
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(TRICKY)


def save_csv(df, path):
    writer = df.write.option("header", True).option("escape", '"').option("quoteAll", True).option("nullValue", "NA")
    writer = writer.option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
    writer.option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def test_csv_exports_become_one_numbered_table(spark):
    folder = run_dir(spark, "test_csv_ingest")
    # Made-up texts with lone carriage returns, backslashes and words that resemble missing values.
    texts = ["a\rb", "back\\slash \\", "na", " NA", "NA", "", None]
    pool = [(7 * i, "web", None, text, None, None, None, "") for i, text in enumerate(texts)]
    labeled = spark.createDataFrame(TRICKY + TRICKY[:1], LABELED_POSTS_SCHEMA)
    paths = [
        save_csv(labeled, join_path(folder, "labeled")),
        save_csv(spark.createDataFrame(pool, POOL_POSTS_SCHEMA), join_path(folder, "pool")),
    ]
    got = [tuple(r) for r in ingest_csv_exports(spark, *paths).orderBy("doc_id").collect()]
    read = [None if text == "NA" else text for text in texts]
    assert got == TRICKY + [(4 + i, "web", None, None, t, None, None, None, "") for i, t in enumerate(read)]


def test_csv_export_with_a_renamed_column_is_an_error(spark):
    folder = run_dir(spark, "test_csv_header")
    renamed = spark.createDataFrame(TRICKY, LABELED_POSTS_SCHEMA).withColumnRenamed("relevant", "label")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv_export(spark, save_csv(renamed, join_path(folder, "labeled")), LABELED_POSTS_SCHEMA).collect()


def test_parquet_stage_round_trip_is_exact(spark):
    df = spark.createDataFrame(TRICKY, LABELED_POSTS_SCHEMA)
    folder = run_dir(spark, "test_stage")
    once = store.roundtrip(spark, df, folder, "a")
    twice = store.roundtrip(spark, once, folder, "b")
    assert sorted(tuple(r) for r in twice.collect()) == sorted(TRICKY)
    assert twice.schema == df.schema


def test_round_log_replaces_a_rerun_round(spark):
    path = join_path(run_dir(spark, "test_log"), "history")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "round int, v string")
    store.write_round_log(rows, path)
    store.write_round_log(spark.createDataFrame([(2, "c")], "round int, v string"), path)
    got = sorted(tuple(r) for r in store.read_round_log(spark, path).select("round", "v").collect())
    assert got == [(1, "a"), (2, "c")]
    assert F is not None


def test_ingest_counts_are_logged(spark, sf001):
    import json

    from postsieve.plans.preparation import ingest_labeled_posts

    written = ingest_labeled_posts(spark, sf001)
    folder = written.inputFiles()[0].rsplit("/labeled_posts/", 1)[0]
    counts = json.loads(spark.read.text(join_path(folder, "counts")).first()["value"])
    raw = spark.read.parquet(f"{sf001}/labeled_posts.parquet")
    assert counts["rows_read"] == raw.count()
    assert counts["copies_dropped"] == raw.count() - raw.select("id").distinct().count()
    assert counts["rows_quarantined"] == written.filter(F.col("label").isNull()).count()
    assert spark.read.parquet(join_path(folder, "quarantine")).count() == counts["rows_quarantined"]
