"""Trees grown from the non-zero cells: splits on made-up posts, and vocabularies too wide for dense rows."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors

from postsieve.operators import models


def _posts(spark, rows, n_terms):
    """``rows`` has ``(doc_id, label, {term: weight})``."""
    vectors = [(i, label, Vectors.sparse(n_terms, cells)) for i, label, cells in rows]
    found = spark.createDataFrame(vectors, ["doc_id", "label", "features"])
    return found.selectExpr("doc_id", "CAST(label AS int) AS label", "features")


def _predicted(model, posts):
    return {r.doc_id: r.predicted for r in models.predict_mllib(model, posts).collect()}


def test_tree_fits_a_vocabulary_too_wide_for_dense_rows(spark):
    """Twenty million terms: a post with all its zeros would take 80 MB."""
    n_terms = 20_000_000
    rows = [(i, i % 2, {i * 1000: 1.0, n_terms - 1 - i % 2: 1.0}) for i in range(400)]
    posts = _posts(spark, rows, n_terms)
    tree = models.fit_mllib("tree", posts)
    assert _predicted(tree, posts) == {i: label for i, label, _ in rows}
    assert (tree.depth, len(tree.nodes["term"])) == (1, 3)


def test_tree_splits_on_weights_and_keeps_five_posts_in_a_child(spark):
    """Term 0 tells the classes apart by its count alone; term 1 would, but is in four posts only."""
    rows = [(i, int(i % 4 > 1), {0: float(i % 4 + 1)}) for i in range(40)]
    rows += [(100 + i, 1, {1: 1.0}) for i in range(4)]
    posts = _posts(spark, rows, 2)
    tree = models.fit_mllib("tree", posts)
    assert _predicted(tree, posts) == {i: label if i < 100 else 0 for i, label, _ in rows}


def test_forest_does_not_depend_on_how_posts_are_spread(spark):
    rows = [(i, int(i % 3 == 0), {i % 7: 1.0, 7 + i % 11: 0.5 + i % 2}) for i in range(600)]
    posts = _posts(spark, rows, 18)
    first, again = (models.fit_mllib("random_forest", p) for p in (posts, posts.repartition(5, "doc_id")))
    assert all((first.nodes[name] == again.nodes[name]).all() for name in first.nodes)
