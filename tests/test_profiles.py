"""Profiles of tables: shape with a renamed column and nulls, approximate quartiles."""

from __future__ import annotations

from postsieve.operators import profile
from postsieve.plans import profiling


def test_shape_of_a_table_with_nulls_and_a_renamed_column(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (None, None)], "id long, text string")
    for table in (rows, rows.withColumnRenamed("text", "body")):
        got = [r.asDict() for r in profile.table_shape("posts", table).collect()]
        assert [r["column_name"] for r in got] == table.columns
        assert {r["n_rows"] for r in got} == {3} and {r["n_columns"] for r in got} == {2}
        assert [r["n_null"] for r in got] == [1, 2]


def test_approximate_summary_is_close_to_the_exact_one(spark, sf001):
    exact = {(r["table_name"], r["measure"]): r for r in profiling.numeric_summary(spark, sf001).collect()}
    for r in profiling.approx_numeric_summary(spark, sf001).collect():
        own = exact[r["table_name"], r["measure"]]
        spread = own["max"] - own["min"]
        for name in r.asDict():
            if name not in ("table_name", "measure"):
                assert abs(r[name] - own[name]) <= 0.02 * spread
