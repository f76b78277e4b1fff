"""Compare a Spark result with the rows of a SQL statement run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("labeled_posts", "pool_posts", "stop_list", "keep_list")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the four input tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as sorted tuples with floats rounded to 6 places and NaN as None."""
    rows = [tuple(_norm(v) for v in r) for r in frame[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    columns = spark_df.columns
    got = spark_df.toPandas()
    assert list(expected.columns) == columns or set(expected.columns) == set(columns)
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x == y
