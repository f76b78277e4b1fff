"""Table profiles: shape, numeric summaries and most frequent values.

Every profile is a single aggregation pass per table (plus, for exact quantiles,
one pass over the distinct values), partial per task before the shuffle, so a
column with one dominant value costs no more than any other.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.operators.ranking import default_buckets

QUARTILES = (0.25, 0.5, 0.75)
TOP_K_BUCKETS = 256


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row per column: position, type, row count, column count and nulls."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(F.when(F.col(f.name).isNull(), 1).otherwise(0)).cast("bigint").alias(f"_null_{i}")
        for i, f in enumerate(fields)
    ]
    counted = df.agg(*aggs)
    cols = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.coalesce(F.col(f"_null_{i}"), F.lit(0)).cast("bigint").alias("n_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counted.select(F.col("_rows").alias("n_rows"), F.explode(cols).alias("c")).select(
        F.lit(name).alias("table_name"),
        "c.column_name",
        F.col("c.position").cast("int").alias("position"),
        "c.type",
        "n_rows",
        F.lit(len(fields)).cast("int").alias("n_columns"),
        "c.n_null",
    )


def _moments(values: DataFrame) -> dict:
    return values.agg(
        F.count("v").alias("n"),
        F.sum(F.when(F.col("v").isNull(), 1).otherwise(0)).alias("n_null"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.avg("v").alias("mean"),
    ).first().asDict()


def exact_quantiles(values: DataFrame, n: int, probs=QUARTILES) -> list[float | None]:
    """Linear-interpolation quantiles of column ``v`` (h = 1 + (n - 1) p), exactly.

    Distinct values are counted, cut into approximate-quantile ranges, summed
    cumulatively inside each range in parallel and offset by earlier ranges; the
    few values at the needed ranks are then read back.
    """
    if n == 0:
        return [None for _ in probs]
    needed = sorted({r for p in probs for r in (math.floor(1 + (n - 1) * p), math.ceil(1 + (n - 1) * p))})
    counts = values.filter(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    n_buckets = max(2, default_buckets(values.sparkSession))
    bounds = counts.agg(
        F.percentile_approx("v", [i / n_buckets for i in range(1, n_buckets)], 10000).alias("q")
    ).first()["q"] or []
    splits = sorted({float(b) for b in bounds}) or [0.0]
    bucketizer = Bucketizer(
        splits=[float("-inf"), *splits, float("inf")], inputCol="_vd", outputCol="_b", handleInvalid="keep"
    )
    keyed = bucketizer.transform(counts.withColumn("_vd", F.col("v").cast("double"))).drop("_vd")
    running = keyed.withColumn(
        "_cum", F.sum("c").over(Window.partitionBy("_b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    )
    sizes = keyed.groupBy("_b").agg(F.sum("c").alias("_n"))
    offsets = sizes.select(
        "_b", F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    placed = running.join(F.broadcast(offsets), "_b").select(
        "v", (F.col("_off") + F.col("_cum") - F.col("c")).alias("first"), (F.col("_off") + F.col("_cum")).alias("last")
    )
    cond = None
    for r in needed:
        term = (F.col("first") < r) & (F.col("last") >= r)
        cond = term if cond is None else cond | term
    hits = placed.filter(cond).collect()

    def at(rank: int) -> float:
        for row in hits:
            if row["first"] < rank <= row["last"]:
                return float(row["v"])
        raise ValueError(f"rank {rank} not found")

    out = []
    for p in probs:
        h = 1 + (n - 1) * p
        lo, hi = math.floor(h), math.ceil(h)
        out.append(at(lo) + (h - lo) * (at(hi) - at(lo)))
    return out


def numeric_summary(table_name: str, measure: str, values: DataFrame, exact: bool = True) -> dict:
    """n, n_null, min, quartiles, mean and max of column ``v`` as a dict."""
    m = _moments(values)
    n = int(m["n"] or 0)
    if n == 0:
        qs = [None, None, None]
    elif exact:
        qs = exact_quantiles(values, n)
    else:
        qs = values.agg(F.percentile_approx("v", list(QUARTILES), 10000).alias("q")).first()["q"]
        qs = [float(q) for q in qs]

    def as_float(x):
        return float(x) if x is not None and n else None

    return {
        "table_name": table_name,
        "measure": measure,
        "n": n,
        "n_null": int(m["n_null"] or 0),
        "min": as_float(m["min"]),
        "q1": qs[0],
        "median": qs[1],
        "mean": as_float(m["mean"]),
        "q3": qs[2],
        "max": as_float(m["max"]),
    }


SUMMARY_SCHEMA = (
    "table_name string, measure string, n bigint, n_null bigint, min double, q1 double, "
    "median double, mean double, q3 double, max double"
)


def top_values(long: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    """Per group, the ``k`` most frequent non-null ``value``s, ties by value.

    Counts are partial per task; ranking runs first inside value-hash buckets,
    so the final per-group ranking sees at most k rows per bucket.
    """
    counts = long.filter(F.col("value").isNotNull()).groupBy(*group_cols, "value").agg(F.count(F.lit(1)).alias("n"))
    bucketed = counts.withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(TOP_K_BUCKETS)))
    inner = Window.partitionBy(*group_cols, "_b").orderBy(F.desc("n"), "value")
    short = bucketed.withColumn("_r", F.row_number().over(inner)).filter(F.col("_r") <= k)
    outer = Window.partitionBy(*group_cols).orderBy(F.desc("n"), "value")
    return (
        short.withColumn("rank", F.row_number().over(outer).cast("int"))
        .filter(F.col("rank") <= k)
        .select(*group_cols, "rank", "value", "n")
    )


def unpivot_columns(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """``(table_name, column_name, value)`` rows, one per cell of ``columns``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.explode(cells).alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", "c.value"
    )
