"""Exact global row positions without moving all rows into one task.

A global ``row_number()`` with no partition sorts every row in a single task. Here
rows are first cut into buckets that are monotone in the sort order (a hash prefix
or approximate quantile ranges of the key), numbered inside each bucket in
parallel, and shifted by the number of rows in all earlier buckets. The offset
table has one row per bucket, so its size is bounded by the bucket count and it
is safe to broadcast.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HASH_PREFIX_CHARS = 3  # 16**3 = 4096 hash buckets
MAX_RANGES = 64
SAMPLED_PER_RANGE = 50


def hash_key(key: Column, seed: int) -> Column:
    """Lower-case hex MD5 of '<seed>:<key>', the reproducible sampling order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def default_buckets(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def positions(
    df: DataFrame, order_cols: list[str], bucket: Column, name: str = "position", within: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_cols`` order.

    ``bucket`` must be monotone in that order: every row of a lower bucket sorts
    before every row of a higher one. ``order_cols`` must be unique per row. Positions start anew for
    each value of the columns ``within``, of which there must be few and none null.
    """
    keyed = df.withColumn("_bucket", bucket)
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy(*within, "_bucket").orderBy(*order_cols)))
    # Bucket sizes from a partial count of the input: one row per task and
    # bucket reaches the shuffle, and the ranking window runs only once.
    sizes = keyed.groupBy(*within, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: a bounded table, so a window without partition is cheap here.
    before = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*within, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), [*within, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )


def positions_by_hash(df: DataFrame, key: str, seed: int, name: str = "position") -> DataFrame:
    """Positions in the order of ``hash_key(key, seed)``, then ``key``."""
    with_hash = df.withColumn("_hash", hash_key(F.col(key), seed))
    bucket = F.conv(F.substring("_hash", 1, HASH_PREFIX_CHARS), 16, 10).cast("int")
    return positions(with_hash, ["_hash", key], bucket, name).drop("_hash")


def positions_by_key(
    df: DataFrame, key: str, name: str = "position", n_buckets: int | None = None, within: tuple[str, ...] = ()
) -> DataFrame:
    """Positions in ascending order of a unique numeric ``key``, for each value of ``within`` anew.

    Bucket bounds are approximate quantiles of the key, so buckets hold similar
    row counts even when keys are unevenly spread.
    """
    spark = df.sparkSession
    n = n_buckets or default_buckets(spark)
    if n <= 1:
        return positions(df, [key], F.lit(0), name, within)
    probs = [i / n for i in range(1, n)]
    bounds = df.agg(F.percentile_approx(F.col(key).cast("double"), probs, 10000).alias("q")).first()["q"]
    splits = sorted({float(b) for b in (bounds or [])})
    if not splits:
        return positions(df, [key], F.lit(0), name, within)
    bucketizer = Bucketizer(
        splits=[float("-inf"), *splits, float("inf")], inputCol="_key_d", outputCol="_kb", handleInvalid="keep"
    )
    keyed = bucketizer.transform(df.withColumn("_key_d", F.col(key).cast("double")))
    return positions(keyed, [key], F.col("_kb"), name, within).drop("_key_d", "_kb")


def positions_in_order(df: DataFrame, keys: list[str], name: str = "position") -> DataFrame:
    """Positions in ascending order of columns ``keys`` of any type, which are unique together and never null.

    Rows are cut into at most ``MAX_RANGES`` ranges. Their bounds come from a sample of the keys, drawn
    by hash, whose size doesn't grow with ``df``.
    """
    n = df.count()
    ranges = min(MAX_RANGES, default_buckets(df.sparkSession), n // SAMPLED_PER_RANGE)
    if ranges <= 1:
        return positions(df, keys, F.lit(0), name)
    lot = F.pmod(F.xxhash64(*keys), F.lit(2**30))
    sample = df.filter(lot <= ranges * SAMPLED_PER_RANGE / n * 2**30).select(*keys).orderBy(*keys).collect()
    bounds = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []

    def reached(bound) -> Column:
        result = F.lit(True)
        for key in reversed(keys):
            result = (F.col(key) > bound[key]) | ((F.col(key) == bound[key]) & result)
        return result

    return positions(df, keys, sum((reached(b).cast("int") for b in bounds), F.lit(0)), name)


def exact_share(n: int, fraction: float | Fraction | str) -> int:
    """floor(n * fraction) in exact rational arithmetic (0.6 is 3/5, not 0.59999…)."""
    f = Fraction(str(fraction)) if not isinstance(fraction, Fraction) else fraction
    return (n * f.numerator) // f.denominator
