"""Connected components of a link table by alternating star contractions.

Every round points the neighbours of a node at its smallest neighbour. The work of a
round is a few joins and aggregations over the links, none of which gathers the links of
one node: minima combine within tasks before the shuffle, so a node with links to a third
of all rows costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.store import Workspace


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("least"))
    smallest = smallest.select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
    larger = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    return larger.join(smallest, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select("high", F.col("least").alias("low")))


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """``(node, component)``: the smallest node reachable from each linked node.

    ``links`` has two columns of node ids in any order. Repeated links and links of a node
    with itself change nothing; a node without links to others is not returned.
    """
    a, b = (F.col(c) for c in links.columns)

    def tidy(df: DataFrame) -> DataFrame:
        return df.filter("high > low").distinct()

    current = work.keep(tidy(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))))
    summary = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")))
    before = current.agg(summary).first()[0]
    while before[0]:
        current = work.keep(tidy(_small_star(tidy(_large_star(current)))))
        after = current.agg(summary).first()[0]
        if after == before:
            break
        before = after
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
