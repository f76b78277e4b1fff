"""Mix documents from several sources in given proportions, by Sainte-Laguë apportionment.

Each source has a weight and gets its share of all words, up to ``REPEATS`` times what it holds;
what a full source can't take is shared among the others by weight. The shares are then turned
into whole blocks of equal word counts: every block goes to the source with the highest quotient
of its share and the odd number after twice its blocks so far. The same rule hands each source's
blocks to the shards of the corpus. Within a shard, a source's documents stand in a seeded order
and the quota takes its blocks from the front, going round again for sources that repeat.

Only word counts by source and shard meet in one task. Documents are ordered per source and
shard, so a source that holds a third of the corpus is spread over all shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.llm.store import Workspace
from postsieve.llm.words import WORD_PATTERN
from postsieve.session import ship_package

BLOCK_WORDS = 16
SHARDS = 1024
REPEATS = 3


def shares(sizes: np.ndarray, weights: np.ndarray, repeats: int = REPEATS) -> np.ndarray:
    """Split the sum of ``sizes`` by weight, where none gets more than ``repeats`` times its size."""
    limits = repeats * sizes.astype(float)
    order = np.argsort(limits / weights, kind="stable")
    left, weight = float(sizes.sum()), float(weights.sum())
    result = np.zeros(len(sizes))
    for i in order:  # the first that would overflow come first
        result[i] = min(limits[i], left * weights[i] / weight)
        left -= result[i]
        weight -= weights[i]
    return result


def highest_quotients(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: each seat goes to the highest ``votes / (2 * seats so far + 1)``; ties to the first.

    Rounding ``votes`` at the average price of a seat is such an apportionment already, of
    nearly as many seats. Only the difference is dealt out one by one.
    """
    if not votes.sum():
        return np.zeros(len(votes), np.int64)
    won = np.floor(votes * (seats / votes.sum()) + 0.5).astype(np.int64)
    missing = seats - int(won.sum())
    if missing > 0:
        queue = [(-v / (2 * w + 1), i) for i, (v, w) in enumerate(zip(votes, won))]
        heapq.heapify(queue)
        for _ in range(missing):
            i = queue[0][1]
            won[i] += 1
            heapq.heapreplace(queue, (-votes[i] / (2 * won[i] + 1), i))
    elif missing < 0:
        queue = [(votes[i] / (2 * won[i] - 1), -i) for i in np.flatnonzero(won)]
        heapq.heapify(queue)
        for _ in range(-missing):
            i = -queue[0][1]
            won[i] -= 1
            heapq.heapreplace(queue, (votes[i] / (2 * won[i] - 1) if won[i] else np.inf, -i))
    return won


def _quotas(cells: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add each source's size, target, the words to take from each shard and what these leave missing."""
    ship_package(cells.sparkSession)

    def by_source(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("_source", na_position="last", key=lambda s: s.map(lambda x: None if x is None else x.encode()))
        weight = np.resize(np.array(weights, float), len(frame))
        sizes = frame["_source_size"].to_numpy()
        frame["_target"] = shares(sizes, weight)
        frame["_blocks"] = highest_quotients(frame["_target"].to_numpy(), -(-int(sizes.sum()) // BLOCK_WORDS))
        return frame

    def by_shard(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("_shard")
        frame["_quota"] = BLOCK_WORDS * highest_quotients(frame["_words"].to_numpy(), int(frame["_blocks"].iloc[0]))
        frame["_quota"] = np.minimum(frame["_quota"], REPEATS * frame["_words"])
        frame["_missing"] = frame["_target"] - frame["_quota"].sum()
        return frame

    sources = cells.groupBy("_source").agg(F.sum("_words").alias("_source_size"))
    sources = sources.groupBy().applyInPandas(
        by_source, "_source string, _source_size long, _target double, _blocks long"
    )
    joined = cells.join(sources, cells["_source"].eqNullSafe(sources["_source"])).drop(sources["_source"])
    schema = "_source string, _shard int, _words long, _source_size long, _target double, _blocks long, _quota long"
    schema += ", _missing double"
    return joined.groupBy("_source").applyInPandas(by_shard, schema)


def _sized(docs: DataFrame, seed: int, *kept: Column) -> DataFrame:
    """``doc_id, _order, _size, _source, _shard`` of ``docs``, and the columns ``kept``."""
    order = F.xxhash64(F.lit(seed), "doc_id")
    return docs.select(
        *kept,
        "doc_id",
        order.alias("_order"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("_size"),
        F.col("source").cast("string").alias("_source"),
        F.pmod(order, F.lit(SHARDS)).cast("int").alias("_shard"),
    )


def _quotas_of(sized: DataFrame, weights: Sequence[float]) -> DataFrame:
    cells = sized.groupBy("_source", "_shard").agg(F.sum("_size").alias("_words"))
    return _quotas(cells, weights).withColumnsRenamed({"_source": "_s", "_shard": "_h"})


def _taken(sized: DataFrame, quotas: DataFrame) -> DataFrame:
    """``sized`` with the columns of ``quotas`` and ``_taken``."""
    found = sized.join(quotas, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_h")))
    queue = Window.partitionBy("_source", "_shard").orderBy("_order", "doc_id", "_size")
    before = F.sum("_size").over(queue.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    quota = F.col("_quota")
    rounds = F.floor(quota / F.greatest("_words", F.lit(1)))
    rest = F.greatest(F.lit(0), F.least("_size", quota - rounds * F.col("_words") - before))
    return found.withColumn("_taken", (rounds * F.col("_size") + rest).cast("long"))


def mixing_plan(docs: DataFrame, weights: Sequence[float], seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Sources in code point order, null last, take
    ``weights`` in turn. Returns ``doc_id, size, source_size, target, taken`` for every row; a null
    text has no words, and documents without words take none.
    """
    columns = {"_size": "size", "_source_size": "source_size", "_target": "target", "_taken": "taken"}
    sized = _sized(docs, seed)
    return _taken(sized, _quotas_of(sized, weights)).select(
        "doc_id", *(F.col(old).alias(new) for old, new in columns.items())
    )


def _completed(taken: DataFrame, seed: int) -> DataFrame:
    """``(_s, _h, _whole)``: the sources and shards whose partly taken document is taken whole.

    A quota ends within at most one document of each source and shard. A source's partly taken
    documents are gone through from the longest to the shortest. Each is completed or left out by
    a seeded draw, with the odds that settle the words owed so far. What whole blocks left missing
    from the source's target is owed from the start.
    """
    part = F.col("_taken") % F.col("_size")
    draw = F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    cut = taken.filter(F.col("_size") > 0).filter(part > 0)
    cut = cut.select("_source", "_shard", "_size", "_missing", part.alias("_part"), draw.alias("_draw"))

    def by_source(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["_size", "_shard"], ascending=[False, True])
        owed, whole = frame["_missing"].iloc[0], []
        for size, words, chance in zip(frame["_size"], frame["_part"], frame["_draw"]):
            owed += words
            whole.append(owed > chance * size)
            owed -= size * whole[-1]
        return frame[["_source", "_shard"]].assign(_whole=whole).set_axis(["_s", "_h", "_whole"], axis=1)

    return cut.groupBy("_source").applyInPandas(by_source, "_s string, _h int, _whole boolean")


def mixed_documents(docs: DataFrame, weights: Sequence[float], seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the plan takes it, in whole documents.

    What rounding adds to or takes from a source in one shard is made up for in the others.
    Documents without words cost nothing and stay once.
    """
    work = Workspace(docs.sparkSession, "mixing")
    narrow = _sized(docs, seed)
    quotas = work.keep(_quotas_of(narrow, weights))
    whole = work.keep(_completed(_taken(narrow, quotas), seed)).withColumnsRenamed({"_s": "_s2", "_h": "_h2"})
    same = F.col("_s").eqNullSafe(F.col("_s2")) & (F.col("_h") == F.col("_h2"))
    # The rows travel as one column, so that none of theirs clashes with those above.
    rows = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    drawn = _taken(_sized(docs, seed, rows), quotas.join(whole, same, "left"))
    part = (F.col("_whole") & (F.col("_taken") % F.col("_size") > 0)).cast("int")
    copies = F.floor(F.col("_taken") / F.col("_size")) + F.coalesce(part, F.lit(0))
    copies = F.when(F.col("_size") == 0, 1).otherwise(copies.cast("int"))
    return drawn.select(F.explode(F.array_repeat("_row", copies)).alias("_row")).select("_row.*")
