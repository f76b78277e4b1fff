"""Draw documents so that the sample looks like a target collection.

1. **Weights.** Words fall into hashed buckets. A bucket's gain is the log ratio of its share in the
   target to its share in the corpus, and a document's weight is the mean gain of its words. The gains
   are one array of fixed length that every task looks words up in.
2. **Draw.** Seeded Gumbel noise on the weights turns the highest scores into a weighted sample without
   replacement. The score to reach is found by quickselect on the written scores: a round picks a few
   random keys as pivots, counts the keys below and at each of them, and goes on between the two pivots
   that hold the wanted place. Keys are a score and a doc_id, so ties have a place of their own.
3. **Ranks.** Only the drawn documents are sorted.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.store import Workspace
from postsieve.llm.words import hashed_words, map_slices, slices, text_bytes
from postsieve.operators.ranking import exact_share, positions
from postsieve.session import ship_package

BUCKETS = 10_000
PIVOTS = 32
LAST_ID = 2**63 - 1
LONG_WORD = 64

# Words consist of ASCII letters and digits and of all characters beyond ASCII.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 0x20
_PLAIN[ord("A") : ord("Z") + 1] += 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> np.uint32(1))
    return table


_CRC = _crc_table()


@dataclass(frozen=True)
class Rule:
    """The share of documents to draw, how many words they need, and the seed of the noise."""

    share: Fraction = Fraction(1, 10)
    least_words: int = 20
    seed: int = 2024


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each range of bytes. All ranges advance side by side, the longest of them alone."""
    order = np.argsort(starts - ends, kind="stable")
    lengths, at = (ends - starts)[order], starts[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for step in range(min(int(lengths.max(initial=0)), LONG_WORD)):
        n = int(np.searchsorted(-lengths, -step, side="left"))
        crc[:n] = _CRC[(crc[:n] ^ data[at[:n] + step]) & np.uint32(0xFF)] ^ (crc[:n] >> np.uint32(8))
    result = np.empty(len(order), np.uint32)
    result[order] = ~crc
    for i in order[: int(np.searchsorted(-lengths, -LONG_WORD, side="left"))]:
        result[i] = zlib.crc32(data[starts[i] : ends[i]])
    return result


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, one text after another, and how many words each text has."""
    data, bounds = text_bytes(texts)
    plain = _PLAIN[data]
    buffers = [None, pa.py_buffer(bounds.astype(np.int64).tobytes()), pa.py_buffer(plain.tobytes())]
    words = hashed_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers), lower=False)
    return (crc32(plain, words.starts, words.ends) % np.uint32(BUCKETS)).astype(np.int64), words.counts


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of column ``text`` fall into each bucket. Every task sends one row per bucket."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(word_buckets(part.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "n": pa.array(total[used])})

    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket int, n long")
    result = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        result[row["bucket"]] = row["n"]
    return result


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target to that in the corpus, rounded down.

    Every bucket counts one word more than it has, so that none is impossible.
    """
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weighted(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_features, weight)``: the mean gain of each document's words, rounded down."""
    shared = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs), bucket_counts(target)))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets, counts = word_buckets(batch.column("text"))
        sums = np.concatenate([[0], np.cumsum(shared.value[buckets])])
        ends = np.cumsum(counts)
        weight = (sums[ends] - sums[ends - counts]) // np.maximum(counts, 1)
        return pa.record_batch(
            {"doc_id": batch.column("doc_id"), "n_features": pa.array(counts, pa.int64()), "weight": pa.array(weight)}
        )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_slices(rows, step, "doc_id long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a draw from the Gumbel distribution, rounded down; it follows from seed and doc_id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))


def _before(key: tuple[int, int]) -> Column:
    return (F.col("low") < key[0]) | ((F.col("low") == key[0]) & (F.col("id") < key[1]))


def _through(key: tuple[int, int]) -> Column:
    return (F.col("low") < key[0]) | ((F.col("low") == key[0]) & (F.col("id") <= key[1]))


def kth_key(keys: DataFrame, size: int, k: int, pivots: int = PIVOTS) -> tuple[int, int]:
    """The key at place ``k``, from 1, of ``size`` keys ``(low, id)`` in ascending order; keys may repeat.

    A round leaves about a sixteenth of the keys, so the number of rounds grows with the logarithm
    of ``size``. Only pivots and their counts reach the driver.
    """
    for step in itertools.count():
        lot = F.shiftrightunsigned(F.xxhash64(F.lit(step), "low", "id"), 2)
        picked = keys.filter(lot <= min(1.0, pivots / size) * 2.0**62).select("low", "id").distinct()
        chosen = sorted((row["low"], row["id"]) for row in picked.collect())
        if not chosen:
            continue
        counts = keys.agg(*[F.count_if(test(p)) for test in (_before, _through) for p in chosen]).first()
        before, through = counts[: len(chosen)], counts[len(chosen) :]
        i = sum(n < k for n in through)  # the place is behind this many pivots
        if i < len(chosen):
            if k > before[i]:
                return chosen[i]
            keys, size = keys.filter(_before(chosen[i])), before[i]
        if i:
            keys, size, k = keys.filter(~_through(chosen[i - 1])), size - through[i - 1], k - through[i - 1]


def resample(docs: DataFrame, target: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Draw documents of ``docs`` that resemble ``target``; both have a column ``text``, ``docs`` a ``doc_id``.

    Returns for every row ``doc_id, n_features, weight, score, rank``: the number of words, their mean gain,
    the weight with noise, and the place among the drawn documents, null for all others. Ties in score
    go to the smaller doc_id; a null doc_id comes last. Only documents of at least ``least_words`` words
    take part. Rows that repeat a doc_id are documents of their own. A null text has no words.
    """
    work = Workspace(docs.sparkSession, "importance-resampling")
    scores = weighted(docs, target).withColumn("score", F.col("weight") + noise(F.col("doc_id"), rule.seed))
    scores = work.keep(scores)
    takes_part = F.col("n_features") >= rule.least_words
    keys = scores.filter(takes_part).select((-F.col("score")).alias("low"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"))
    size = keys.count()
    k = exact_share(size, rule.share)
    unranked = scores.withColumn("rank", F.lit(None).cast("long"))
    if not k:
        return unranked
    last = kth_key(keys, size, k)
    keyed = scores.select("*", (-F.col("score")).alias("low"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"))
    drawn = takes_part & _through(last)
    # Scores are whole numbers within a range that hardly grows with the corpus, so each is a bucket.
    ranked = positions(keyed.filter(drawn), ["id"], F.col("low"), "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return ranked.unionByName(keyed.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))).select(*unranked.columns)
