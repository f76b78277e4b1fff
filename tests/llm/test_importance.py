"""Importance resampling against a plain recomputation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from helpers_llm import documents, fold, prose
from pyspark.sql import functions as F

from postsieve.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", "...", "One, two-three FOUR", "É é 🙂", "z" * 3000 + " a", "the same " * 20, "the same " * 20]


def buckets(text):
    return [zlib.crc32(w.encode()) % importance.BUCKETS for w in WORD.findall(fold(text))]


def expected(rows, target, rule):
    corpus = Counter(b for _, text in rows for b in buckets(text))
    wanted = Counter(b for text in target for b in buckets(text))
    s, t, n = corpus.total(), wanted.total(), importance.BUCKETS
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + n) / ((corpus[b] + 1) * (t + n)))) for b in range(n)]
    result = []
    for doc_id, text in rows:
        found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        digest = hashlib.sha256(f"{rule.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        draw = (int(digest[:8], 16) + 0.5) / 2**32
        result.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), None])
    part = [r for r in result if r[1] >= rule.least_words]
    part.sort(key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for place, row in enumerate(part[: math.floor(rule.share * len(part))]):
        row[4] = place + 1
    return Counter(map(tuple, result))


@pytest.mark.parametrize("rule", [importance.Rule(), importance.Rule(Fraction(2, 3), 2, 5)])
def test_weights_scores_and_ranks(spark, rule):
    rng = random.Random(3)
    target = ["w1 w2 w3 " * 9, None, "", prose(rng, 200)]
    docs = documents(spark, ODD + [prose(rng, rng.randrange(60)) for _ in range(300)])
    docs = docs.union(docs.limit(40)).union(docs.limit(9).withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.withColumn("rank", F.lit("x")).withColumn("low", F.lit(0))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = importance.resample(docs, documents(spark, target), rule)
    assert Counter(map(tuple, got.collect())) == expected(rows, target, rule)


def test_tables_without_rows(spark):
    none, some = documents(spark, []), documents(spark, ["a b " * 30])
    assert importance.resample(none, some).collect() == []
    assert [r["rank"] for r in importance.resample(some, none).collect()] == [None]


def test_quickselect_finds_every_place(spark):
    rng = random.Random(1)
    keys = [(rng.randrange(6), rng.randrange(40)) for _ in range(150)] + [(3, 7)] * 100
    table = spark.createDataFrame(keys, "low long, id long").cache()
    for k in (1, 2, 60, 125, 200, 249, 250):
        assert importance.kth_key(table, len(keys), k, pivots=4) == sorted(keys)[k - 1]


def test_checksums_side_by_side():
    words = [b"", b"a", b"token", bytes(range(256)), b"z" * 64, b"q" * 65]
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    assert importance.crc32(data, starts, ends).tolist() == [zlib.crc32(w) for w in words]
