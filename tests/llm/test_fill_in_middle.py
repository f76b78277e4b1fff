"""Fill-in-middle texts against a plain regular expression, and back again."""

import hashlib
import re

import numpy as np
from helpers_llm import documents
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsieve.llm.fill_in_middle import RankIndex, Rule, fill_in_middle, restored

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\t ", "word", " lead", "trail ", "é ßa b 🙂🙂 c\r\n", "has <S> inside", "x" * 40_000 + " y", "a b c d e f g " * 500]


def expected(doc_id, text, rule):
    text = text or ""
    ends = [0] + [m.end() for m in TOKEN.finditer(text)]
    digest = hashlib.sha256(f"{rule.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(ends[x % len(ends)] for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rule.percent:
        return len(ends) - 1, "plain", None, None, text
    if h[3] % 100 < rule.suffix_first:
        return len(ends) - 1, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(ends) - 1, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_cuts_stand_at_token_boundaries_and_texts_come_back(spark):
    docs = documents(spark, ODD * 12).union(documents(spark, ODD[4:8]))
    docs = docs.union(docs.limit(5).withColumn("doc_id", F.lit(None).cast("long"))).withColumn("output", F.lit(1))
    for rule in (Rule(), Rule(percent=100, suffix_first=40, seed=1)):
        rows = docs.select("doc_id", "text").collect()
        got = fill_in_middle(docs, rule).collect()
        assert sorted(map(str, (tuple(r) for r in got))) == sorted(
            str((r.doc_id, *expected(r.doc_id, r.text, rule))) for r in rows
        )
        back = fill_in_middle(docs, rule).select(restored(F.col("output"), F.col("form")).alias("text")).collect()
        assert sorted(r.text for r in back) == sorted(r.text or "" for r in rows)


def test_empty_table(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3000), min_size=1, max_size=300), st.integers(1, 60))
def test_learned_index_returns_every_offset(gaps, repeats):
    offsets = np.cumsum(np.array(gaps * repeats, np.int64))
    index = RankIndex.fit(offsets)
    assert (index.offsets(np.arange(len(offsets))) == offsets).all()


def test_even_offsets_need_few_lines():
    assert len(RankIndex.fit(np.arange(0, 60_000, 6)).firsts) == 3
