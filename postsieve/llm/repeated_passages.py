"""Remove passages that an earlier document already has, by factoring texts against an index.

As in relative Lempel-Ziv parsing, a text is cut greedily into factors that occur in reference
texts, here all documents with a smaller doc_id, and the words between them. Only factors of at
least ``window`` words count. Such a factor is a run of windows each of which starts in some earlier
document, so its ends are found by looking up the windows around them.

1. **Anchors.** The anchor of a window is the smallest hash of its short word sequences. Equal
   windows have equal anchors and neighbouring windows mostly share theirs, so a text has few.
   Anchors that only one document has rule out all of their windows.
2. **Index.** The windows that are left are indexed by hash, spread over blocks that each keep the
   smallest doc_id of every window. A passage that a third of all documents share is one row per
   task and window.
3. **Factors.** Runs of windows found in an earlier document are joined and cut out.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.store import Workspace
from postsieve.llm.words import WORD_PATTERN, Words, hashed_words, lists, map_slices, mixed, powers

WINDOW = 50
ANCHOR_WORDS = 8
_BASE = 0xD1342543DE82EF95
_WORD = re.compile(WORD_PATTERN.encode())
_LAST = np.uint64(2**64 - 1)


def _runs(words: Words, length: int) -> np.ndarray:
    """The hash of ``length`` words from every position; positions too near the end are zero."""
    n = len(words.hashes)
    result = np.zeros(n, np.uint64)
    if n >= length:
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(words.hashes * powers(_BASE, n), out=sums[1:])
        back = powers(pow(_BASE, -1, 2**64), n)[: n - length + 1]
        result[: n - length + 1] = mixed((sums[length:] - sums[:-length]) * back)
    return result


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from every position, in a constant number of passes."""
    n = len(values)
    blocks = -(-(n + width) // width)
    padded = np.full(blocks * width, _LAST)
    padded[:n] = values
    table = padded.reshape(blocks, width)
    from_left = np.minimum.accumulate(table, axis=1).ravel()
    to_right = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[:n], from_left[width - 1 : width - 1 + n])


def _windows(texts: pa.Array, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """All words, and of every whole window the text it is in, its first word and its anchor."""
    words = hashed_words(texts, lower=False)
    gram = min(ANCHOR_WORDS, window)
    counts = np.maximum(words.counts - window + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + words.bounds[:-1][owner]
    anchors = _smallest(_runs(words, gram), window - gram + 1)[start] if len(start) else np.zeros(0, np.uint64)
    return words, owner, start, anchors


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _anchors(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    _, owner, _, anchors = _windows(batch.column("text"), window)
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    counts = np.bincount(owner[new], minlength=batch.num_rows)
    whole = [_WORD.findall((text or "").encode()) for text in batch.column("text").to_pylist()]
    return pa.record_batch(
        {
            "doc_id": batch.column("doc_id"),
            "n_words": pa.array([len(words) for words in whole], pa.int64()),
            "kept_sha256": pa.array([_digest(words) for words in whole]),
            "anchors": lists(anchors[new].view(np.int64), counts, pa.int64()),
        }
    )


def _candidates(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Hash the windows whose anchors other documents have too."""
    words, owner, start, anchors = _windows(batch.column("text"), window)
    shared = batch.column("shared").flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    likely = np.isin(anchors, shared)
    hashes = _runs(words, window)[start[likely]]
    counts = np.bincount(owner[likely], minlength=batch.num_rows)
    return pa.record_batch(
        {
            "doc_id": batch.column("doc_id"),
            "text": batch.column("text"),
            "windows": lists(hashes.view(np.int64), counts, pa.int64()),
            "starts": lists(start[likely] - words.bounds[owner[likely]], counts, pa.int32()),
        }
    )


def _cut(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Join found windows to factors and take them out of the text."""
    result: dict[str, list] = {"n_words": [], "n_removed": [], "kept_sha256": [], "factors": []}
    for text, found in zip(batch.column("text").to_pylist(), batch.column("found")):
        words = _WORD.findall((text or "").encode())
        factors, kept = [], words
        if found.is_valid and len(found.values):
            starts = np.unique(found.values.to_numpy())
            gaps = np.flatnonzero(np.diff(starts) > window)
            firsts, lasts = starts[np.concatenate([[0], gaps + 1])], starts[np.concatenate([gaps, [-1]])] + window
            factors = [{"start": int(a), "end": int(b)} for a, b in zip(firsts, lasts)]
            kept, at = [], 0
            for factor in factors:
                kept += words[at : factor["start"]]
                at = factor["end"]
            kept += words[at:]
        result["n_words"].append(len(words))
        result["n_removed"].append(len(words) - len(kept))
        result["kept_sha256"].append(_digest(kept))
        result["factors"].append(factors)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    kinds = (pa.int64(), pa.int64(), pa.string(), span)
    columns = {name: pa.array(values, kind) for (name, values), kind in zip(result.items(), kinds)}
    return pa.record_batch({"doc_id": batch.column("doc_id")} | columns)


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document belong to passages of ``window`` words that an earlier one has.

    A word goes when some window that covers it also starts in a document with a smaller doc_id.
    Returns for every row ``doc_id, n_words, n_removed, kept_sha256, factors``: the digest is that of
    the kept words joined by single spaces, ``factors`` are the removed spans in words. A null text
    has no words. Rows with a null doc_id have no place in the order: they lose nothing and
    nothing is lost to them. Rows that repeat a doc_id aren't earlier than each other.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_words long, kept_sha256 string, anchors array<long>"
    whole = work.keep(map_slices(docs, lambda b: _anchors(b, window), schema))
    anchors = whole.filter("doc_id IS NOT NULL").select("doc_id", F.explode("anchors").alias("anchor"))
    span = anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = anchors.join(span.filter("first < last").select("anchor"), "anchor")
    shared = shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))

    schema = "doc_id long, text string, windows array<long>, starts array<int>"
    parsed = map_slices(docs.join(shared, "doc_id"), lambda b: _candidates(b, window), schema)
    parsed = work.keep(parsed.withColumn("row", F.monotonically_increasing_id()))
    entries = parsed.select("row", "doc_id", F.explode(F.arrays_zip("windows", "starts")).alias("at"))
    entries = entries.select("row", "doc_id", "at.windows", "at.starts")
    index = entries.groupBy("windows").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = entries.join(index.filter("first < last").select("windows", "first"), "windows").filter("first < doc_id")
    found = repeated.groupBy("row").agg(F.collect_list("starts").alias("found"))

    result = "doc_id long, n_words long, n_removed long, kept_sha256 string, factors array<struct<start: int, end: int>>"
    cut = map_slices(parsed.select("row", "doc_id", "text").join(found, "row", "left"), lambda b: _cut(b, window), result)
    others = whole.join(shared.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id",
        "n_words",
        F.lit(0).cast("long").alias("n_removed"),
        "kept_sha256",
        F.array().cast("array<struct<start: int, end: int>>").alias("factors"),
    )
    return cut.unionByName(others)
