"""Grade documents by ordinal regression on hashed text.

A grade is one of ordered levels. The model has one score for a text, the sum of hashed-feature
weights, and ordered thresholds between the levels: P(grade > k) = sigmoid(score - threshold k).
All levels share the weights, so scarce grades learn from the others.

Features are the distinct words of a text, and the shares of its words by kinds of characters,
length and whether they repeat the word before. The model is fitted on the driver to a bounded
sample of graded texts; grading then runs over whole texts in batches on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve.llm.words import hashed_words, lists, map_slices, mixed, text_bytes

BUCKETS = 2**20
SAMPLE = 12_000
GRADES = 3
SHAPE_WEIGHT = 8.0
LEAST_TEXTS = 12  # features of fewer sampled texts would only be learnt by heart

# For the words as such, ASCII symbols separate like spaces: "word," is "word".
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 0x20

# Kinds of characters as bits: lower case, upper case, digits, other letters; each ASCII
# symbol sets one of the remaining four.
_KIND = np.full(256, 8, np.uint8)
_KIND[:128] = [1 << 4 + c % 4 for c in range(128)]
_KIND[ord("a") : ord("z") + 1], _KIND[ord("A") : ord("Z") + 1], _KIND[ord("0") : ord("9") + 1] = 1, 2, 4


def _distinct_words(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Row and bucket, as one number, of each distinct word of each text."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64).tobytes()), pa.py_buffer(_PLAIN[data].tobytes())]
    words = hashed_words(pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers), lower=True)
    return np.unique(words.owners() * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of every feature, by row."""
    words = hashed_words(texts, lower=True)
    owner = words.owners()
    if not len(owner):
        return owner, np.zeros(0, np.int64), np.zeros(0, np.float32)
    data, bounds = text_bytes(texts)
    kinds = np.bitwise_or.reduceat(_KIND[data], words.starts).astype(np.uint64)
    length = np.minimum(np.log2(words.ends - words.starts + 1), 7).astype(np.uint64)
    repeats = np.zeros(len(owner), np.uint64)
    repeats[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    present = _distinct_words(data, bounds)
    keys, values = [present], [np.ones(len(present), np.float32)]
    for family, shape in enumerate((kinds, length, repeats)):
        bucket = (mixed(shape + np.uint64(1000 * (family + 1))) % np.uint64(BUCKETS)).astype(np.int64)
        key, count = np.unique(owner * BUCKETS + bucket, return_counts=True)
        keys.append(key)
        values.append((SHAPE_WEIGHT * count / words.counts[key // BUCKETS]).astype(np.float32))
    key, value = np.concatenate(keys), np.concatenate(values)
    order = np.argsort(key, kind="stable")
    return key[order] // BUCKETS, key[order] % BUCKETS, value[order]


def _tails(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade > k) for every row and threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -40, 40)))


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        row, bucket, value = features(texts)
        return _tails(np.bincount(row, self.weights[bucket] * value, len(texts)), self.thresholds)


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]],
    grades: np.ndarray,
    levels: int = GRADES - 1,
    epochs: int = 25,
    rate: float = 0.1,
    decay: float = 3e-3,
) -> GradeModel:
    """Fit by adaptive gradient steps over small batches in a fixed order.

    ``rows`` has the buckets and values of each text, ``grades`` its grade from 0 to ``levels``, whether
    or not every grade occurs. Thresholds are kept in order by learning the gaps between them.
    """
    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-6)
    thresholds, moved = np.linspace(-1, 1, levels), np.full(levels, 1e-6)
    rng, step = np.random.default_rng(7), 64
    texts = np.bincount(np.concatenate([b for b, _ in rows]), minlength=BUCKETS) if rows else seen
    least = min(LEAST_TEXTS, 1 + len(rows) // 200)  # small samples have few texts of anything
    rows = [(b[texts[b] >= least], v[texts[b] >= least]) for b, v in rows]
    for _ in range(epochs if len(rows) else 0):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), step):
            chosen = order[at : at + step]
            bucket = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen])
            row = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            tails = _tails(np.bincount(row, weights[bucket] * value, len(chosen)), thresholds)
            above = np.hstack([np.ones((len(chosen), 1)), tails, np.zeros((len(chosen), 1))])
            y = grades[chosen]
            pick = np.arange(len(chosen))
            high, low = above[pick, y], above[pick, y + 1]
            # d log(high - low) / d score, as both are sigmoids of the score.
            slope = 1 - high - low
            touched, place = np.unique(bucket, return_inverse=True)
            gradient = np.bincount(place, slope[row] * value) / len(chosen) - decay * weights[touched]
            seen[touched] += gradient**2
            weights[touched] += rate * gradient / np.sqrt(seen[touched])
            density, mass = above * (1 - above), np.maximum(high - low, 1e-9)
            push = np.zeros(levels + 2)
            np.add.at(push, y, -density[pick, y] / mass)
            np.add.at(push, y + 1, density[pick, y + 1] / mass)
            gradient = push[1:-1] / len(chosen)
            moved += gradient**2
            thresholds = np.maximum.accumulate(thresholds + rate * gradient / np.sqrt(moved))
            thresholds += 1e-3 * np.arange(levels)
    return GradeModel(weights.astype(np.float32), thresholds)


def train(graded: DataFrame) -> GradeModel:
    """Fit to all rows of ``graded``, a bounded table with ``text`` and an integer ``grade`` from 0."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, bucket, value = features(batch.column("text"))
        counts = np.bincount(row, minlength=batch.num_rows)
        return pa.record_batch(
            {
                "grade": batch.column("grade"),
                "buckets": lists(bucket, counts, pa.int32()),
                "values": lists(value, counts, pa.float32()),
            }
        )

    rows = graded.select("text", F.col("grade").cast("int").alias("grade"))
    table = map_slices(rows, step, "grade int, buckets array<int>, values array<float>").toArrow()
    parts = [(b.column("buckets"), b.column("values")) for b in table.to_batches()]
    found = [(b.values.to_numpy(), v.values.to_numpy()) for buckets, values in parts for b, v in zip(buckets, values)]
    return fit(found, table.column("grade").to_numpy().astype(np.int64))


def labelled(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``(text, grade)`` of at most ``sample`` labelled documents, chosen by a hash of their ids.

    Grades: 0 toxic, 1 poor, 2 good. Labels that miss a value, or contradict another row of the
    same document, are left out.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    rated = labels.dropna(subset=["doc_id", "quality", "toxic"]).select("doc_id", grade.alias("grade"))
    agreed = rated.groupBy("doc_id").agg(F.min("grade").alias("grade"), F.max("grade").alias("most"))
    chosen = agreed.filter("grade = most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # The sample is bounded by its parameter, so no text is shuffled to find it.
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "grade")), "doc_id").select("text", "grade")


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_probability``, that of the highest grade.

    A null text is empty. A text without words has no features, so it gets the grade that the
    thresholds alone give. Columns of ``docs`` with the names of the two new ones are replaced.
    """
    docs = docs.drop("expected_grade", "top_probability")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        tails = shared.value.tails(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])],
            names=[*names, "expected_grade", "top_probability"],
        )

    schema = StructType([*docs.schema.fields]).add("expected_grade", "double").add("top_probability", "double")
    return map_slices(docs, step, schema)
