"""Score texts with a hidden Markov language model trained on the corpus.

Latent states emit word classes: the most frequent words are a class each, and all others are
classed by their last letters. Within a class, words follow their counts in the training texts, and
unseen words share the mass of one more occurrence. So the probability of a text is

    P(text) = sum over state paths of P(path) P(classes | path)  *  product of P(word | class)

- **Counts** of every training word are exact. They are summed per batch, task and word.
- **Baum-Welch**: each task runs forward-backward over its texts, and the expected counts are
  summed by parameter. A first fit to a bounded sample sets the starting point of the passes
  over all training texts.
- **Scoring**: the forward recursion, rescaled at each word, gives the exact likelihood over whole
  texts. It runs for all texts of a batch side by side. Counts of frequent words travel with the
  model; those of other words are joined to the texts that have them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.store import Workspace
from postsieve.llm.words import hashed_words, lists, map_slices, mixed, text_bytes
from postsieve.session import ship_package

TOP_CLASSES = 3072
ENDING_CLASSES = 1024
CLASSES = TOP_CLASSES + ENDING_CLASSES
STATES = 6
FREQUENT = 65_536
PASSES = 3
SAMPLE_TEXTS, SAMPLE_PASSES = 600, 15
CHUNK = 256
SIDE_BY_SIDE = 4096
END = np.uint64(1)  # the token after the last word; no word has this hash but by chance


@dataclass(frozen=True)
class Tokens:
    """Hashes and endings of all tokens of some texts, each text closed by ``END``."""

    hashes: np.ndarray
    endings: np.ndarray
    counts: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    words = hashed_words(texts, lower=True)
    data, _ = text_bytes(texts)
    ending = np.zeros(len(words.hashes), np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        byte = np.where(at >= words.starts, data[np.maximum(at, 0)] if len(data) else 0, 0)
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        ending = ending * np.uint64(256) + byte.astype(np.uint64)
    ending = (TOP_CLASSES + mixed(ending) % np.uint64(ENDING_CLASSES)).astype(np.int32)
    return Tokens(
        np.insert(words.hashes, words.bounds[1:], END), np.insert(ending, words.bounds[1:], TOP_CLASSES), words.counts + 1
    )


@dataclass(frozen=True)
class Vocabulary:
    """Frequent tokens by hash, with their counts and classes, and the total count of each class."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_mass: np.ndarray


@dataclass(frozen=True)
class StateModel:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # class by state


def token_counts(texts: DataFrame) -> DataFrame:
    """``(token, class, n)``: how often each token occurs in ``texts``; class as by its ending."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = tokens(batch.column("text"))
        token, at, n = np.unique(found.hashes, return_index=True, return_counts=True)
        return pa.record_batch(
            {"token": pa.array(token.view(np.int64)), "class": pa.array(found.endings[at]), "n": pa.array(n)}
        )

    counted = map_slices(texts.select("text"), step, "token long, class int, n long")
    return counted.groupBy("token").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The ``FREQUENT`` most frequent tokens, a bounded list; the first of them get classes of their own."""
    top = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow()
    token, classes, n = (top.column(c).to_numpy() for c in ("token", "class", "n"))
    classes, own = classes.copy(), min(TOP_CLASSES, len(token))
    # Every class keeps room for one unseen word but those of a single known word.
    mass = np.ones(CLASSES)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        mass[row["class"]] += row["n"] + row["v"]
    np.subtract.at(mass, classes[:own], n[:own] + 1)
    classes[:own] = np.arange(own)
    mass[:own] = n[:own] + 1
    order = np.argsort(token.view(np.uint64))
    return Vocabulary(token.view(np.uint64)[order], n[order], classes[order].astype(np.int32), mass)


def _parsed(batch: pa.RecordBatch, words: Vocabulary) -> pa.RecordBatch:
    """Each text's classes, the log counts of its frequent tokens, and its other tokens."""
    found = tokens(batch.column("text"))
    distinct, inverse = np.unique(found.hashes, return_inverse=True)
    at = np.minimum(np.searchsorted(words.hashes, distinct), max(len(words.hashes) - 1, 0))
    known = words.hashes[at] == distinct if len(words.hashes) else np.zeros(len(distinct), bool)
    at, known = at[inverse], known[inverse]
    classes = np.where(known, words.classes[at], found.endings) if len(words.hashes) else found.endings
    owner = np.repeat(np.arange(batch.num_rows), found.counts)
    counted = np.log10(words.counts[at] + 1.0) * known if len(words.hashes) else np.zeros(len(owner))
    sums = [np.bincount(owner, w, batch.num_rows) for w in (counted, np.log10(words.class_mass)[classes], known)]
    classes = classes.astype(np.uint16)
    ends = np.cumsum(found.counts)
    rare = ~known
    return pa.record_batch(
        {
            "doc_id": batch.column("doc_id"),
            "held_out": batch.column("held_out"),
            "n_tokens": pa.array(found.counts, pa.int64()),
            "log_counts": pa.array(sums[0]),
            "log_mass": pa.array(sums[1]),
            "n_frequent": pa.array(sums[2].astype(np.int64)),
            "classes": pa.array([classes[e - n : e].tobytes() for e, n in zip(ends, found.counts)], pa.binary()),
            "rare": lists(found.hashes[rare].view(np.int64), np.bincount(owner[rare], minlength=batch.num_rows), pa.int64()),
        }
    )


def _steps(lengths: np.ndarray) -> list[int]:
    """How many sequences, the longest first, have a token at each step."""
    return [int(n) for n in np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")]


def _transfers(model: StateModel, chunks: list[np.ndarray]) -> np.ndarray:
    """For each chunk, how the state before its first token leads to each state at its last one."""
    k = len(model.start)
    order = np.argsort([-len(c) for c in chunks], kind="stable")
    lengths = np.array([len(chunks[i]) for i in order])
    flat, begin = np.concatenate([chunks[i] for i in order]), np.cumsum(lengths) - lengths
    state = np.broadcast_to(np.eye(k), (len(chunks), k, k)).copy()
    for t, n in enumerate(_steps(lengths)):
        ahead = state[:n] @ model.moves if t else state[:n]
        ahead = ahead * model.emits[flat[begin[:n] + t]][:, None, :]
        state[:n] = ahead / ahead.sum(axis=(1, 2), keepdims=True)
    result = np.empty_like(state)
    result[order] = state
    return result


def _borders(model: StateModel, texts: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Of each chunk: the states before it, given the text so far, and the weight of its last state for what follows.

    The states before a text's first chunk are zero.
    """
    k, count = len(model.start), sum(map(len, texts))
    before, after = np.zeros((count, k)), np.ones((count, k))
    long = [(i, text) for i, text in zip(np.cumsum([0, *map(len, texts)]), texts) if len(text) > 1]
    if long:
        transfers = iter(_transfers(model, [chunk for _, text in long for chunk in text]))
        for first, text in long:
            own = [next(transfers) for _ in text]
            ahead = model.start
            for i, transfer in enumerate(own[:-1], first + 1):
                state = ahead @ transfer
                before[i] = state / state.sum()
                ahead = before[i] @ model.moves
            for i in range(first + len(own) - 2, first - 1, -1):
                weight = model.moves @ (own[i - first + 1] @ after[i + 1])
                after[i] = weight / weight.sum()
    return before, after


def expected_counts(model: StateModel, texts: list[np.ndarray]) -> np.ndarray:
    """Forward-backward over whole texts given as class sequences: expected starts, moves and emissions.

    Texts are cut into chunks that run side by side. What the rest of a text says about the states at a
    chunk's borders is worked out first, so the counts are those of the uncut text.
    """
    k = len(model.start)
    starts, moves, emits = np.zeros(k), np.zeros((k, k)), np.zeros((CLASSES, k))
    cut = [[t[i : i + CHUNK] for i in range(0, len(t), CHUNK)] for t in texts]
    chunks = [chunk for text in cut for chunk in text]
    if not chunks:
        return np.concatenate([starts, moves.ravel(), emits.ravel()])
    before, after = _borders(model, cut)
    order = np.argsort([-len(c) for c in chunks], kind="stable")
    for first in range(0, len(order), SIDE_BY_SIDE):
        group = order[first : first + SIDE_BY_SIDE]
        lengths = np.array([len(chunks[i]) for i in group])
        flat, begin = np.concatenate([chunks[i] for i in group]), np.cumsum(lengths) - lengths
        inside = before[group].any(axis=1)  # the text goes on from the chunk before
        active, alphas, scales = _steps(lengths), [], []
        for t, n in enumerate(active):
            ahead = alphas[-1][:n] @ model.moves if t else np.where(inside[:, None], before[group] @ model.moves, model.start)
            alpha = ahead * model.emits[flat[begin[:n] + t]]
            scales.append(alpha.sum(axis=1, keepdims=True))
            alphas.append(alpha / scales[-1])
        beta = np.ones((0, k))
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            last = slice(len(beta), n)  # chunks that end here
            weight = after[group[last]]
            beta = np.vstack([beta, weight / (alphas[t][last] * weight).sum(axis=1, keepdims=True)])
            gamma = alphas[t] * beta
            classes = flat[begin[:n] + t]
            for s in range(k):
                emits[:, s] += np.bincount(classes, gamma[:, s], CLASSES)
            ahead = model.emits[classes] * beta / scales[t]
            if t:
                moves += model.moves * (alphas[t - 1][:n].T @ ahead)
                beta = ahead @ model.moves.T
            else:
                moves += model.moves * (before[group].T @ ahead)
                starts += gamma[~inside].sum(axis=0)
    return np.concatenate([starts, moves.ravel(), emits.ravel()])


def reestimated(counts: np.ndarray, k: int = STATES) -> StateModel:
    """Parameters from expected counts, with a small prior so that nothing is impossible."""
    start, moves, emits = counts[:k] + 1, counts[k : k + k * k].reshape(k, k) + 1, counts[k + k * k :].reshape(-1, k)
    overall = emits.sum(axis=1, keepdims=True) + 0.1
    emits = emits + 50 * overall / overall.sum()
    return StateModel(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _class_lists(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(b, np.uint16).astype(np.int64) for b in column.to_pylist()]


def train(parsed: DataFrame) -> StateModel:
    """Baum-Welch over all rows of ``parsed`` that aren't held out."""
    training = parsed.filter("NOT held_out").select("doc_id", "classes")
    # Twice the share that is wanted passes the filter, so tasks have few texts to sort.
    lot, share = F.xxhash64("doc_id"), min(1.0, 2 * SAMPLE_TEXTS / max(training.count(), 1))
    likely = training.filter(lot <= (2 * share - 1) * 2.0**63)
    texts = _class_lists(likely.orderBy(lot, "doc_id").limit(SAMPLE_TEXTS).select("classes").toArrow().column("classes"))
    rng = np.random.default_rng(11)
    # Texts start out as mostly one state each, which lets states settle on kinds of text.
    owner = rng.integers(STATES, size=len(texts))
    emits = np.zeros((CLASSES, STATES))
    for text, state in zip(texts, owner):
        np.add.at(emits[:, state], text, 1)
    model = reestimated(np.concatenate([np.ones(STATES), (np.eye(STATES) * 1e4 + 50).ravel(), emits.ravel()]))
    for _ in range(SAMPLE_PASSES if texts else 0):
        model = reestimated(expected_counts(model, texts))
    spark = parsed.sparkSession
    ship_package(spark)
    for _ in range(PASSES):
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                if batch.num_rows:
                    total = total + expected_counts(shared.value, _class_lists(batch.column("classes")))
            if not isinstance(total, int):
                yield pa.record_batch({"parameter": pa.array(np.arange(len(total), dtype=np.int32)), "n": pa.array(total)})

        summed = training.select("classes").mapInArrow(run, "parameter int, n double").groupBy("parameter").agg(F.sum("n").alias("n"))
        found = summed.toArrow()
        counts = np.zeros(STATES + STATES**2 + CLASSES * STATES)
        counts[found.column("parameter").to_numpy()] = found.column("n").to_numpy()
        model = reestimated(counts)
    return model


def log_likelihoods(model: StateModel, texts: list[np.ndarray]) -> np.ndarray:
    """log10 P(classes) of whole texts by the scaled forward recursion."""
    result = np.zeros(len(texts))
    order = np.argsort([-len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order])
    flat, begin = np.concatenate([texts[i] for i in order]), np.cumsum(lengths) - lengths
    ends = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    alpha, total = np.broadcast_to(model.start, (len(texts), len(model.start))), np.zeros(len(texts))
    for t, n in enumerate(ends):
        alpha = (alpha[:n] @ model.moves if t else alpha[:n]) * model.emits[flat[begin[:n] + t]]
        scale = alpha.sum(axis=1)
        alpha = alpha / scale[:, None]
        total[:n] += np.log10(scale)
    result[order] = total
    return result


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs``, which has ``doc_id``, ``text`` and ``held_out``, after training on the rest.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. ``base_score`` is the
    add-one unigram log10 probability of the text and ``score`` that of the hidden Markov model. Tokens
    are lower-cased (A-Z) words and the end of the text. A null text is empty and has only its end.
    """
    work = Workspace(docs.sparkSession, "language-model")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out")
    counts = work.keep(token_counts(docs.filter("NOT held_out")))
    size = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    total, distinct = size["n"] or 0, size["v"]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary(counts))
    schema = (
        "doc_id long, held_out boolean, n_tokens long, log_counts double, log_mass double, n_frequent long, "
        "classes binary, rare array<long>"
    )
    parsed = map_slices(docs, lambda batch: _parsed(batch, shared.value), schema)
    parsed = work.keep(parsed.withColumn("row", F.monotonically_increasing_id()))
    model = docs.sparkSession.sparkContext.broadcast(train(parsed))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                likelihood = log_likelihoods(model.value, _class_lists(batch.column("classes")))
                yield batch.drop_columns(["classes"]).append_column("likelihood", pa.array(likelihood))

    rare = parsed.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count(F.lit(1)).alias("times"))
    rare = rare.join(counts.select("token", "n"), "token").groupBy("row")
    rare = rare.agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log_rare"))
    columns = ["row", "doc_id", "held_out", "n_tokens", "log_counts", "log_mass", "n_frequent"]
    kinds = ["long", "long", "boolean", "long", "double", "double", "long", "double"]
    fields = ", ".join(f"{c} {k}" for c, k in zip([*columns, "likelihood"], kinds))
    scored = parsed.select(*columns, "classes").mapInArrow(forward, fields).join(rare, "row", "left")
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("likelihood") + log_counts - F.col("log_mass")).alias("score"),
    )
