"""Classification trees and random forests over sparse term weights, grown from the non-zero cells alone.

All trees grow together, one level at a time. A pass over the training posts finds the node that each has reached in
every tree and counts, for every open node and every term that it may split on, the posts of each class by the
term's weight. Spark adds the counts up and picks the best split of each node. The driver holds the nodes, never the posts.

Weights are compared on a logarithmic scale of ``STEPS`` steps per doubling, on which 0 comes first. Counts up to 22
keep apart. Neither draws nor results depend on how the posts are spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsieve.session import join_path, ship_package

STEPS = 16
TOP_STEP = 511
BLOCK_POSTS = 256
# A task gets at most about this many training posts.
POSTS_PER_TASK = 8192
LEAST_GAIN = 1e-9
BLOCKS = "labels binary, lengths binary, terms binary, steps binary, draws binary"
COUNTS = "node int, term int, step int, n_0 long, n_1 long, all_0 long, all_1 long"
NODES = {"term": np.int32, "step": np.int16, "child": np.int32, "share": np.float64}


@dataclass(frozen=True)
class Growth:
    """How trees grow. A forest's trees draw posts with replacement and each node about the root of all terms."""

    n_trees: int = 1
    forest: bool = False
    entropy: bool = False
    min_rows: int = 1
    max_depth: int = 30
    relevant_weight: int = 1
    seed: int = 42

    def purity(self, n_0: Column, n_1: Column) -> Column:
        """Grows as the classes of a node part, by deviance or by the Gini index; summed over nodes."""
        sizes = [n_0.cast("double"), n_1 * float(self.relevant_weight)]
        n = sizes[0] + sizes[1]
        if self.entropy:
            return sum(F.when(s > 0, s * F.log(s / n)).otherwise(0.0) for s in sizes)
        return sum(s * s for s in sizes) / n


@dataclass(frozen=True)
class Level:
    """The trees so far and their lowest nodes, from id ``first`` on: which are open, and their posts by class."""

    trees: "TermTrees"
    first: int
    is_open: np.ndarray
    n_0: np.ndarray
    n_1: np.ndarray


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Evenly spread numbers from 0 to 1, the same for equal keys."""
    x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x >> np.uint64(11)) * 2.0**-53


def _scattered(keys: np.ndarray, seed: int) -> np.ndarray:
    return (_mixed(keys, seed) * 2.0**32).astype(np.uint32)


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + b.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)


def _draws(ids: np.ndarray, growth: Growth) -> np.ndarray:
    """How often each tree draws each post: once, or Poisson distributed for a forest."""
    if not growth.forest:
        return np.ones((len(ids), growth.n_trees), np.int8)
    odds = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    keys = _pairs(ids[:, None], np.arange(growth.n_trees)[None, :])
    return np.searchsorted(odds, _mixed(keys, growth.seed), side="right").astype(np.int8)


def _cells(features: pa.StructArray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of sparse vectors: which rows, the number of cells of each, and the cells' terms and steps."""
    lengths = pc.list_value_length(features.field("indices")).to_numpy(zero_copy_only=False).astype(np.int32)
    terms = features.field("indices").flatten().to_numpy()
    weights = features.field("values").flatten().to_numpy()
    steps = np.zeros(len(weights), np.int16)
    some = weights > 0
    steps[some] = np.clip(np.rint(STEPS * np.log2(weights[some])) + TOP_STEP // 2, 1, TOP_STEP)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    for i in range(0, len(lengths), BLOCK_POSTS):
        rows = slice(i, min(i + BLOCK_POSTS, len(lengths)))
        cells = slice(ends[rows.start], ends[rows.stop])
        yield rows, lengths[rows], terms[cells], steps[cells]


def _lookup(lengths: np.ndarray, terms: np.ndarray, steps: np.ndarray, n_terms: int) -> Callable:
    """The step of a term in a post of the block, 0 where the post doesn't hold it."""
    present, column = np.unique(terms, return_inverse=True)
    place = np.zeros(max(n_terms, 1), np.int32)
    place[present] = np.arange(1, len(present) + 1)
    table = np.zeros((len(lengths), len(present) + 1), np.int16)
    table[np.repeat(np.arange(len(lengths)), lengths), column + 1] = steps
    return lambda posts, wanted: table[posts, place[wanted]]


def _read(batch: pa.RecordBatch, n_trees: int) -> Iterator[tuple]:
    for row in zip(*(batch.column(i) for i in range(batch.num_columns)), strict=True):
        labels, lengths, terms, steps, draws = (value.as_buffer() for value in row)
        yield (
            np.frombuffer(labels, np.int8),
            np.frombuffer(lengths, np.int32),
            np.frombuffer(terms, np.int32),
            np.frombuffer(steps, np.int16),
            np.frombuffer(draws, np.int8).reshape(-1, n_trees),
        )


def _blocks(train: DataFrame, growth: Growth) -> DataFrame:
    """The training posts in blocks, with how often each tree draws each post."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch.column("doc_id").to_numpy(), batch.column("label").to_numpy().astype(np.int8)
            for rows, *cells in _cells(batch.column("features")):
                block = [labels[rows], *cells, _draws(ids[rows], growth)]
                columns = [pa.array([part.tobytes()], pa.binary()) for part in block]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in BLOCKS.split(", ")])

    return train.select("doc_id", "label", "features").mapInArrow(build, BLOCKS)


def _root_sizes(blocks: DataFrame, n_trees: int) -> tuple[np.ndarray, np.ndarray]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, n_trees), np.int64)
        for batch in batches:
            for labels, _, _, _, draws in _read(batch, n_trees):
                for c in (0, 1):
                    found[c] += draws[labels == c].sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_trees)), *map(pa.array, found)], ["tree", "n_0", "n_1"])

    rows = blocks.mapInArrow(count, "tree long, n_0 long, n_1 long").groupBy("tree").agg(F.sum("n_0"), F.sum("n_1")).collect()
    sizes = np.zeros((2, n_trees), np.int64)
    for tree, n_0, n_1 in rows:
        sizes[:, tree] = n_0, n_1
    return sizes[0], sizes[1]


def _counts(blocks: DataFrame, level: Level, growth: Growth, n_terms: int) -> DataFrame:
    """Posts by class, open node, term that the node may split on, and step of the term's weight."""
    shared = blocks.sparkSession.sparkContext.broadcast(level)
    share = math.ceil(math.sqrt(n_terms)) / max(n_terms, 1) if growth.forest else 1.0
    limit = np.uint32(share * (2**32 - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, drawn, relevant = [], [], []
            for labels, lengths, terms, steps, draws in _read(batch, growth.n_trees):
                nodes = now.trees.reached(lengths, terms, steps, draws > 0)
                nodes[(nodes < now.first) | ~now.is_open[np.maximum(nodes - now.first, 0)]] = -1
                post = np.repeat(np.arange(len(lengths)), lengths)
                # Chance by node and term: this runs for every cell and tree, so it has few and short steps.
                chance = _scattered(nodes, growth.seed)[post]
                chance ^= _scattered(terms, growth.seed + 1)[:, None]
                chance *= np.uint32(0x9E3779B1)
                cell, tree = np.nonzero(chance <= limit)
                node = nodes[post[cell], tree]
                used = (node >= 0) & (steps[cell] > 0)
                cell, tree, node = cell[used], tree[used], node[used]
                place = node.astype(np.int64) - now.first
                keys.append((place * n_terms + terms[cell]) * (TOP_STEP + 1) + steps[cell])
                drawn.append(draws[post[cell], tree])
                relevant.append(labels[post[cell]] == 1)
            found, group = np.unique(np.concatenate(keys), return_inverse=True)
            n, is_relevant = np.concatenate(drawn), np.concatenate(relevant)
            sizes = [np.bincount(group, n * which, len(found)).astype(np.int64) for which in (~is_relevant, is_relevant)]
            rest, step = np.divmod(found, TOP_STEP + 1)
            place, term = np.divmod(rest, max(n_terms, 1))
            columns = [(place + now.first).astype(np.int32), term.astype(np.int32), step.astype(np.int32), *sizes]
            columns += [now.n_0[place], now.n_1[place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in COUNTS.split(", ")])

    return blocks.mapInArrow(count, COUNTS)


def _best_splits(counts: DataFrame, growth: Growth) -> DataFrame:
    """``(node, term, step, r_0, r_1)``: posts that hold the term with at least this step go right.

    Counts are dealt by node and term, so that a large node's counts spread over the tasks.
    """
    sums = [F.sum(c).alias(c) for c in ("n_0", "n_1")] + [F.max(c).alias(c) for c in ("all_0", "all_1")]
    by_step = counts.repartition("node", "term").groupBy("node", "term", "step").agg(*sums)
    heavier = Window.partitionBy("node", "term").orderBy(F.desc("step"))
    right = [F.sum(f"n_{c}").over(heavier).alias(f"r_{c}") for c in (0, 1)]
    cuts = by_step.select("node", "term", "step", "all_0", "all_1", *right)
    cuts = cuts.select("*", *[(F.col(f"all_{c}") - F.col(f"r_{c}")).alias(f"l_{c}") for c in (0, 1)])
    cuts = cuts.filter(f"r_0 + r_1 >= {growth.min_rows} AND l_0 + l_1 >= {growth.min_rows}")
    left, right, both = (growth.purity(F.col(f"{side}_0"), F.col(f"{side}_1")) for side in ("l", "r", "all"))
    rated = cuts.withColumn("gain", left + right - both).filter(F.col("gain") > LEAST_GAIN)
    best = F.max(F.struct("gain", (-F.col("term")).alias("term"), (-F.col("step")).alias("step"), "r_0", "r_1")).alias("b")
    return rated.groupBy("node").agg(best).select("node", (-F.col("b.term")).alias("term"), (-F.col("b.step")).alias("step"), "b.r_0", "b.r_1")


class TermTrees:
    """Grown trees. Nodes 0 to ``n_trees - 1`` are the roots.

    A node with a term has the children ``child`` and, for posts that hold the term with at least ``step``,
    ``child + 1``. A leaf has the term -1. ``share`` is the weighted share of relevant training posts.
    """

    def __init__(self, nodes: dict[str, np.ndarray], n_trees: int, n_terms: int, depth: int = 0):
        self.nodes = nodes
        self.n_trees = n_trees
        self.n_terms = n_terms
        self.depth = depth

    @classmethod
    def fit(cls, train: DataFrame, growth: Growth) -> "TermTrees":
        """Grow trees from ``(doc_id, label, features)``, where the features are sparse vectors of weights from 0 on."""
        ship_package(train.sparkSession)
        first = train.select("features").first()
        n_terms = first["features"].size if first else 0
        n_tasks = max(1, -(-train.count() // POSTS_PER_TASK), min(8, train.count() // BLOCK_POSTS))
        blocks = _blocks(train.repartition(n_tasks), growth).persist(StorageLevel.MEMORY_AND_DISK)
        n_0, n_1 = _root_sizes(blocks, growth.n_trees)
        grown, first, depth = cls({name: np.zeros(0, kind) for name, kind in NODES.items()}, growth.n_trees, n_terms), 0, 0
        while True:
            relevant = n_1 * float(growth.relevant_weight)
            size = n_0 + relevant
            share = np.divide(relevant, size, out=np.full(len(size), 0.5), where=size > 0)
            none = np.zeros(len(size))
            grown = grown.with_nodes({"term": none - 1, "step": none, "child": none, "share": share}, depth)
            is_open = (n_0 > 0) & (n_1 > 0) & (n_0 + n_1 >= 2 * growth.min_rows)
            if depth == growth.max_depth or not is_open.any():
                break
            counts = _counts(blocks, Level(grown, first, is_open, n_0, n_1), growth, n_terms)
            splits = _best_splits(counts, growth).toArrow().sort_by("node")
            if not len(splits):
                break
            node, term, step, r_0, r_1 = (splits[name].to_numpy() for name in ("node", "term", "step", "r_0", "r_1"))
            at, next_first = node - first, first + len(size)
            for name, values in (("term", term), ("step", step), ("child", next_first + 2 * np.arange(len(node)))):
                grown.nodes[name][node] = values
            n_0, n_1 = (np.stack([n[at] - r, r], axis=1).ravel() for n, r in ((n_0, r_0), (n_1, r_1)))
            first, depth = next_first, depth + 1
        blocks.unpersist()
        return grown

    def with_nodes(self, more: dict[str, np.ndarray], depth: int) -> "TermTrees":
        nodes = {name: np.concatenate([self.nodes[name], more[name].astype(kind)]) for name, kind in NODES.items()}
        return TermTrees(nodes, self.n_trees, self.n_terms, depth)

    def reached(self, lengths: np.ndarray, terms: np.ndarray, steps: np.ndarray, drawn: np.ndarray) -> np.ndarray:
        """The lowest node that each post of a block reaches in each tree, -1 where ``drawn`` is false."""
        look_up = _lookup(lengths, terms, steps, self.n_terms)
        term, step, child = (self.nodes[name] for name in ("term", "step", "child"))
        at = np.where(drawn, np.arange(self.n_trees, dtype=np.int32), np.int32(-1)).ravel()
        moving = np.flatnonzero(drawn)
        while len(moving):
            moving = moving[term[at[moving]] >= 0]
            node = at[moving]
            at[moving] = child[node] + (look_up(moving // self.n_trees, term[node]) >= step[node])
        return at.reshape(-1, self.n_trees)

    def relevance(self, features: pa.StructArray) -> np.ndarray:
        """The mean share of relevant training posts in the leaves that each post reaches."""
        found = np.zeros(len(features))
        for rows, *block in _cells(features):
            leaves = self.reached(*block, np.ones((rows.stop - rows.start, self.n_trees), bool))
            found[rows] = self.nodes["share"][leaves].mean(axis=1)
        return found

    def label(self, posts: DataFrame, name: str) -> DataFrame:
        """``posts`` with the struct ``name`` of the class predicted from ``features`` and its probability."""
        ship_package(posts.sparkSession)
        shared = posts.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("predicted int, confidence double")
        def answer(features: pa.Array) -> pa.Array:
            relevance = shared.value.relevance(features)
            predicted = pa.array((relevance > 0.5).astype(np.int32))
            return pa.StructArray.from_arrays([predicted, pa.array(np.maximum(relevance, 1 - relevance))], ["predicted", "confidence"])

        return posts.withColumn(name, answer("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        table = pa.table({"node": np.arange(len(self.nodes["term"])), **self.nodes})
        spark.createDataFrame(table).write.mode("overwrite").parquet(join_path(path, "nodes"))
        about = spark.createDataFrame([(self.n_trees, self.n_terms, self.depth)], "trees int, terms int, depth int")
        about.coalesce(1).write.mode("overwrite").parquet(join_path(path, "about"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TermTrees":
        about = spark.read.parquet(join_path(path, "about")).first()
        table = spark.read.parquet(join_path(path, "nodes")).toArrow().sort_by("node")
        nodes = {name: table[name].to_numpy().astype(kind) for name, kind in NODES.items()}
        return cls(nodes, about["trees"], about["terms"], about["depth"])
