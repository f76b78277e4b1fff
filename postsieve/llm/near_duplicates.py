"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two documents link when their sets of word n-grams have a Jaccard similarity of at least
``percent`` / 100. Comparing all pairs is out of the question, so documents meet in tiles:

1. **Size bands.** Linked sets differ in size by a bounded ratio, so sets are tiled by size
   band, and a set near the lower edge of the next band also joins that band's tiles.
2. **Tiles.** Within a band the hash space is cut into slices. Linked sets differ in at most
   ``d`` n-grams, a bound that the band fixes, and there are more than ``d`` slices: at least
   one slice holds the same n-grams in both. A tile is one band, slice and content. Large sets
   need only some of their slices. With ``MOST_SLICES``, over a third of these agree for any linked pair,
   and the odds that none does are below 1e-10. ``Rule(most_slices=None)`` uses all slices and misses none.
3. **Bitmap bound.** Each set has a hashed bitmap. Every bit that one set has and the other
   lacks is an n-gram outside the overlap, so bit counts bound the overlap from above.
4. **Exact intersection** of the sorted n-gram hashes decides the pairs that are left.

A tile of many near copies isn't compared pair by pair. All members are compared with the tile's
head, the document that shares most tiles. Two members that both link with the head are connected.
If a member X doesn't link with the head H, then another member Y can link with X only if X also has
more than about half of the n-grams in which Y differs from H. So X and Y meet again through those
few n-grams, and no link is lost. Small bitmaps of what sets X and Y apart from H bound their overlap
once more as they meet.

Many members that don't link with the head may well link with each other: copies of a second template.
So they get a further head, one of them, that only they are compared with. This goes on as long as
heads find links. Members of different heads meet through the n-grams in which they differ from the
earlier one of these; only those that link with no head meet among themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.components import components
from postsieve.llm.store import Workspace
from postsieve.llm.words import hashed_words, lists, map_slices, mixed

BAND_RATIO = 1.6
MOST_SLICES = 48
BITMAP_LONGS = 16
OUTLINE_LONGS = 4
# A crowd gets a further head while more than CROWD members that link with none share an n-gram, at most MAX_HEADS of them,
# and as long as the last one linked with at least one in LEAST_LINKED of those that it was compared with.
CROWD = 24
MAX_HEADS = 32
LEAST_LINKED = 32
VOTES = 8
# An n-gram is kept as a 52-bit hash, which leaves 12 bits for the row in a slice of a batch.
HASH_BITS = 52
_MASK = np.uint64(2**HASH_BITS - 1)


@dataclass(frozen=True)
class Rule:
    """When documents link: n-gram length in words and least similarity in percent.

    ``most_slices`` bounds the tiles that a long text is in; None sets no bound.
    """

    words: int = 5
    percent: int = 80
    most_slices: int | None = MOST_SLICES

    def bands(self, largest: int) -> np.ndarray:
        """Lower bounds of the size bands, to the second one above ``largest``."""
        bounds = [1, 2]
        while bounds[-2] <= largest:
            bounds.append(max(bounds[-1] + 1, int(bounds[-1] * BAND_RATIO)))
        return np.array(bounds, np.int64)

    def slices(self, largest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slices of the hash space for a band, and how many of them a set may leave empty."""
        differing = 2 * largest * (100 - self.percent) // (100 + self.percent)
        spare = np.where(differing > 0, 1 + differing // 8, 0)
        return differing + 1 + spare, spare


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as sorted hashes, one text after another, and their counts.

    A-Z is folded. A text of fewer than ``n`` words has one n-gram, all its words; a text
    without words has none.
    """
    words = hashed_words(texts, lower=True)
    counts = words.counts
    grams = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), grams)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(grams) - grams, grams) + words.bounds[:-1][owner]
    last = words.bounds[1:][owner]
    value = np.zeros(len(owner), np.uint64)
    for k in range(n):
        at = first + k
        word = np.where(at < last, words.hashes[np.minimum(at, len(words.hashes) - 1)], np.uint64(k + 1))
        value = mixed(value + word)
    keyed = np.sort((owner.astype(np.uint64) << np.uint64(HASH_BITS)) | (value & _MASK))
    keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])] if len(keyed) else keyed
    sizes = np.bincount((keyed >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(counts))
    return keyed & _MASK, sizes


def _tiles(rule: Rule, grams: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tile keys of each set, one set after another, and how many each has."""
    bounds = rule.bands(int(sizes.max(initial=1)))
    own = np.searchsorted(bounds, sizes, side="right") - 1
    starts = np.cumsum(sizes) - sizes
    rows = np.flatnonzero(sizes)
    upper = rows[100 * sizes[rows] >= rule.percent * bounds[own[rows] + 1]]
    keys, owners, most = [], [], rule.most_slices or np.iinfo(np.int64).max
    for members, band in ((rows, own[rows]), (upper, own[upper] + 1)):
        if not len(members):
            continue
        n_slices, spare = rule.slices(bounds[band + 1] - 1)
        size = sizes[members]
        member = np.repeat(np.arange(len(members)), size)
        at = np.arange(len(member)) - np.repeat(np.cumsum(size) - size, size) + starts[members][member]
        gram = grams[at]
        place = ((gram >> np.uint64(12)) * n_slices[member].astype(np.uint64) >> np.uint64(40)).astype(np.int64)
        used = np.flatnonzero(place < most)
        member_used, place_used = member[used], place[used]
        # Hashes are sorted, so the n-grams of a slice stand together.
        new = np.ones(len(used), bool)
        new[1:] = (member_used[1:] != member_used[:-1]) | (place_used[1:] != place_used[:-1])
        begin = np.flatnonzero(new)
        content = np.add.reduceat(mixed(gram[used]), begin) if len(begin) else np.zeros(0, np.uint64)
        label = (band[member_used[begin]] * 2**40 + place_used[begin]).astype(np.uint64)
        keys.append(mixed(content ^ mixed(label + np.uint64(1))))
        owners.append(members[member_used[begin]])
        # A set with more empty slices than the band allows for could agree with another such
        # set in empty slices only. Such sets share one of their smallest n-grams.
        filled = np.bincount(member_used[begin], minlength=len(members))
        for sparse in np.flatnonzero((n_slices <= most) & (n_slices - filled > spare)):
            row, count = members[sparse], size[sparse]
            prefix = count - -(-rule.percent * count // 100) + 1
            keys.append(mixed(grams[starts[row] : starts[row] + prefix] + np.uint64(2**60)))
            owners.append(np.full(prefix, row))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(len(sizes), np.int64)
    key, owner = np.concatenate(keys), np.concatenate(owners)
    return key[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


def _bitmaps(rows: np.ndarray, grams: np.ndarray, n_rows: int, longs: int) -> pa.Array:
    """One bitmap of ``longs`` words per row, with a bit set for each of the row's n-grams."""
    bits = np.zeros((n_rows, longs * 64), bool)
    bits[rows, (grams % np.uint64(longs * 64)).astype(np.int64)] = True
    return lists(np.packbits(bits, axis=1).view(np.int64).ravel(), np.full(n_rows, longs), pa.int64())


def _describe(rule: Rule, batch: pa.RecordBatch) -> pa.RecordBatch:
    grams, sizes = ngram_sets(batch.column("text"), rule.words)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    same = np.zeros(len(sizes) + 1, np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        same[filled] = np.add.reduceat(mixed(grams), (np.cumsum(sizes) - sizes)[filled])
    keys, counts = _tiles(rule, grams, sizes)
    return pa.record_batch(
        {
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array(sizes, pa.int64()),
            "content": pa.array(mixed(same[:-1] + sizes.astype(np.uint64)).view(np.int64)),
            "bitmap": _bitmaps(rows, grams, len(sizes), BITMAP_LONGS),
            "tiles": lists(keys.view(np.int64), counts, pa.int64()),
        }
    )


def _compared(batch: pa.RecordBatch, rule: Rule) -> pa.RecordBatch:
    """Compare the texts of each pair exactly.

    For crowded pairs, ``differs`` has the n-grams in which b differs from a, those that only b has
    first, and ``enough`` says how many of them another text must be looked up by: one that doesn't
    link with a but links with b has one of these. ``outline`` is a small bitmap of them all.
    """
    keys, sizes = [], []
    for column in ("text_a", "text_b"):
        grams, n = ngram_sets(batch.column(column), rule.words)
        keys.append((np.repeat(np.arange(len(n), dtype=np.uint64), n) << np.uint64(HASH_BITS)) | grams)
        sizes.append(n)
    side = np.repeat(np.array([0, 1], np.int8), [len(k) for k in keys])
    key = np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    key, side = key[order], side[order]
    twice = np.zeros(len(key) + 1, bool)
    twice[1:-1] = key[1:] == key[:-1]
    pair = (key >> np.uint64(HASH_BITS)).astype(np.int64)
    overlap = np.bincount(pair[twice[1:]], minlength=batch.num_rows)
    total = sizes[0] + sizes[1]
    linked = 100 * overlap >= rule.percent * (total - overlap)

    crowded = batch.column("crowded").to_numpy(zero_copy_only=False)
    single = np.flatnonzero(~(twice[1:] | twice[:-1]) & crowded[pair])
    single = single[np.lexsort((-side[single], pair[single]))]  # then by hash, as before
    counts = np.bincount(pair[single], minlength=batch.num_rows)
    scale = 100 + rule.percent
    shared = (counts * scale - (100 - rule.percent) * (sizes[1] - sizes[0])) // (2 * scale)
    return pa.record_batch(
        {
            "crowd": batch.column("crowd"),
            "a": batch.column("a"),
            "b": batch.column("b"),
            "linked": pa.array(linked),
            "size": pa.array(sizes[1], pa.int64()),
            "enough": pa.array(np.clip(counts - shared, 0, counts), pa.int32()),
            "differs": lists((key[single] & _MASK).view(np.int64), counts, pa.int64()),
            "outline": _bitmaps(pair[single], key[single] & _MASK, batch.num_rows, OUTLINE_LONGS),
        }
    )


def _compare(pairs: DataFrame, texts: DataFrame, rule: Rule) -> DataFrame:
    """``(crowd, a, b, linked, size, enough, differs, outline)`` for ``pairs`` of ``crowd, a, b, crowded``."""
    for name in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}")), name)
    schema = "crowd long, a long, b long, linked boolean, size long, enough int, differs array<long>, outline array<long>"
    return map_slices(pairs, lambda batch: _compared(batch, rule), schema, "text_a")


def _overlap_bound(n_x: str, bitmap_x: str, n_y: str, bitmap_y: str) -> Column:
    """Most n-grams that two sets can share: each bit that only one of them has is outside the overlap."""

    def outside(x: str, y: str) -> Column:
        return F.aggregate(
            F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0), lambda s, v: s + v
        )

    return F.least(F.col(n_x) - outside(bitmap_x, bitmap_y), F.col(n_y) - outside(bitmap_y, bitmap_x))


def _possible(pairs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """The pairs whose bitmaps and set sizes leave room for enough overlap; crowded pairs all stay."""
    for name in ("a", "b"):
        columns = [F.col(c).alias(f"{c}_{name}") for c in ("n_shingles", "bitmap")]
        pairs = pairs.join(sets.select(F.col("doc_id").alias(name), *columns), name)
    most = _overlap_bound("n_shingles_a", "bitmap_a", "n_shingles_b", "bitmap_b")
    total = F.col("n_shingles_a") + F.col("n_shingles_b")
    likely = F.col("crowded") | ((100 + rule.percent) * most >= rule.percent * total)
    return pairs.filter(likely).select("crowd", "a", "b", "crowded").distinct()


def _lookup(rows: DataFrame, name: str, grams: Column) -> DataFrame:
    """One row for each of ``grams``, by which a member of a crowd is to meet others."""
    columns = [F.col(c).alias(f"{c}_{name}") for c in ("size", "linked", "outline")]
    columns += [F.col("b").alias(name), F.size("differs").alias(f"d_{name}")]
    return rows.select("crowd", *columns, F.posexplode(grams).alias(f"at_{name}", "gram"))


def _met(strays: DataFrame, others: DataFrame, rule: Rule) -> DataFrame:
    """``(a, b)``: members that share an n-gram in which they differ from their head, and may link."""
    # To link, two texts must share so many of these n-grams that the first one that they share
    # stands early in both lists.
    scale = 100 + rule.percent
    needed = F.expr(f"(d_stray + d_other) * {scale} - {100 - rule.percent} * (size_stray + size_other)")
    early = F.expr("2 * least(d_stray - at_stray, d_other - at_other)") * scale
    once = F.expr("stray <> other AND (linked_other OR stray < other)")
    likely = needed <= 2 * scale * _overlap_bound("d_stray", "outline_stray", "d_other", "outline_other")
    met = strays.join(others, ["crowd", "gram"]).filter(once & (needed <= early) & likely)
    return met.select(F.least("stray", "other").alias("a"), F.greatest("stray", "other").alias("b"))


def _further_heads(with_head: DataFrame, first: bool) -> DataFrame:
    """``(crowd, head)``: the next head of each crowd that should have one.

    Members that don't link with the last head vote for the first few n-grams in which they differ from
    it. One with the n-gram of most votes becomes the head.
    """
    free = F.count_if(~F.col("linked")).alias("free")
    sizes = with_head.groupBy("crowd").agg(free, F.count_if("linked").alias("n_linked"))
    useful = F.lit(first) | (F.col("n_linked") * LEAST_LINKED >= F.col("free"))
    votes = with_head.filter("NOT linked").select("crowd", "b", F.explode(F.slice("differs", 1, VOTES)).alias("gram"))
    shared = votes.groupBy("crowd", "gram").agg(F.count(F.lit(1)).alias("n"), F.min("b").alias("head"))
    top = shared.groupBy("crowd").agg(F.max(F.struct("n", "gram", "head")).alias("top")).filter(F.col("top.n") > CROWD)
    return top.join(sizes.filter(useful), "crowd").select("crowd", "top.head")


def near_duplicate_classes(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``, which has ``doc_id`` and ``text``.

    ``component_id`` is the smallest doc_id that a document reaches by links, itself included.
    A document without words links with nothing. Rows that repeat a doc_id count as one
    document in links, and each gets a row. A null doc_id links with nothing and stays null.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, content long, bitmap array<long>, tiles array<long>"
    sets = work.keep(map_slices(docs, lambda batch: _describe(rule, batch), schema))

    filled = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = filled.groupBy("content").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    equal = filled.select("content", "doc_id").join(first.filter("n > 1").select("content", "first"), "content")
    equal = equal.filter("doc_id <> first")
    distinct = filled.join(equal.select("doc_id", "content"), ["doc_id", "content"], "left_anti")

    entries = distinct.select(F.explode("tiles").alias("tile"), "doc_id")
    crowds = entries.groupBy("tile").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n")
    )
    tiles = work.keep(entries.join(crowds.filter("first < last").select("tile", "n"), "tile"))
    texts = work.keep(docs.join(tiles.select("doc_id").distinct(), "doc_id", "left_semi"))

    company = tiles.groupBy("doc_id").agg(F.sum("n").alias("company"))
    first_heads = tiles.join(company, "doc_id").groupBy("tile").agg(
        F.max(F.struct("company", (-F.col("doc_id")).alias("id"))).alias("head")
    )
    pairs = tiles.join(first_heads.select("tile", (-F.col("head.id")).alias("a")), "tile").filter("a <> doc_id")
    pairs = pairs.groupBy("a", F.col("doc_id").alias("b")).agg((F.max("n") > 2).alias("crowded"))
    pairs = _possible(pairs.withColumn("crowd", F.col("a")), sets, rule)

    # Two linked texts differ in at most ``apart`` n-grams, so the first one that they share in
    # these lists has fewer than that before it.
    apart = F.floor(F.col("size") * (100 - rule.percent) / rule.percent).cast("int") + 1
    links, met, heads = equal.select("first", "doc_id"), [], 0
    while pairs is not None:
        with_head = work.keep(_compare(pairs, texts, rule))
        links = links.union(with_head.filter("linked").select("a", "b"))
        strays = _lookup(with_head.filter("NOT linked"), "stray", F.slice("differs", 1, apart))
        others = _lookup(with_head, "other", F.slice("differs", 1, F.least("enough", apart)))
        pairs, heads = None, heads + 1
        if heads < MAX_HEADS:
            further = work.keep(_further_heads(with_head, heads == 1))
            if not further.isEmpty():
                free = with_head.filter("NOT linked").join(further, "crowd").filter("b <> head")
                pairs = free.select("crowd", F.col("head").alias("a"), "b", F.lit(True).alias("crowded"))
                waiting = others.filter("NOT linked_other").join(further.select("crowd"), "crowd", "left_anti")
                others = others.filter("linked_other").unionByName(waiting)
        met.append(_met(strays, others, rule))
    single = reduce(DataFrame.union, met).distinct().select(F.col("a").alias("crowd"), "a", "b", F.lit(False).alias("crowded"))
    among = _compare(_possible(single, sets, rule), texts, rule)
    links = links.union(among.filter("linked").select("a", "b"))
    found = components(links, work)
    return (
        sets.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Documents that aren't the first of their near-duplicate class, as ``(doc_id)``."""
    return near_duplicate_classes(docs, rule).filter("doc_id <> component_id").select("doc_id").distinct()
