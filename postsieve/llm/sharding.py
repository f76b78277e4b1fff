"""Deal documents into shards of nearly equal bytes without splitting groups, by bin packing.

Best-fit decreasing: items enter by size, largest first, and each goes into the bin with the least
room that still holds it. Bins are kept ordered by room, so a bin is found by binary search. The
shard capacity is the smallest for which the bins suffice.

Packing billions of groups one by one isn't possible, nor needed. Groups that matter on their own
are packed as they are; all others travel in parcels, dealt by hash, of which there are a fixed
number per shard. The driver thus packs a bounded list however large the corpus is.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.llm.store import Workspace

PARCELS_PER_SHARD = 512
SLOT_BUCKETS = 1024


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item; bins are opened as needed. An item above ``capacity`` has a bin of its own."""
    bins: list[tuple[int, int]] = []  # room and number, by room
    placed, opened = [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(bins, (sizes[i], -1))
        if at == len(bins):
            room, number = capacity, opened
            opened += 1
        else:
            room, number = bins.pop(at)
        placed[i] = number
        insort(bins, (room - sizes[i], number))
    return placed


def even_bins(sizes: list[int], n_bins: int) -> list[int]:
    """Pack all items into ``n_bins`` bins that are as equal as whole items allow.

    An item larger than an equal share takes a bin to itself, and the rest share the others.
    """
    placed = [0] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    left, own = sum(sizes), 0
    while own < min(n_bins - 1, len(order)) and sizes[order[own]] * (n_bins - own) > left:
        placed[order[own]] = own
        left -= sizes[order[own]]
        own += 1
    rest, bins = order[own:], n_bins - own
    if not rest:
        return placed
    items = [sizes[i] for i in rest]
    low = max(items[0], -(-left // bins))
    high = low + items[0]  # first-fit packings reach this bound
    best = None
    while best is None or low < high:
        middle = (low + high) // 2 if best is not None else high
        found = best_fit_decreasing(items, middle)
        if max(found) < bins:
            best, high = found, middle
        elif best is None:
            high += items[0]
        else:
            low = middle + 1
    for i, b in zip(rest, best):
        placed[i] = own + b
    return placed


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for every row of ``docs``.

    Size is the UTF-8 length of the text plus one; a null text counts as empty. Equal texts stay
    together. ``law`` is ``bytes``: shards have nearly equal sizes. ``slot`` numbers the rows of a
    shard from 0 without gaps. ``grown_shard`` is null, as this law moves documents freely when
    the number of shards changes.
    """
    work = Workspace(docs.sparkSession, "sharding")
    text = F.coalesce("text", F.lit(""))
    rows = work.keep(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        )
    )
    parcels = PARCELS_PER_SHARD * n_shards
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    # At most ``parcels`` groups are this large.
    heavy = groups.filter(F.col("bytes") * parcels > total).select("group", F.lit(True).alias("heavy"))
    parcel = F.when(F.col("heavy"), F.col("group")).otherwise(F.pmod("group", F.lit(parcels)))
    labelled = rows.join(F.broadcast(heavy), "group", "left")
    labelled = labelled.select("doc_id", "size", "text_crc32", F.coalesce("heavy", F.lit(False)).alias("heavy"), parcel.alias("parcel"))
    items = labelled.groupBy("heavy", "parcel").agg(F.sum("size").alias("bytes")).orderBy("heavy", "parcel").collect()
    placed = even_bins([i.bytes for i in items], n_shards)
    plan = [(i.heavy, i.parcel, shard) for i, shard in zip(items, placed)]
    plan = docs.sparkSession.createDataFrame(plan, "heavy boolean, parcel long, shard int")
    dealt = labelled.join(F.broadcast(plan), ["heavy", "parcel"]).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS)).cast("int")
    )
    counts = dealt.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    return dealt.join(offsets, ["shard", "bucket"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("offset") + place - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
