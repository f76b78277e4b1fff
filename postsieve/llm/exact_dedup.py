"""Exact duplicates through an extendible-hash index, in DataFrame expressions only.

A directory maps the leading bits of a text's hash to a bucket: starting from one bucket, it
doubles as long as a bucket is overfull, and only overfull buckets use the extra bit. Each text is
sent to its bucket, where texts with equal hashes are compared byte by byte and copies become one
entry; copies within a task combine before they are sent. Buckets are written to the shared folder, each
by the one task that owns it. Texts whose hashes collide follow each other there, told apart by their
digests. To learn its verdict, a document looks its text up by bucket, hash and digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.store import Workspace

BUCKET_ENTRIES = 4_096
MAX_DEPTH = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: Column) -> Column:
    """The text with A-Z in lower case; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() also folds other letters but is several times faster, so ASCII texts take it.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def directory(hashes: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """``(cell, bucket)`` for every leading-bit pattern of the column ``cell``.

    A bucket is the shortest prefix of a cell's bits that at most ``capacity`` texts share.
    At ``MAX_DEPTH`` bits a bucket stays overfull and its chain grows. There is at most one
    row for each of 2**MAX_DEPTH cells, whatever the size of the corpus.
    """
    cells = hashes.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    depths = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth"))
    prefix = F.expr(f"shiftright(cell, {MAX_DEPTH} - depth)")
    fits = depths.groupBy("depth", prefix.alias("prefix")).agg(F.sum("n").alias("n"))
    fits = fits.filter((F.col("n") <= capacity) | (F.col("depth") == MAX_DEPTH)).select("depth", "prefix")
    chosen = depths.select("cell", "depth", prefix.alias("prefix")).join(fits, ["depth", "prefix"])
    # A prefix with its length as one number: a one in front of its bits.
    bucket = F.expr("shiftleft(1, depth) + prefix")
    return chosen.groupBy("cell").agg(F.min(bucket).alias("bucket"))


def hashed(docs: DataFrame) -> DataFrame:
    """``(doc_id, folded, hash, cell)`` of every document."""
    rows = docs.select("doc_id", folded(F.col("text")).alias("folded")).withColumn("hash", F.xxhash64("folded"))
    return rows.withColumn("cell", F.expr(f"cast(shiftrightunsigned(hash, {64 - MAX_DEPTH}) AS int)"))


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest doc_id.

    Texts are equal when identical after A-Z are folded; a null text is empty. Returns for
    every row ``doc_id, keep_id, group_size, kept, text_sha256``. Rows that repeat a doc_id with
    the same text are one document and share its verdict. A null doc_id sorts first; it stays
    only where its group has no other.
    """
    work = Workspace(docs.sparkSession, "exact-duplicates")
    # The directory has a bounded number of rows, so every task can hold it.
    routes = F.broadcast(work.keep(directory(hashed(docs), capacity)))
    routed = hashed(docs).join(routes, "cell")
    entries = routed.groupBy("bucket", "hash", "folded").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    entries = entries.select("bucket", "hash", F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size")
    index = work.keep(entries.repartition("bucket").sortWithinPartitions("bucket", "hash", "text_sha256"))
    rows = routed.select("doc_id", "bucket", "hash", F.sha2("folded", 256).alias("text_sha256"))
    return rows.join(index, ["bucket", "hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, the one with the largest doc_id."""
    kept = exact_duplicates(docs).filter("kept").groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("n"))
    kept = Workspace(docs.sparkSession, "exact-duplicates").keep(kept.toDF("kept_id", "kept_sha256", "n"))
    # The rows travel as one column, so that none of theirs clashes with those of the index.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(row, F.col("doc_id").alias("id"), F.sha2(folded(F.col("text")), 256).alias("sha256"))
    found = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("sha256") == F.col("kept_sha256")), "left_semi")
    if not kept.filter("n > 1").isEmpty():  # some rows are repeated in full
        found = found.dropDuplicates(["id", "sha256"])
    return found.select("row.*")
