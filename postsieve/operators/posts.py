"""Validated post tables: labelled posts keyed by id, the pool numbered after them.

Labels are integers: 1 for 'Relevant', 0 for 'Not Relevant', null for anything
else (null, 'NA', other spellings). Rows with a null label are kept and count as
quarantined; labelled jobs filter them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.ranking import positions_by_key

POSITIVE = "Relevant"
NEGATIVE = "Not Relevant"
CLASS_NAMES = {0: NEGATIVE, 1: POSITIVE}

LABELED_COLUMNS = ["doc_id", "source", "created_at", "text", "user_id", "label_raw", "label"]
POOL_COLUMNS = ["doc_id", "line_no", "source", "created_at", "text", "user_id", "label"]


def label_code(raw: F.Column) -> F.Column:
    """1 or 0 for the two exact class names, null otherwise."""
    return F.when(raw == F.lit(POSITIVE), 1).when(raw == F.lit(NEGATIVE), 0).cast("int")


def validate_labeled(raw: DataFrame) -> DataFrame:
    """One row per distinct id; verbatim copies collapse.

    Copies agree in every column, so the first row of each id stands for all.
    The aggregation is partial per task, so even an id with very many copies
    reaches the shuffle as one row per task.
    """
    return raw.dropDuplicates(["id"]).select(
        F.col("id").alias("doc_id"),
        "source",
        "created_at",
        "text",
        "user_id",
        F.col("relevant").alias("label_raw"),
        label_code(F.col("relevant")).alias("label"),
    )


def max_labeled_id(labeled_raw: DataFrame) -> int:
    """The largest labelled id, 0 without rows; the pool is numbered after it."""
    value = labeled_raw.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def number_pool(pool_raw: DataFrame, offset: int) -> DataFrame:
    """doc_id = offset + 1-based rank of line_no; label is always null."""
    ranked = positions_by_key(pool_raw, "line_no", name="_rank")
    return ranked.select(
        (F.lit(offset) + F.col("_rank")).cast("bigint").alias("doc_id"),
        "line_no",
        "source",
        "created_at",
        "text",
        "user_id",
        F.lit(None).cast("int").alias("label"),
    )


def ingest_counts(raw: DataFrame, validated: DataFrame) -> dict[str, int]:
    """Rows read, copies dropped and rows quarantined."""
    rows_read = raw.count()
    kept = validated.agg(
        F.count(F.lit(1)).alias("kept"),
        F.coalesce(F.sum(F.when(F.col("label").isNull(), 1).otherwise(0)), F.lit(0)).alias("quarantined"),
    ).first()
    return {
        "rows_read": rows_read,
        "copies_dropped": rows_read - kept["kept"],
        "rows_quarantined": kept["quarantined"],
    }
