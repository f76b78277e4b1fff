"""Declared schemas and readers for the post exports and the word-list files.

Every table is read with a declared schema, never an inferred one, so a change in
the files shows up as an error instead of a silent type change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

LABELED_POSTS_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("source", StringType()),
        StructField("created_at", StringType()),
        StructField("relevant", StringType()),
        StructField("text", StringType()),
        StructField("coordinates", StringType()),
        StructField("user_id", StringType()),
        StructField("time_zone", StringType()),
        StructField("place", StringType()),
    ]
)

POOL_POSTS_SCHEMA = StructType(
    [
        StructField("line_no", LongType()),
        StructField("source", StringType()),
        StructField("created_at", StringType()),
        StructField("text", StringType()),
        StructField("coordinates", StringType()),
        StructField("user_id", StringType()),
        StructField("time_zone", StringType()),
        StructField("place", StringType()),
    ]
)

WORD_LIST_SCHEMA = StructType([StructField("line_no", LongType()), StructField("line", StringType())])

SCHEMAS = {
    "labeled_posts": LABELED_POSTS_SCHEMA,
    "pool_posts": POOL_POSTS_SCHEMA,
    "stop_list": WORD_LIST_SCHEMA,
    "keep_list": WORD_LIST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the four input tables from ``data_dir`` with its declared schema.

    A declared column that the files lack, or hold with another type, is an error.
    """
    path = table_path(data_dir, name)
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name] if stored.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{path} has no such columns: {', '.join(wrong)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with a header, quoted multi-line fields and ``NA`` as null.

    Records end with a line feed. A header without the declared columns is an error.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )

