"""Intermediate tables, report files and logs.

Intermediate tables are Parquet, which keeps types, nulls versus empty strings
and any characters exactly. Reports are CSV with a header, one folder per key.
Per-round logs are partitioned by round and written with dynamic partition
overwrite, so re-running a round replaces its rows instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.session import join_path


def roundtrip(spark: SparkSession, df: DataFrame, folder: str, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and return what a new read sees."""
    path = join_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_report_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a small report as CSV with a header; nulls are written as empty fields."""
    writer = (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report that ``write_report_csv`` saved; empty fields are null."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').option("mode", "FAILFAST").csv(path)


def write_round_log(df: DataFrame, path: str) -> None:
    """Append or replace the rows of the rounds in ``df`` (dynamic partition overwrite)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("round").parquet(path)


def write_log(spark: SparkSession, path: str, line: str) -> None:
    """Write one line of text, such as a JSON record of counts."""
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_round_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("round", F.col("round").cast("int"))
