"""Written intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsieve.session import run_dir


class Workspace:
    """A new folder under the session's shared work folder, one per run of an operator."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)
        self.written = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        self.written += 1
        path = f"{self.folder}/{self.written}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
