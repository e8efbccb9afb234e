"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranklens.session import new_run_dir
from ranklens.sources.store import COMPACT


class Scratch:
    """Tables of one run below ``spark.checkpoint.dir``; writing one cuts the lineage before it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.written = spark, new_run_dir(spark, name), 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` once and returns the stored rows."""
        self.written += 1
        path = f"{self.root}/{self.written:03d}-{name}"
        df.write.options(**COMPACT).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
