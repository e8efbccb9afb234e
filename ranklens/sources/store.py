"""Parquet table stores below one root folder.

Every table is a directory of Parquet files.  Writes replace the directory,
so a job stopped part-way is repeated from the start and leaves neither a
partial nor a doubled table.  Tables that must stay readable while they change
are kept by :mod:`ranklens.sources.states`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


#: Names and their hashes recur, so most columns are stored as numbers into a dictionary if it has room for them.
COMPACT = {"compression": "zstd", "parquet.dictionary.page.size": str(16 << 20)}


class TableStore:
    """Named Parquet tables under ``root``; writes replace."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str) -> int:
        """Replace table ``name`` with ``df``; return the rows now stored."""
        df.write.mode("overwrite").options(**COMPACT).parquet(self.path(name))
        return self.read(name).count()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False
