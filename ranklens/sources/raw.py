"""Reading the four raw exports with declared types.

Parquet exports are read with the declared schema, so a missing or
mistyped column fails instead of being guessed.  CSV exports are read as text
and converted with ``try_cast``: a value that does not fit becomes NULL and
the row stays.  Doubled quotes inside quoted fields are unescaped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklens.schemas import RAW_SCHEMAS


def table_path(source_dir: str, table: str, suffix: str = ".parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}{suffix}"


def read_raw_parquet(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(source_dir, table))


def read_raw_csv(spark: SparkSession, path: str, table: str, **options: str) -> DataFrame:
    """A headed CSV export as the declared schema.

    Every field is read as text (no inference) and columns are picked by
    their header names, so extra or reordered columns do no harm; each is
    then converted with ``try_cast``."""
    schema = RAW_SCHEMAS[table]
    opts = {"header": "true", "escape": '"', "inferSchema": "false", **options}
    text = spark.read.options(**opts).csv(path)
    return text.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawTables:
    """The four raw exports as lazy DataFrames."""

    listeners: DataFrame
    top_artists: DataFrame
    top_tracks: DataFrame
    top_albums: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "RawTables":
        return cls(*(read_raw_parquet(spark, source_dir, t) for t in RAW_SCHEMAS))

    @classmethod
    def read_csv(cls, spark: SparkSession, paths: dict[str, str], **options: str) -> "RawTables":
        return cls(*(read_raw_csv(spark, paths[t], t, **options) for t in RAW_SCHEMAS))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
