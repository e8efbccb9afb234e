"""What differs between two stored warehouses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklens.plans.warehouse import Warehouse
from ranklens.schemas import WAREHOUSE_TABLES


def table_difference(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """``table_name, rows_before, rows_after, unchanged, removed, added`` of two tables with the same columns.

    Rows are equal if all columns are, NULL and NULL included, and repeated
    rows count as often as they occur in both. Rows are told apart by 128 bits
    of hashes, which take far less room in the shuffle than their ids."""
    # Hashes pass over NULLs, so where these stand is hashed too.
    columns = [*before.columns, *(F.col(c).isNull() for c in before.columns)]
    digest = [F.xxhash64(*columns).alias("_first"), F.xxhash64(F.lit(1), *columns).alias("_second")]
    both = before.select(*digest, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(*digest, F.lit(0).alias("_b"), F.lit(1).alias("_a")))
    each = both.groupBy("_first", "_second").agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return each.agg(total(F.col("_b")).alias("rows_before"), total(F.col("_a")).alias("rows_after"),
                    total(F.least("_b", "_a")).alias("unchanged")).select(
        F.lit(name).alias("table_name"), "rows_before", "rows_after", "unchanged",
        (F.col("rows_before") - F.col("unchanged")).alias("removed"), (F.col("rows_after") - F.col("unchanged")).alias("added"))


def compare_warehouses(spark: SparkSession, before_path: str, after_path: str) -> DataFrame:
    """The difference of every table of two warehouses, opened where they are stored. Writes nothing."""
    before, after = Warehouse.read(spark, before_path), Warehouse.read(spark, after_path)
    return reduce(DataFrame.unionByName, [table_difference(before.table(t), after.table(t), t) for t in WAREHOUSE_TABLES])
