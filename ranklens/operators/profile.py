"""Per-user profiles and side-by-side per-item measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_items(lists: Sequence[tuple[str, DataFrame, str]], user: str = "user_id") -> DataFrame:
    """Union of (kind, user, item) over several fact tables, one per kind."""
    parts = [df.select(F.lit(kind).alias("kind"), F.col(user).alias("user_id"), F.col(col).alias("item"))
             for kind, df, col in lists]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def items_per_user(lists: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Identified list rows per user over all lists; NULL users form a group."""
    rows = tagged_items(lists).where(F.col("item").isNotNull())
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_items"))


def distinct_items_per_user(users: DataFrame, lists: Sequence[tuple[str, DataFrame, str]],
                            names: Sequence[str]) -> DataFrame:
    """For every row of ``users``, distinct non-NULL items per list kind, 0 when
    none.  Distinct (kind, user, item) rows are found first (shuffled on all
    three, so no user is hot), then counted per user."""
    kinds = [kind for kind, _, _ in lists]
    distinct_rows = (
        tagged_items(lists).where(F.col("item").isNotNull() & F.col("user_id").isNotNull()).distinct()
    )
    counts = distinct_rows.groupBy("user_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(name) for kind, name in zip(kinds, names)]
    )
    joined = users.join(counts, "user_id", "left")
    return joined.select(
        *users.columns, *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in names]
    )


def side_by_side(left: DataFrame, right: DataFrame, key: str, fill: int = 0) -> DataFrame:
    """Full outer join of two per-key measure tables, missing measures filled."""
    joined = left.join(right, key, "full")
    measures = [c for c in joined.columns if c != key]
    return joined.select(key, *[F.coalesce(F.col(c), F.lit(fill)).cast("bigint").alias(c) for c in measures])
