"""Leaderboards, ranked top-k cuts, position scores and global numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklens.functions import reciprocal_rank_units


def ranked_top_k(
    df: DataFrame,
    order: Sequence[Column],
    rank_by: Sequence[Column],
    k: int | None,
    rank_col: str = "ranking",
    method: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a ranking column.

    ``method='rank'`` gives RANK over ``rank_by`` (equal measures share a
    ranking, ties at the cut broken by the rest of ``order``);
    ``'row_number'`` numbers rows 1..k in ``order``.  The ranking of a row
    depends only on rows before it, so ranking after the cut equals ranking
    the whole input, and the window sees at most k rows.  With ``k=None``
    every row is kept and numbered with :func:`global_row_number`."""
    if k is None:
        if method != "row_number":
            raise ValueError("an uncut ranking is only offered as row_number")
        return global_row_number(df, order, rank_col)
    top = df.orderBy(*order).limit(k)
    if method == "rank":
        fn = F.rank()
        w = Window.orderBy(*rank_by)
    else:
        fn = F.row_number()
        w = Window.orderBy(*order)
    return top.withColumn(rank_col, fn.over(w).cast("int"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "ranking") -> DataFrame:
    """Number every row 1..n in a total ``order`` without one-partition windows.

    The rows are range-partitioned and sorted by ``order``; each row gets its
    position inside its partition from ``monotonically_increasing_id`` (the
    partition index sits in the upper bits), and the row counts of earlier
    partitions, a table with one row per partition, are added on.  The sorted,
    tagged rows are checkpointed to the shared folder once, so the counts and
    the numbering read the same partitions."""
    from ranklens.session import ensure_checkpoint_dir

    mid = "_ranklens_mid"
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn(mid, F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col(mid), 33)
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = sorted_df.join(F.broadcast(offsets), part == offsets["_part"], "inner")
    local = F.col(mid) - F.shiftleft(F.col("_part"), 33)
    out = numbered.withColumn(name, (F.col("_offset") + local + 1).cast("int"))
    return out.drop(mid, "_part", "_offset")


def leaderboard(
    facts: DataFrame,
    item: str,
    plays: str,
    k: int = 20,
    user: str = "user_id",
    item_out: str | None = None,
) -> DataFrame:
    """Items ranked by distinct listeners, then total plays (NULL lowest).

    Output: ranking (RANK over listeners and plays), item, listeners and
    participation_percentage = item plays / plays of all identified items x
    100 (NULL when undefined).  The plays total is a one-row aggregate joined
    by broadcast.  Plays are summed as decimals, which no number of valid
    counts overflows."""
    item_out = item_out or item
    per_item = (
        facts.where(F.col(item).isNotNull())
        .groupBy(item)
        .agg(F.countDistinct(user).alias("listeners"), F.sum(F.col(plays).cast("decimal(20,0)")).alias("plays"))
    )
    # The total reads listeners too, so both branches share one aggregate
    # subtree and its shuffle is computed once and reused.
    total = per_item.agg(F.sum(F.when(F.col("listeners") >= 0, F.col("plays"))).alias("_total"))
    measures = [F.desc("listeners"), F.desc_nulls_last("plays")]
    top = ranked_top_k(per_item, measures + [F.asc(item)], measures, k)
    return top.crossJoin(F.broadcast(total)).select(
        "ranking",
        F.col(item).alias(item_out),
        "listeners",
        (F.try_divide(F.col("plays").cast("double"), F.col("_total").cast("double")) * 100).cast("double").alias("participation_percentage"),
    )


def reciprocal_rank_leaders(
    facts: DataFrame, item: str = "artist_id", rank: str = "rank", k: int = 5
) -> DataFrame:
    """Items by the sum of 1/rank (rounded half-up to 12 places, summed
    exactly), each with its count of rank-1 rows; numbered 1..k."""
    per_item = (
        facts.where(F.col(item).isNotNull())
        .groupBy(item)
        .agg(
            F.sum(reciprocal_rank_units(rank).cast("decimal(20,0)")).alias("_score"),
            F.count_if(F.col(rank) == 1).alias("users"),
        )
    )
    order = [F.desc_nulls_last("_score"), F.asc(item)]
    top = ranked_top_k(per_item, order, order, k, method="row_number")
    return top.select("ranking", item, F.col("users").cast("bigint").alias("users"))


def top_by_total(facts: DataFrame, item: str, measure: str, k: int = 10) -> DataFrame:
    """Largest summed measure per item, the NULL item forming its own group."""
    per_item = facts.groupBy(item).agg(F.sum(measure).alias("total_plays"))
    return per_item.orderBy(F.desc_nulls_last("total_plays"), F.asc_nulls_last(item)).limit(k)


def share_of_selection(df: DataFrame, measure: str, order: Sequence[Column], partition: Sequence[str] = ()) -> DataFrame:
    """Rescale ``measure`` to total 100 over the rows (per partition), with
    running start and end offsets in ``order``.

    All three are NULL when the total is NULL or 0 or the row's measure is
    NULL.  Meant for small presentation tables such as a top-k result."""
    whole = Window.partitionBy(*partition)
    running = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum(measure).over(whole)
    share = F.when(F.col(measure).isNotNull(), F.try_divide(F.col(measure), total) * 100)
    out = df.withColumn("share_pct", share.cast("double"))
    out = out.withColumn(
        "start_pct",
        F.when(F.col("share_pct").isNotNull(), F.coalesce(F.sum("share_pct").over(running), F.lit(0.0))),
    )
    return out.withColumn("end_pct", F.col("start_pct") + F.col("share_pct"))


def relative_to_leader(
    df: DataFrame, measure: str, name: str, order: Sequence[Column], n: int = 20, partition: Sequence[str] = ()
) -> DataFrame:
    """Position in ``order``, a label cut to ``n`` characters plus '...', and the
    measure as a percentage of the largest measure (per partition)."""
    from ranklens.functions import short_label

    w = Window.partitionBy(*partition).orderBy(*order)
    top = F.max(measure).over(Window.partitionBy(*partition))
    return df.select(
        *partition,
        F.row_number().over(w).cast("int").alias("position"),
        short_label(name, n).alias("label"),
        F.col(measure),
        (F.try_divide(F.col(measure), top) * 100).cast("double").alias("pct_of_max"),
    )
