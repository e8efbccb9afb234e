"""Approximate answers from mergeable sketches.

Each sketch is built per partition and merged, so the shuffle carries one
small sketch per partition and group instead of the rows or the distinct
values behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.operators.profile import items_per_user
from ranklens.plans.sharing import identified_lists
from ranklens.plans.warehouse import Warehouse


def approx_artist_listeners(w: Warehouse, lg_k: int = 14) -> DataFrame:
    """Estimated distinct listeners per artist from HyperLogLog sketches with
    2^lg_k buckets (relative standard error about 1.04 / sqrt(2^lg_k)).

    The sketch stays a short list or set of hashes while a group is small, so
    the long tail of rarely listed artists costs a few bytes each and is
    counted nearly exactly; only popular artists grow to full sketches."""
    rows = w.fact_artists.where(F.col("artist_id").isNotNull())
    sketches = rows.groupBy("artist_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("_hll"))
    return sketches.select("artist_id", F.hll_sketch_estimate("_hll").cast("bigint").alias("listeners_estimate"))


def items_per_user_percentiles_approx(w: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of items per user, each an
    observed value within 1/``accuracy`` of the exact rank."""
    totals = items_per_user(identified_lists(w))
    q = F.percentile_approx("total_items", [0.01, 0.5, 0.99], accuracy)
    return totals.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("bigint").alias("p01"),
        F.col("_q")[1].cast("bigint").alias("median"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_top_artists_by_mentions(w: Warehouse, k: int = 100, max_items_tracked: int = 10000) -> DataFrame:
    """About the ``k`` most-mentioned artists with estimated mention counts,
    from a frequent-items sketch tracking up to ``max_items_tracked`` items.

    The sketch's count error is at most about 3.5 / max_items_tracked of all
    rows (0.035 % with the default), one sketch per partition is shuffled,
    and sketches merge exactly."""
    rows = w.fact_artists.where(F.col("artist_id").isNotNull())
    top = rows.agg(F.expr(f"approx_top_k(artist_id, {k}, {max_items_tracked})").alias("_top"))
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("artist_id"), F.col("_t.count").cast("bigint").alias("mentions_estimate"))
