"""Comparisons between a listener's successive exports of the same list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.functions import artist_id, norm
from ranklens.plans.warehouse import WAREHOUSE_SQL
from ranklens.sources.raw import RawTables


def artist_rank_shifts(raw: RawTables) -> DataFrame:
    """How artists move between each listener's previous and newest export of
    the artist list.

    For every listener with at least two exports (distinct fetched_at), the
    newest export is compared with the one before it.  For each artist listed
    in both, shift = previous rank - newest rank (positive: the artist moved
    up).  Per artist: listeners compared, mean shift, and how many moved up,
    stayed or moved down.  Rows with a NULL user, export time, artist or rank
    take no part; an artist listed twice in one export uses its best rank.

    The newest and previous export times come from each listener's distinct
    times. The list rows themselves are dealt by listener just once, with their
    names, which are shorter than the ids."""
    rows = raw.top_artists.select("user_id", "fetched_at", "rank", norm("artist_name").alias("_name")).where(
        F.col("user_id").isNotNull() & F.col("fetched_at").isNotNull() & F.col("_name").isNotNull()
        & F.col("rank").isNotNull())
    times = rows.select("user_id", "fetched_at").distinct()
    newest = times.groupBy("user_id").agg(F.max("fetched_at").alias("_newest"))
    compared = times.join(newest, "user_id").where(F.col("fetched_at") < F.col("_newest")).groupBy("user_id", "_newest").agg(
        F.max("fetched_at").alias("_previous"))
    best = lambda time: F.min(F.when(F.col("fetched_at") == F.col(time), F.col("rank")))
    both = rows.join(compared, "user_id").where(F.col("fetched_at") >= F.col("_previous")).groupBy("user_id", "_name").agg(
        best("_newest").alias("_now"), best("_previous").alias("_before"))
    shifts = both.where(F.col("_now").isNotNull() & F.col("_before").isNotNull()).select(
        "_name", (F.col("_before") - F.col("_now")).alias("_shift"))
    return shifts.groupBy("_name").agg(
        F.count(F.lit(1)).alias("listeners_compared"),
        F.avg("_shift").cast("double").alias("mean_shift"),
        F.count_if(F.col("_shift") > 0).alias("moved_up"),
        F.count_if(F.col("_shift") == 0).alias("unchanged"),
        F.count_if(F.col("_shift") < 0).alias("moved_down"),
    ).select(artist_id("_name").alias("artist_id"), "listeners_compared", "mean_shift", "moved_up", "unchanged", "moved_down")


ARTIST_RANK_SHIFTS_SQL = WAREHOUSE_SQL + """,
r AS (SELECT user_id, fetched_at, rank, sha256(trim(lower(replace(artist_name, 'İ', 'i' || chr(775))), ' ')) AS artist_id
      FROM top_artists WHERE user_id IS NOT NULL AND fetched_at IS NOT NULL AND artist_name IS NOT NULL
      AND rank IS NOT NULL),
e AS (SELECT DISTINCT user_id, fetched_at FROM r),
o AS (SELECT user_id, fetched_at, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC) AS n FROM e),
b AS (SELECT r.user_id, o.n, r.artist_id, min(r.rank) AS rank FROM r JOIN o USING (user_id, fetched_at)
      WHERE o.n <= 2 GROUP BY 1, 2, 3),
s AS (SELECT x.artist_id, y.rank - x.rank AS shift FROM b x JOIN b y
      ON x.user_id = y.user_id AND x.artist_id = y.artist_id AND x.n = 1 AND y.n = 2)
SELECT artist_id, count(*) AS listeners_compared, avg(shift) AS mean_shift,
       count(*) FILTER (WHERE shift > 0) AS moved_up, count(*) FILTER (WHERE shift = 0) AS unchanged,
       count(*) FILTER (WHERE shift < 0) AS moved_down
FROM s GROUP BY artist_id"""
