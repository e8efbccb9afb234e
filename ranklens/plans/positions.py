"""Position-based and cohort analyses.

These questions are described by their names and result tables; the exact
rules below are this library's reading of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.operators.lists import same_item_at_top_two
from ranklens.operators.ranking import ranked_top_k, reciprocal_rank_leaders
from ranklens.plans.warehouse import WAREHOUSE_SQL, Warehouse


def average_artist_position(w: Warehouse) -> DataFrame:
    """Mean rank of each artist over the rows that list it with a rank."""
    rows = w.fact_artists.where(F.col("artist_id").isNotNull() & F.col("rank").isNotNull())
    return rows.groupBy("artist_id").agg(F.avg("rank").cast("double").alias("average"))


def global_top5_reciprocal_rank(w: Warehouse, k: int = 5) -> DataFrame:
    """Artists with the highest sum of 1/rank, numbered 1..k, each with its
    count of rank-1 rows."""
    return reciprocal_rank_leaders(w.fact_artists, "artist_id", "rank", k)


def top5_favourite_share(w: Warehouse, k: int = 5) -> DataFrame:
    """Percentage of users with a rank-1 artist whose rank-1 artist is among
    the global top k; NULL with no such users."""
    firsts = w.fact_artists.where(
        (F.col("rank") == 1) & F.col("artist_id").isNotNull() & F.col("user_id").isNotNull()
    )
    leaders = F.broadcast(global_top5_reciprocal_rank(w, k).select(F.col("artist_id").alias("_leader")))
    flagged = firsts.join(leaders, firsts["artist_id"] == leaders["_leader"], "left")
    per_user = flagged.groupBy("user_id").agg(F.max(F.col("_leader").isNotNull().cast("int")).alias("_hit"))
    return per_user.agg(
        (F.try_divide(F.sum("_hit"), F.count(F.lit(1))) * 100).cast("double").alias("value")
    )


def same_artist_top_two_tracks(w: Warehouse) -> DataFrame:
    """Per artist, users whose rank-1 and rank-2 tracks are both by it."""
    return same_item_at_top_two(w.track_artists, "artist_id", equal=True)


def top_two_artist_pairs(w: Warehouse) -> DataFrame:
    """Users per ordered (first, second) favourite artist pair."""
    return same_item_at_top_two(w.fact_artists, "artist_id", equal=False)


def heavy_listener_favourites(w: Warehouse, more_than: int = 40, k: int | None = None) -> DataFrame:
    """Rank-1 artists of users with more than ``more_than`` distinct tracks,
    numbered by how many such users pick them (then id); no cut unless ``k``."""
    cohort = (
        w.fact_tracks.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
        .groupBy("user_id")
        .agg(F.countDistinct("track_id").alias("_tracks"))
        .where(F.col("_tracks") > more_than)
        .select("user_id")
    )
    firsts = w.fact_artists.where((F.col("rank") == 1) & F.col("artist_id").isNotNull())
    picks = firsts.join(cohort, "user_id", "left_semi").groupBy("artist_id").agg(
        F.countDistinct("user_id").alias("users"))
    order = [F.desc("users"), F.asc("artist_id")]
    return ranked_top_k(picks, order, order, k, method="row_number").select("ranking", "artist_id", "users")


AVERAGE_ARTIST_POSITION_SQL = WAREHOUSE_SQL + """
SELECT artist_id, avg(rank) AS average FROM fact_artists
WHERE artist_id IS NOT NULL AND rank IS NOT NULL GROUP BY artist_id"""

# Reciprocal ranks in units of 1e-12, rounded half away from zero.
_TOP5_SQL = """,
sc AS (SELECT artist_id,
              sum(CASE WHEN rank IS NULL OR rank = 0 THEN NULL
                       ELSE sign(rank) * ((2000000000000 + abs(CAST(rank AS BIGINT))) // (2 * abs(CAST(rank AS BIGINT)))) END)
                AS score,
              count(*) FILTER (WHERE rank = 1) AS users
       FROM fact_artists WHERE artist_id IS NOT NULL GROUP BY artist_id),
top5 AS (SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, artist_id) AS INTEGER) AS ranking,
                artist_id, users FROM sc ORDER BY score DESC NULLS LAST, artist_id LIMIT 5)
"""

GLOBAL_TOP5_RECIPROCAL_RANK_SQL = WAREHOUSE_SQL + _TOP5_SQL + "SELECT ranking, artist_id, users FROM top5"

TOP5_FAVOURITE_SHARE_SQL = WAREHOUSE_SQL + _TOP5_SQL + """,
pop AS (SELECT DISTINCT user_id FROM fact_artists WHERE rank = 1 AND artist_id IS NOT NULL AND user_id IS NOT NULL),
hit AS (SELECT DISTINCT user_id FROM fact_artists WHERE rank = 1 AND user_id IS NOT NULL
        AND artist_id IN (SELECT artist_id FROM top5))
SELECT CAST((SELECT count(*) FROM hit) AS DOUBLE) / NULLIF((SELECT count(*) FROM pop), 0) * 100 AS value"""


def _slots_sql(fact: str) -> str:
    return f""",
r AS (SELECT user_id, rank, artist_id FROM {fact} WHERE artist_id IS NOT NULL AND rank IN (1, 2)),
s AS (SELECT user_id, max(CASE WHEN rank = 1 THEN artist_id END) AS s1,
             max(CASE WHEN rank = 2 THEN artist_id END) AS s2 FROM r GROUP BY user_id)
"""


SAME_ARTIST_TOP_TWO_TRACKS_SQL = WAREHOUSE_SQL + _slots_sql("fact_tracks") + """
SELECT s1 AS id_artist_position_1, s2 AS id_artist_position_2, count(*) AS users FROM s
WHERE s1 = s2 GROUP BY s1, s2"""

TOP_TWO_ARTIST_PAIRS_SQL = WAREHOUSE_SQL + _slots_sql("fact_artists") + """
SELECT s1 AS id_artist_position_1, s2 AS id_artist_position_2, count(*) AS users FROM s
WHERE s1 IS NOT NULL AND s2 IS NOT NULL GROUP BY s1, s2"""

HEAVY_LISTENER_FAVOURITES_SQL = WAREHOUSE_SQL + """,
cohort AS (SELECT user_id FROM fact_tracks WHERE user_id IS NOT NULL AND track_id IS NOT NULL
           GROUP BY user_id HAVING count(DISTINCT track_id) > 40),
picks AS (SELECT artist_id, count(DISTINCT user_id) AS users FROM fact_artists
          WHERE rank = 1 AND artist_id IS NOT NULL AND user_id IN (SELECT user_id FROM cohort) GROUP BY artist_id)
SELECT CAST(row_number() OVER (ORDER BY users DESC, artist_id) AS INTEGER) AS ranking, artist_id, users FROM picks"""
