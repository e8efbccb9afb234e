"""Per-user counts, shared list prefixes, loyalty and co-occurring artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.operators.distribution import summary_stats
from ranklens.operators.lists import (
    baskets,
    restrict_to_top_items,
    shared_prefixes,
    top_combinations_exact,
    top_pairs,
    uniform_prefix_users,
)
from ranklens.operators.profile import distinct_items_per_user as _distinct_items
from ranklens.operators.profile import items_per_user as _items_per_user
from ranklens.plans.warehouse import WAREHOUSE_SQL, Warehouse


def identified_lists(w: Warehouse) -> list[tuple[str, DataFrame, str]]:
    """(kind, fact, id column) for the three lists; rows count when the id is
    not NULL."""
    return [("artist", w.fact_artists, "artist_id"), ("track", w.fact_tracks, "track_id"),
            ("album", w.fact_albums, "album_id")]


def items_per_user(w: Warehouse) -> DataFrame:
    """Identified list rows per user over the three lists, fewest first."""
    return _items_per_user(identified_lists(w)).orderBy("total_items", F.asc_nulls_last("user_id"))


def items_per_user_stats(w: Warehouse) -> DataFrame:
    """Mean, discrete median and sample deviation of items per user."""
    return summary_stats(_items_per_user(identified_lists(w)), "total_items", median="discrete")


def distinct_items_per_user(w: Warehouse) -> DataFrame:
    """Distinct artists, tracks and albums for every listener dimension row."""
    out = _distinct_items(w.dim_user.select("user_id"), identified_lists(w),
                          ["amount_artists", "amount_tracks", "amount_albums"])
    return out.orderBy(F.asc_nulls_last("user_id"))


def catalog_distinct_totals(w: Warehouse) -> DataFrame:
    """Distinct identified artists, tracks and albums in their own lists."""
    a = w.fact_artists.agg(F.countDistinct("artist_id").alias("artists"))
    t = w.fact_tracks.agg(F.countDistinct("track_id").alias("songs"))
    b = w.fact_albums.agg(F.countDistinct("album_id").alias("albums"))
    return a.crossJoin(t).crossJoin(b)


def shared_top3_artist_lists(w: Warehouse, k: int = 10) -> DataFrame:
    return shared_prefixes(w.fact_artists, "artist_id", 3, k)


def shared_top3_album_lists(w: Warehouse, k: int = 10) -> DataFrame:
    return shared_prefixes(w.fact_albums, "album_id", 3, k)


def shared_top3_track_lists(w: Warehouse, k: int = 10) -> DataFrame:
    """Rows without a track id are removed before the prefixes are built."""
    return shared_prefixes(w.fact_tracks, "track_id", 3, k, drop_null_items=True)


def loyal_listeners(w: Warehouse, depth: int = 5) -> DataFrame:
    """Per artist, users whose top ``depth`` tracks are all by that artist."""
    return uniform_prefix_users(w.track_artists, "artist_id", depth).orderBy(
        F.desc("loyal_user_count"), F.asc("artist_id"))


def loyal_listeners_total(w: Warehouse, depth: int = 5) -> DataFrame:
    """Total loyal users over all artists; 0 when there are none."""
    return uniform_prefix_users(w.track_artists, "artist_id", depth).agg(
        F.coalesce(F.sum("loyal_user_count"), F.lit(0)).cast("bigint").alias("value"))


def artist_pairs(w: Warehouse, k: int = 50) -> DataFrame:
    """The k unordered artist pairs listed together by the most users."""
    return top_pairs(baskets(w.fact_artists, "artist_id"), k)


def artist_trios(w: Warehouse, k: int = 20, candidates: int | None = 100) -> DataFrame:
    """The k unordered trios among the ``candidates`` most-mentioned artists
    (rows with a user and an artist; ties at the cut by id) listed together
    by the most users.  ``candidates=None`` counts trios of all artists.

    Within that set the exact top k is found by bounding it from the trios of
    the 40 artists with the most listeners first (see
    :func:`top_combinations_exact`)."""
    rows = baskets(w.fact_artists, "artist_id")
    if candidates is not None:
        mentioned = w.fact_artists.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull())
        rows = restrict_to_top_items(rows, mentioned, "artist_id", candidates)
    return top_combinations_exact(rows, 3, k, ["artist_1", "artist_2", "artist_3"], candidates=40)


_IDENTIFIED_SQL = """,
ident AS (SELECT user_id, artist_id AS item FROM fact_artists WHERE artist_id IS NOT NULL
          UNION ALL SELECT user_id, track_id FROM fact_tracks WHERE track_id IS NOT NULL
          UNION ALL SELECT user_id, album_id FROM fact_albums WHERE album_id IS NOT NULL),
ipu AS (SELECT user_id, count(*) AS total_items FROM ident GROUP BY user_id)
"""

ITEMS_PER_USER_SQL = WAREHOUSE_SQL + _IDENTIFIED_SQL + "SELECT user_id, total_items FROM ipu"

# Discrete median: the smallest value with at least half of the values at or below it.
ITEMS_PER_USER_STATS_SQL = WAREHOUSE_SQL + _IDENTIFIED_SQL + """
SELECT (SELECT avg(total_items) FROM ipu) AS average,
       (SELECT CAST(min(v.total_items) AS DOUBLE) FROM ipu v
         WHERE (SELECT count(*) FROM ipu w WHERE w.total_items <= v.total_items) * 2 >= (SELECT count(*) FROM ipu))
         AS median,
       (SELECT stddev_samp(total_items) FROM ipu) AS standard_deviation"""

DISTINCT_ITEMS_PER_USER_SQL = WAREHOUSE_SQL + """
SELECT u.user_id,
  (SELECT count(DISTINCT artist_id) FROM fact_artists f WHERE f.user_id = u.user_id) AS amount_artists,
  (SELECT count(DISTINCT track_id) FROM fact_tracks f WHERE f.user_id = u.user_id) AS amount_tracks,
  (SELECT count(DISTINCT album_id) FROM fact_albums f WHERE f.user_id = u.user_id) AS amount_albums
FROM dim_user u"""

CATALOG_DISTINCT_TOTALS_SQL = WAREHOUSE_SQL + """
SELECT (SELECT count(DISTINCT artist_id) FROM fact_artists) AS artists,
       (SELECT count(DISTINCT track_id) FROM fact_tracks) AS songs,
       (SELECT count(DISTINCT album_id) FROM fact_albums) AS albums"""


def _shared_sql(fact: str, item: str, drop_null: bool) -> str:
    where = f"AND {item} IS NOT NULL" if drop_null else ""
    return WAREHOUSE_SQL + f""",
r AS (SELECT user_id, rank, {item} AS id FROM {fact} WHERE rank <= 3 {where}),
u AS (SELECT DISTINCT user_id FROM r),
s AS (SELECT u.user_id,
        (SELECT max(id) FROM r WHERE r.user_id IS NOT DISTINCT FROM u.user_id AND r.rank = 1) AS s1,
        (SELECT max(id) FROM r WHERE r.user_id IS NOT DISTINCT FROM u.user_id AND r.rank = 2) AS s2,
        (SELECT max(id) FROM r WHERE r.user_id IS NOT DISTINCT FROM u.user_id AND r.rank = 3) AS s3 FROM u),
g AS (SELECT s1, s2, s3, count(*) AS total_users FROM s GROUP BY s1, s2, s3 HAVING count(*) >= 2)
SELECT s1 AS {item}_1, s2 AS {item}_2, s3 AS {item}_3, total_users,
       CAST(1 + (SELECT count(*) FROM g h WHERE h.total_users > g.total_users) AS INTEGER) AS ranking_triple
FROM g ORDER BY total_users DESC, s1 NULLS LAST, s2 NULLS LAST, s3 NULLS LAST LIMIT 10"""


SHARED_TOP3_ARTIST_LISTS_SQL = _shared_sql("fact_artists", "artist_id", False)
SHARED_TOP3_ALBUM_LISTS_SQL = _shared_sql("fact_albums", "album_id", False)
SHARED_TOP3_TRACK_LISTS_SQL = _shared_sql("fact_tracks", "track_id", True)

_LOYAL_SQL = """,
r AS (SELECT user_id, artist_id FROM fact_tracks WHERE artist_id IS NOT NULL AND rank <= 5),
loyal AS (SELECT user_id, min(artist_id) AS artist_id FROM r GROUP BY user_id
          HAVING count(*) = 5 AND count(DISTINCT artist_id) = 1),
per AS (SELECT artist_id, count(*) AS loyal_user_count FROM loyal GROUP BY artist_id)
"""

LOYAL_LISTENERS_SQL = WAREHOUSE_SQL + _LOYAL_SQL + "SELECT artist_id, loyal_user_count FROM per"
LOYAL_LISTENERS_TOTAL_SQL = WAREHOUSE_SQL + _LOYAL_SQL + \
    "SELECT CAST(coalesce(sum(loyal_user_count), 0) AS BIGINT) AS value FROM per"

# Pairs by self-join on the user, as a check of the join-based operator.
ARTIST_PAIRS_SQL = WAREHOUSE_SQL + """,
b AS (SELECT DISTINCT user_id, artist_id FROM fact_artists WHERE user_id IS NOT NULL AND artist_id IS NOT NULL),
p AS (SELECT x.artist_id AS artist_1, y.artist_id AS artist_2, count(*) AS total_users
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.artist_id < y.artist_id GROUP BY 1, 2)
SELECT CAST(rank() OVER (ORDER BY total_users DESC) AS INTEGER) AS ranking, artist_1, artist_2, total_users
FROM p ORDER BY total_users DESC, artist_1, artist_2 LIMIT 50"""

ARTIST_TRIOS_SQL = WAREHOUSE_SQL + """,
m AS (SELECT artist_id, count(*) AS n FROM fact_artists WHERE user_id IS NOT NULL AND artist_id IS NOT NULL
      GROUP BY artist_id ORDER BY n DESC, artist_id LIMIT 100),
b AS (SELECT DISTINCT user_id, artist_id FROM fact_artists
      WHERE user_id IS NOT NULL AND artist_id IN (SELECT artist_id FROM m)),
t AS (SELECT x.artist_id AS artist_1, y.artist_id AS artist_2, z.artist_id AS artist_3, count(*) AS total_users
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.artist_id < y.artist_id
               JOIN b z ON y.user_id = z.user_id AND y.artist_id < z.artist_id GROUP BY 1, 2, 3)
SELECT CAST(rank() OVER (ORDER BY total_users DESC) AS INTEGER) AS ranking, artist_1, artist_2, artist_3, total_users
FROM t ORDER BY total_users DESC, artist_1, artist_2, artist_3 LIMIT 20"""
