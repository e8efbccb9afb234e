"""Popularity and distribution of artists, tracks and albums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.operators.distribution import cumulative_head, frequency, summary_stats
from ranklens.operators.ranking import leaderboard
from ranklens.plans.warehouse import WAREHOUSE_SQL, Warehouse


def top_artists_by_listeners(w: Warehouse, k: int = 20) -> DataFrame:
    """Top-k artists by distinct listeners, then plays, with their share of
    all plays of identified artists."""
    return leaderboard(w.fact_artists, "artist_id", "playcount_artist", k)


def top_tracks_by_listeners(w: Warehouse, k: int = 20) -> DataFrame:
    """Top-k tracks by distinct listeners, then plays (output id: song_id)."""
    return leaderboard(w.fact_tracks, "track_id", "playcount_track", k, item_out="song_id")


def top_albums_by_listeners(w: Warehouse, k: int = 20) -> DataFrame:
    """Top-k albums by distinct listeners, then plays."""
    return leaderboard(w.fact_albums, "album_id", "playcount_album", k)


def favourite_artist_counts(w: Warehouse) -> DataFrame:
    """Rank-1 rows per artist (rows, not users), most frequent first."""
    freq = frequency(w.fact_artists, "artist_id", "frequency", where=F.col("rank") == 1)
    return freq.orderBy(F.desc("frequency"), F.asc("artist_id"))


def artist_mentions(w: Warehouse) -> DataFrame:
    """Rows per artist in the artist lists; repeats and snapshots count."""
    return frequency(w.fact_artists, "artist_id", "mentions").orderBy(F.desc("mentions"), F.asc("artist_id"))


def artist_mention_stats(w: Warehouse) -> DataFrame:
    """Mean, exact (interpolated) median and sample deviation of mentions."""
    return summary_stats(frequency(w.fact_artists, "artist_id", "mentions"), "mentions", median="exact")


def long_tail_head(w: Warehouse, cutoff: float = 0.8) -> DataFrame:
    """The most-mentioned artists whose cumulative share of mentions stays
    within ``cutoff``, with that share x 100 (ties share it)."""
    head = cumulative_head(frequency(w.fact_artists, "artist_id", "mentions"), "artist_id", "mentions", cutoff)
    return head.orderBy("mentions_percentage", "artist_id")


def long_tail_head_share(w: Warehouse, cutoff: float = 0.8) -> DataFrame:
    """Head artists as a percentage of all listed artists; 0 with none."""
    mentions = frequency(w.fact_artists, "artist_id", "mentions")
    head = cumulative_head(mentions, "artist_id", "mentions", cutoff).agg(F.count(F.lit(1)).alias("_head"))
    artists = mentions.agg(F.count(F.lit(1)).alias("_all"))
    return head.crossJoin(artists).select(
        F.coalesce(F.try_divide(F.col("_head"), F.col("_all")) * 100, F.lit(0.0)).cast("double").alias("value")
    )


def _leaderboard_sql(fact: str, item: str, plays: str, out: str, k: int = 20) -> str:
    # RANK written as 1 + a count of strictly better items.
    return WAREHOUSE_SQL + f""",
per AS (SELECT {item} AS id, count(DISTINCT user_id) AS listeners, sum({plays}) AS plays
        FROM {fact} WHERE {item} IS NOT NULL GROUP BY {item}),
tot AS (SELECT sum(plays) AS total FROM per)
SELECT CAST(1 + (SELECT count(*) FROM per q WHERE q.listeners > p.listeners
                 OR (q.listeners = p.listeners AND p.plays IS NOT NULL AND q.plays > p.plays)
                 OR (q.listeners = p.listeners AND p.plays IS NULL AND q.plays IS NOT NULL)) AS INTEGER) AS ranking,
       p.id AS {out}, p.listeners,
       CAST(p.plays AS DOUBLE) / NULLIF(CAST(tot.total AS DOUBLE), 0) * 100 AS participation_percentage
FROM per p, tot
ORDER BY p.listeners DESC, p.plays DESC NULLS LAST, p.id LIMIT {k}"""


TOP_ARTISTS_BY_LISTENERS_SQL = _leaderboard_sql("fact_artists", "artist_id", "playcount_artist", "artist_id")
TOP_TRACKS_BY_LISTENERS_SQL = _leaderboard_sql("fact_tracks", "track_id", "playcount_track", "song_id")
TOP_ALBUMS_BY_LISTENERS_SQL = _leaderboard_sql("fact_albums", "album_id", "playcount_album", "album_id")

FAVOURITE_ARTIST_COUNTS_SQL = WAREHOUSE_SQL + """
SELECT artist_id, count(*) AS frequency FROM fact_artists
WHERE rank = 1 AND artist_id IS NOT NULL GROUP BY artist_id"""

ARTIST_MENTIONS_SQL = WAREHOUSE_SQL + """
SELECT artist_id, count(*) AS mentions FROM fact_artists WHERE artist_id IS NOT NULL GROUP BY artist_id"""

ARTIST_MENTION_STATS_SQL = WAREHOUSE_SQL + """,
m AS (SELECT count(*) AS mentions FROM fact_artists WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT avg(mentions) AS average, quantile_cont(mentions, 0.5) AS median, stddev_samp(mentions) AS standard_deviation
FROM m"""

_HEAD_SQL = """,
m AS (SELECT artist_id, count(*) AS mentions FROM fact_artists WHERE artist_id IS NOT NULL GROUP BY artist_id),
t AS (SELECT sum(mentions) AS total FROM m),
c AS (SELECT a.artist_id, (SELECT sum(b.mentions) FROM m b WHERE b.mentions >= a.mentions) AS cum FROM m a),
head AS (SELECT c.artist_id, CAST(c.cum AS DOUBLE) / CAST(t.total AS DOUBLE) AS share FROM c, t
         WHERE CAST(c.cum AS DOUBLE) / CAST(t.total AS DOUBLE) <= 0.8)
"""

LONG_TAIL_HEAD_SQL = WAREHOUSE_SQL + _HEAD_SQL + "SELECT artist_id, share * 100 AS mentions_percentage FROM head"

LONG_TAIL_HEAD_SHARE_SQL = WAREHOUSE_SQL + _HEAD_SQL + """
SELECT coalesce(CAST((SELECT count(*) FROM head) AS DOUBLE) / NULLIF((SELECT count(*) FROM m), 0) * 100, 0.0) AS value"""
