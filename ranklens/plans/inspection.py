"""Profiling views of the warehouse for a person to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklens.operators.ranking import top_by_total
from ranklens.plans.warehouse import WAREHOUSE_SQL, Warehouse
from ranklens.schemas import WAREHOUSE_TABLES


def warehouse_row_counts(w: Warehouse) -> DataFrame:
    """Row count of each of the seven warehouse tables."""
    parts = [w.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
             for t in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_preview(w: Warehouse, n: int = 10) -> DataFrame:
    """The first ``n`` rows of each fact in (user, rank, item, artist, plays)
    order, NULLs last."""
    specs = [("artist", w.fact_artists, "artist_id", "playcount_artist"),
             ("track", w.fact_tracks, "track_id", "playcount_track"),
             ("album", w.fact_albums, "album_id", "playcount_album")]
    parts = []
    for kind, df, item, plays in specs:
        rows = df.select(F.lit(kind).alias("kind"), "user_id", F.col(item).alias("item_id"), "artist_id", "rank",
                         F.col(plays).alias("playcount"))
        parts.append(rows.orderBy(*[F.asc_nulls_last(c) for c in
                                    ("user_id", "rank", "item_id", "artist_id", "playcount")]).limit(n))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def artists_by_total_plays(w: Warehouse, k: int = 10) -> DataFrame:
    return top_by_total(w.fact_artists, "artist_id", "playcount_artist", k)


def tracks_by_total_plays(w: Warehouse, k: int = 10) -> DataFrame:
    return top_by_total(w.fact_tracks, "track_id", "playcount_track", k)


def albums_by_total_plays(w: Warehouse, k: int = 10) -> DataFrame:
    return top_by_total(w.fact_albums, "album_id", "playcount_album", k)


def inspect_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Shows a stored warehouse to a person: row counts, the first facts and the top play totals. Writes nothing.

    Returns the row counts."""
    stored = Warehouse.read(spark, path)
    counts = warehouse_row_counts(stored)
    for view in (counts, fact_preview(stored), artists_by_total_plays(stored), tracks_by_total_plays(stored), albums_by_total_plays(stored)):
        view.show(30, truncate=False)
    return counts


WAREHOUSE_ROW_COUNTS_SQL = WAREHOUSE_SQL + """
SELECT 'dim_artist' AS table_name, count(*) AS row_count FROM dim_artist
UNION ALL SELECT 'dim_track', count(*) FROM dim_track
UNION ALL SELECT 'dim_album', count(*) FROM dim_album
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'fact_artists', count(*) FROM fact_artists
UNION ALL SELECT 'fact_tracks', count(*) FROM fact_tracks
UNION ALL SELECT 'fact_albums', count(*) FROM fact_albums"""

FACT_PREVIEW_SQL = WAREHOUSE_SQL + """
SELECT * FROM (SELECT 'artist' AS kind, user_id, artist_id AS item_id, artist_id, rank, playcount_artist AS playcount
               FROM fact_artists ORDER BY 2 NULLS LAST, 5 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST, 6 NULLS LAST LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'track', user_id, track_id, artist_id, rank, playcount_track FROM fact_tracks
               ORDER BY 2 NULLS LAST, 5 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST, 6 NULLS LAST LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'album', user_id, album_id, artist_id, rank, playcount_album FROM fact_albums
               ORDER BY 2 NULLS LAST, 5 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST, 6 NULLS LAST LIMIT 10)"""


def _by_plays_sql(fact: str, item: str, plays: str) -> str:
    return WAREHOUSE_SQL + f"""
SELECT {item}, CAST(sum({plays}) AS BIGINT) AS total_plays FROM {fact} GROUP BY {item}
ORDER BY total_plays DESC NULLS LAST, {item} NULLS LAST LIMIT 10"""


ARTISTS_BY_TOTAL_PLAYS_SQL = _by_plays_sql("fact_artists", "artist_id", "playcount_artist")
TRACKS_BY_TOTAL_PLAYS_SQL = _by_plays_sql("fact_tracks", "track_id", "playcount_track")
ALBUMS_BY_TOTAL_PLAYS_SQL = _by_plays_sql("fact_albums", "album_id", "playcount_album")
