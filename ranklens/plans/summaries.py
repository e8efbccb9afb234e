"""A personal summary for every listener: favourites, rarest artist and how mainstream their taste is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.operators.ranking import global_row_number
from ranklens.plans.clean_lists import CLEAN_LISTS_BUILD_SQL, build_clean_lists
from ranklens.plans.publish import (
    ALBUM_NAME_CHARS,
    ARTIST_NAME_CHARS,
    SONG_NAME_CHARS,
    album_name_lookup,
    artist_name_lookup,
    song_name_lookup,
)
from ranklens.plans.warehouse import Warehouse, results_sql
from ranklens.sources.raw import RawTables
from ranklens.sources.store import TableStore


def artist_tastes(lists: DataFrame) -> DataFrame:
    """``user_id, artists, rarest, mean_audience`` from clean lists.

    An artist's audience is the number of listeners who list it. ``rarest`` is
    the id of the artist with the smallest one, ties to the better position."""
    listed = lists.where("kind = 'artist'").select("user_id", "position", "item_id")
    audience = listed.groupBy("item_id").agg(F.count("*").alias("audience"))
    return listed.join(audience, "item_id").groupBy("user_id").agg(
        F.count("*").alias("artists"),
        F.min(F.struct("audience", "position", "item_id"))["item_id"].alias("rarest"),
        (F.sum("audience") / F.count("*")).alias("mean_audience"))


def listener_summaries(raw: RawTables, store: TableStore) -> DataFrame:
    """One row for every listener with a clean list of any kind.

    ``mainstream_pct`` is the percentage of listeners whose artists have
    smaller audiences on average. Listeners without an artist list have NULL in
    all columns that come from it. The clean lists and tastes are kept in
    ``store``."""
    lists, w = build_clean_lists(raw, store), Warehouse.from_raw(raw)
    store.write(artist_tastes(lists), "tastes")
    tastes = store.read("tastes")
    numbered = global_row_number(tastes.select("mean_audience", "user_id"), [F.asc("mean_audience"), F.asc("user_id")], "number")
    below = numbered.groupBy("mean_audience").agg((F.min("number") - 1).alias("below"))
    tastes = tastes.join(below, "mean_audience").withColumn("mainstream_pct", F.lit(100.0) * F.col("below") / F.lit(tastes.count()))
    names = {"artist": artist_name_lookup(w), "track": song_name_lookup(w), "album": album_name_lookup(w)}
    first = lists.where("position = 1")
    found = lists.select("user_id").distinct().join(tastes, "user_id", "left")
    for kind, lookup in names.items():
        favourite = first.where(F.col("kind") == kind).join(lookup, first["item_id"] == lookup["id"])
        found = found.join(favourite.select("user_id", F.col("name").alias(f"top_{kind}")), "user_id", "left")
    rarest = names["artist"].select(F.col("id").alias("rarest"), F.col("name").alias("rarest_artist"))
    return found.join(rarest, "rarest", "left").select(
        "user_id", "top_artist", "top_track", "top_album", "artists", "rarest_artist", "mean_audience", "mainstream_pct")


LISTENER_SUMMARIES_SQL = results_sql([("lists", CLEAN_LISTS_BUILD_SQL)], f"""
, l AS (SELECT user_id, position, item_id, count(*) OVER (PARTITION BY item_id) AS audience FROM lists WHERE kind = 'artist'),
t AS (SELECT user_id, count(*) AS artists, arg_min(item_id, (audience, position)) AS rarest, sum(audience) / count(*) AS mean_audience
      FROM l GROUP BY user_id),
p AS (SELECT *, (rank() OVER (ORDER BY mean_audience) - 1) * 100.0 / count(*) OVER () AS mainstream_pct FROM t),
f AS (SELECT user_id,
             max(substring(a.artist_name, 1, {ARTIST_NAME_CHARS})) FILTER (kind = 'artist') AS top_artist,
             max(substring(t.track_name, 1, {SONG_NAME_CHARS})) FILTER (kind = 'track') AS top_track,
             max(substring(b.album_name, 1, {ALBUM_NAME_CHARS})) FILTER (kind = 'album') AS top_album
      FROM lists LEFT JOIN dim_artist a ON a.artist_id = item_id LEFT JOIN dim_track t ON t.track_id = item_id
      LEFT JOIN dim_album b ON b.album_id = item_id WHERE position = 1 GROUP BY user_id)
SELECT f.user_id, top_artist, top_track, top_album, artists, substring(r.artist_name, 1, {ARTIST_NAME_CHARS}) AS rarest_artist,
       mean_audience, CAST(mainstream_pct AS DOUBLE) AS mainstream_pct
FROM f LEFT JOIN p ON p.user_id = f.user_id LEFT JOIN dim_artist r ON r.artist_id = p.rarest""")
