"""Listeners whose play counts contradict one another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.functions import artist_id
from ranklens.plans.upserts import (
    LATEST_LISTS_UPSERT_SQL,
    LISTENER_PROFILE_UPSERT_SQL,
    list_rows,
    merge_latest_lists,
    merge_listener_profiles,
)
from ranklens.plans.warehouse import WAREHOUSE_SQL, _norm_sql, exported_facts
from ranklens.sources.raw import RawTables

#: Wide enough for sums of 64-bit play counts.
_SUM = "decimal(38,0)"


def play_count_reconciliation(raw: RawTables) -> DataFrame:
    """``check, user_id, artist_id, part_plays, whole_plays`` for every sum that exceeds its whole.

    Within each listener's newest lists, the tracks and the albums of an artist
    may not have more plays than the artist, nor all artists more than the
    profile's total. An item listed twice counts once, with its greatest play
    count. Where either side is missing there is nothing to compare."""
    newest = merge_latest_lists(None, list_rows(raw))
    rows = newest.where("kind = 'artist'").select("user_id", artist_id("artist_name").alias("artist_id"), "playcount")
    artists = rows.where("artist_id is not null and playcount is not null").groupBy("user_id", "artist_id").agg(
        F.max("playcount").alias("whole_plays"))
    found = []
    for kind in ("track", "album"):
        title = f"{kind}_name"
        items = newest.where(F.col("kind") == kind).withColumnRenamed("item_name", title).withColumn(
            "playcount", F.col("playcount").cast("string"))
        facts = exported_facts(items, title, kind, owners=raw.table(f"top_{kind}s"))
        known = facts.where(F.col(f"{kind}_id").isNotNull() & F.col(f"playcount_{kind}").isNotNull())
        once = known.groupBy("user_id", "artist_id", f"{kind}_id").agg(F.max(f"playcount_{kind}").cast(_SUM).alias("plays"))
        sums = once.groupBy("user_id", "artist_id").agg(F.sum("plays").alias("part_plays"))
        found.append(sums.join(artists, ["user_id", "artist_id"]).withColumn("check", F.lit(f"{kind}s_over_artist")))
    profiles = merge_listener_profiles(None, raw.listeners).select("user_id", F.col("total_scrobbles").alias("whole_plays"))
    sums = artists.groupBy("user_id").agg(F.sum(F.col("whole_plays").cast(_SUM)).alias("part_plays"))
    found.append(sums.join(profiles, "user_id").select(
        "*", F.lit("artists_over_profile").alias("check"), F.lit(None).cast("string").alias("artist_id")))
    return reduce(DataFrame.unionByName, found).where("part_plays > whole_plays").select(
        "check", "user_id", "artist_id", F.col("part_plays").cast(_SUM).alias("part_plays"), "whole_plays")


_KEY_SQL = f"sha256(concat_ws('::', {_norm_sql('item_name')}, {_norm_sql('artist_name')}))"

PLAY_COUNT_RECONCILIATION_SQL = WAREHOUSE_SQL + f""",
l AS (SELECT *, sha256({_norm_sql('artist_name')}) AS aid, {_KEY_SQL} AS key FROM ({LATEST_LISTS_UPSERT_SQL}) x),
i AS (SELECT kind, user_id, aid, max(playcount) AS plays
      FROM l LEFT JOIN dim_track t ON kind = 'track' AND t.track_key = key AND t.artist_key = aid
      LEFT JOIN dim_album b ON kind = 'album' AND b.album_key = key AND b.artist_key = aid
      WHERE aid IS NOT NULL AND playcount IS NOT NULL AND (kind = 'artist' OR track_id IS NOT NULL OR album_id IS NOT NULL)
      GROUP BY kind, user_id, aid, CASE WHEN kind <> 'artist' THEN key END),
s AS (SELECT kind, user_id, aid, sum(plays) AS plays FROM i GROUP BY kind, user_id, aid),
a AS (SELECT * FROM s WHERE kind = 'artist'),
p AS (SELECT user_id, sum(plays) AS plays FROM a GROUP BY user_id)
SELECT s.kind || 's_over_artist' AS "check", s.user_id, s.aid AS artist_id, s.plays AS part_plays, a.plays AS whole_plays
FROM s JOIN a ON s.user_id = a.user_id AND s.aid = a.aid WHERE s.kind <> 'artist' AND s.plays > a.plays
UNION ALL
SELECT 'artists_over_profile', p.user_id, NULL, p.plays, u.total_scrobbles
FROM p JOIN ({LISTENER_PROFILE_UPSERT_SQL}) u ON u.user_id = p.user_id WHERE p.plays > u.total_scrobbles"""
