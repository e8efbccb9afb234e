"""Mentions and the listener leaderboard kept current from the artist-list
stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklens.functions import artist_id, valid_playcount
from ranklens.operators.ranking import ranked_top_k
from ranklens.plans import popularity as _popularity
from ranklens.sources.states import KeyedTable
from ranklens.streaming.common import LiveResult, export_stream, replace_by_key, run


def _artist_rows(stream: DataFrame) -> DataFrame:
    return stream.select("user_id", artist_id("artist_name").alias("artist_id"),
                         valid_playcount("playcount").alias("plays")).where(F.col("artist_id").isNotNull())


def start_artist_mentions(spark: SparkSession, folder: str, root: str, trigger: dict | None = None) -> LiveResult:
    """Keeps the rows per artist current; see ``run`` for ``trigger``."""
    table = KeyedTable(spark, f"{root}/mentions", "artist_id")
    counts = _artist_rows(export_stream(spark, folder, "top_artists")).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("mentions"))
    query = run(counts, replace_by_key(table, ["artist_id"]), f"{root}/_checkpoints/mentions", trigger)
    return LiveResult([query], table.read)


def stream_artist_mentions(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Rows per artist over everything that has arrived so far."""
    return start_artist_mentions(spark, folder, root).finish()


def leaderboard_from_state(plays: DataFrame, listeners: DataFrame, k: int = 20) -> DataFrame:
    """The listener leaderboard from per-artist plays and listener counts."""
    per = listeners.join(plays, "artist_id", "left").select("artist_id", "listeners", "plays")
    total = plays.agg(F.sum("plays").alias("_total"))
    measures = [F.desc("listeners"), F.desc_nulls_last("plays")]
    top = ranked_top_k(per, measures + [F.asc("artist_id")], measures, k)
    return top.crossJoin(F.broadcast(total)).select(
        "ranking", "artist_id", "listeners",
        (F.try_divide(F.col("plays").cast("double"), F.col("_total").cast("double")) * 100).cast("double").alias("participation_percentage"))


def start_artist_leaderboard(spark: SparkSession, folder: str, root: str, k: int = 20,
                             trigger: dict | None = None) -> LiveResult:
    """Keeps the top-k artists by distinct listeners, then plays, current.

    Two stateful queries share the source: per-artist plays (a running sum,
    repeats included; one row per artist seen) and per-artist listeners (a
    streaming de-duplication of (artist, user) followed by a count). The
    leaderboard is computed from both tables whenever it is read, so it never
    lags behind either."""
    plays_table = KeyedTable(spark, f"{root}/plays", "artist_id")
    listeners_table = KeyedTable(spark, f"{root}/listeners", "artist_id")
    rows = _artist_rows(export_stream(spark, folder, "top_artists"))
    plays = rows.groupBy("artist_id").agg(F.sum(F.col("plays").cast("decimal(20,0)")).alias("plays"))
    listeners = (rows.where(F.col("user_id").isNotNull()).dropDuplicates(["artist_id", "user_id"])
                 .groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners")))
    queries = [run(plays, replace_by_key(plays_table, ["artist_id"]), f"{root}/_checkpoints/plays", trigger),
               run(listeners, replace_by_key(listeners_table, ["artist_id"]), f"{root}/_checkpoints/listeners", trigger)]
    return LiveResult(queries, lambda: _board(plays_table.read(), listeners_table.read(), k))


def stream_artist_leaderboard(spark: SparkSession, folder: str, root: str, k: int = 20) -> DataFrame:
    """The leaderboard over everything that has arrived so far."""
    return start_artist_leaderboard(spark, folder, root, k).finish()


def _board(plays: DataFrame | None, listeners: DataFrame | None, k: int) -> DataFrame | None:
    """Artists seen in the plays table; those without a counted listener have 0."""
    if plays is None:
        return None
    if listeners is None:
        counted = plays.select("artist_id", F.lit(0).cast("bigint").alias("listeners"))
    else:
        counted = plays.select("artist_id").join(listeners, "artist_id", "left").select(
            "artist_id", F.coalesce(F.col("listeners"), F.lit(0)).cast("bigint").alias("listeners"))
    return leaderboard_from_state(plays, counted, k)


# Once the whole table has been read, the streams equal the batch results.
STREAM_ARTIST_MENTIONS_SQL = _popularity.ARTIST_MENTIONS_SQL
STREAM_ARTIST_LEADERBOARD_SQL = _popularity.TOP_ARTISTS_BY_LISTENERS_SQL
