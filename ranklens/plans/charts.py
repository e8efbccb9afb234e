"""Artist charts over calendar weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklens.functions import artist_id, utc_day, valid_playcount
from ranklens.plans.warehouse import WAREHOUSE_SQL, _norm_sql, _playcount_sql
from ranklens.sources.raw import RawTables


def weekly_artist_chart(raw: RawTables, k: int = 20) -> DataFrame:
    """The ``k`` artists with the most listeners of every week, each with its history on the charts.

    A week runs from Monday to Sunday in UTC and holds the list rows exported
    in it, late ones too; rows without an export time belong to none. Positions
    and ties follow the top-artists leaderboard. Output: week, position,
    artist_id, listeners, previous_position (in the calendar week directly
    before), peak_position and weeks_on_chart (both up to this week)."""
    day = utc_day("fetched_at")
    rows = raw.top_artists.where(F.col("fetched_at").isNotNull() & F.col("artist_name").isNotNull()).select(
        F.date_sub(day, F.weekday(day)).alias("week"), artist_id("artist_name").alias("artist_id"), "user_id",
        valid_playcount("playcount").cast("decimal(20,0)").alias("plays"))
    totals = rows.groupBy("week", "artist_id").agg(F.countDistinct("user_id").alias("listeners"), F.sum("plays").alias("plays"))
    measures = [F.desc("listeners"), F.desc_nulls_last("plays")]
    # Each task first cuts its own artists to k a week, so no week meets whole in one place.
    place = F.row_number().over(Window.partitionBy("week").orderBy(*measures, "artist_id"))
    charted = totals.withColumn("_place", place).where(F.col("_place") <= k)
    charted = charted.withColumn("position", F.rank().over(Window.partitionBy("week").orderBy(*measures)))
    history = Window.partitionBy("artist_id").orderBy("week")
    directly = F.lag("week").over(history) == F.date_sub("week", 7)
    return charted.select(
        "week", "position", "artist_id", "listeners",
        F.when(directly, F.lag("position").over(history)).alias("previous_position"),
        F.min("position").over(history).alias("peak_position"), F.count(F.lit(1)).over(history).alias("weeks_on_chart"))


WEEKLY_ARTIST_CHART_SQL = WAREHOUSE_SQL + f""",
r AS (SELECT CAST(date_trunc('week', fetched_at) AS DATE) AS week, sha256({_norm_sql('artist_name')}) AS artist_id, user_id,
             {_playcount_sql('playcount')} AS plays
      FROM top_artists WHERE fetched_at IS NOT NULL AND artist_name IS NOT NULL),
t AS (SELECT week, artist_id, count(DISTINCT user_id) AS listeners, sum(plays) AS plays FROM r GROUP BY 1, 2),
c AS (SELECT *, CAST(rank() OVER (PARTITION BY week ORDER BY listeners DESC, plays DESC NULLS LAST) AS INTEGER) AS position FROM t
      QUALIFY row_number() OVER (PARTITION BY week ORDER BY listeners DESC, plays DESC NULLS LAST, artist_id) <= 20)
SELECT c.week, c.position, c.artist_id, c.listeners, before.position AS previous_position,
       (SELECT min(x.position) FROM c x WHERE x.artist_id = c.artist_id AND x.week <= c.week) AS peak_position,
       (SELECT count(*) FROM c x WHERE x.artist_id = c.artist_id AND x.week <= c.week) AS weeks_on_chart
FROM c LEFT JOIN c before ON before.artist_id = c.artist_id AND before.week = c.week - 7"""
