"""Cross-list comparison and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.operators.distribution import frequency, tail_count
from ranklens.operators.profile import distinct_items_per_user as _distinct
from ranklens.operators.profile import items_per_user as _items
from ranklens.operators.profile import side_by_side
from ranklens.plans import sharing
from ranklens.plans.warehouse import WAREHOUSE_SQL, Warehouse
from ranklens.sources.raw import RawTables
from ranklens.functions import valid_playcount


def cross_list_popularity(w: Warehouse) -> DataFrame:
    """Each artist's rows in track lists and in artist lists, and the absolute
    difference."""
    songs = frequency(w.track_artists, "artist_id", "song_frequency")
    artists = frequency(w.fact_artists, "artist_id", "artist_frequency")
    both = side_by_side(songs, artists, "artist_id")
    return both.withColumn("difference", F.abs(F.col("song_frequency") - F.col("artist_frequency"))).orderBy(
        F.desc("difference"), F.asc("artist_id"))


def diverse_artists(w: Warehouse) -> DataFrame:
    """Distinct listeners (artist lists) and distinct tracks (track lists) per
    artist."""
    listeners = w.fact_artists.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.countDistinct("user_id").alias("listeners"))
    songs = w.fact_tracks.where(F.col("artist_id").isNotNull() & F.col("track_id").isNotNull()).groupBy(
        "artist_id").agg(F.countDistinct("track_id").alias("songs"))
    return side_by_side(listeners, songs, "artist_id").orderBy(
        F.desc("listeners"), F.desc("songs"), F.asc("artist_id"))


def incomplete_users_count(w: Warehouse, min_items: int = 50) -> DataFrame:
    """Listener rows with a NULL attribute or a list of fewer than
    ``min_items`` distinct items."""
    profile = _distinct(w.dim_user, sharing.identified_lists(w), ["amount_artists", "amount_tracks", "amount_albums"])
    issue = (
        F.col("country").isNull()
        | F.col("total_scrobbles").isNull()
        | (F.col("amount_artists") < min_items)
        | (F.col("amount_tracks") < min_items)
        | (F.col("amount_albums") < min_items)
    )
    return profile.agg(F.count_if(issue).cast("bigint").alias("total_users_with_issues"))


def outlier_users_count(w: Warehouse, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Users whose item total is at or beyond the low or high discrete
    percentile of item totals (bounds inclusive)."""
    return tail_count(_items(sharing.identified_lists(w)), "total_items", low, high)


def low_coverage_artists(w: Warehouse, below: int = 5) -> DataFrame:
    """Artists with fewer than ``below`` rows in the artist lists."""
    freq = frequency(w.fact_artists, "artist_id", "appearances")
    return freq.where(F.col("appearances") < below).orderBy("appearances", "artist_id")


def low_coverage_count(w: Warehouse, below: int = 5) -> DataFrame:
    freq = frequency(w.fact_artists, "artist_id", "appearances")
    return freq.agg(F.count_if(F.col("appearances") < below).cast("bigint").alias("value"))


def raw_input_validation(raw: RawTables) -> DataFrame:
    """Per raw table and check, the number of rows failing it.  Reads only."""
    parts = []
    for table in ("listeners", "top_artists", "top_tracks", "top_albums"):
        df = raw.table(table)
        checks = {"null_user": F.count_if(F.col("user_id").isNull())}
        if table == "listeners":
            checks["null_country"] = F.count_if(F.col("country").isNull())
            checks["null_scrobbles"] = F.count_if(F.col("total_scrobbles").isNull())
        else:
            checks["null_rank"] = F.count_if(F.col("rank").isNull())
            checks["null_artist"] = F.count_if(F.col("artist_name").isNull())
            checks["null_playcount"] = F.count_if(F.col("playcount").isNull())
            checks["bad_playcount"] = F.count_if(F.col("playcount").isNotNull() & valid_playcount("playcount").isNull())
            if table != "top_artists":
                title = "track_name" if table == "top_tracks" else "album_name"
                checks["null_title"] = F.count_if(F.col(title).isNull())
        counts = df.agg(F.count(F.lit(1)).alias("rows"), *[v.alias(k) for k, v in checks.items()])
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
        both = counts.crossJoin(distinct).withColumn("repeated_rows", F.col("rows") - F.col("_distinct"))
        names = ["rows", *checks, "repeated_rows"]
        stacked = both.select(
            F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("violations"))
                                for n in names])).alias("c")
        )
        parts.append(stacked.select(F.lit(table).alias("table_name"), "c.check", "c.violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CROSS_LIST_POPULARITY_SQL = WAREHOUSE_SQL + """,
ids AS (SELECT artist_id FROM fact_tracks WHERE artist_id IS NOT NULL
        UNION SELECT artist_id FROM fact_artists WHERE artist_id IS NOT NULL),
c AS (SELECT i.artist_id,
        (SELECT count(*) FROM fact_tracks t WHERE t.artist_id = i.artist_id) AS song_frequency,
        (SELECT count(*) FROM fact_artists a WHERE a.artist_id = i.artist_id) AS artist_frequency FROM ids i)
SELECT artist_id, song_frequency, artist_frequency, abs(song_frequency - artist_frequency) AS difference FROM c"""

DIVERSE_ARTISTS_SQL = WAREHOUSE_SQL + """,
ids AS (SELECT artist_id FROM fact_artists WHERE artist_id IS NOT NULL
        UNION SELECT artist_id FROM fact_tracks WHERE artist_id IS NOT NULL AND track_id IS NOT NULL)
SELECT i.artist_id,
  (SELECT count(DISTINCT user_id) FROM fact_artists a WHERE a.artist_id = i.artist_id) AS listeners,
  (SELECT count(DISTINCT track_id) FROM fact_tracks t WHERE t.artist_id = i.artist_id) AS songs
FROM ids i"""

INCOMPLETE_USERS_COUNT_SQL = WAREHOUSE_SQL + """,
p AS (SELECT u.country, u.total_scrobbles,
        (SELECT count(DISTINCT artist_id) FROM fact_artists f WHERE f.user_id = u.user_id) AS a,
        (SELECT count(DISTINCT track_id) FROM fact_tracks f WHERE f.user_id = u.user_id) AS t,
        (SELECT count(DISTINCT album_id) FROM fact_albums f WHERE f.user_id = u.user_id) AS b
      FROM dim_user u)
SELECT count(*) AS total_users_with_issues FROM p
WHERE country IS NULL OR total_scrobbles IS NULL OR a < 50 OR t < 50 OR b < 50"""

OUTLIER_USERS_COUNT_SQL = WAREHOUSE_SQL + """,
ident AS (SELECT user_id FROM fact_artists WHERE artist_id IS NOT NULL
          UNION ALL SELECT user_id FROM fact_tracks WHERE track_id IS NOT NULL
          UNION ALL SELECT user_id FROM fact_albums WHERE album_id IS NOT NULL),
ipu AS (SELECT user_id, count(*) AS v FROM ident GROUP BY user_id),
n AS (SELECT count(*) AS n FROM ipu),
lo AS (SELECT min(v) AS p FROM ipu a WHERE (SELECT count(*) FROM ipu b WHERE b.v <= a.v) >= 0.01 * (SELECT n FROM n)),
hi AS (SELECT min(v) AS p FROM ipu a WHERE (SELECT count(*) FROM ipu b WHERE b.v <= a.v) >= 0.99 * (SELECT n FROM n))
SELECT count(*) AS outlier_count FROM ipu WHERE v <= (SELECT p FROM lo) OR v >= (SELECT p FROM hi)"""

LOW_COVERAGE_ARTISTS_SQL = WAREHOUSE_SQL + """
SELECT artist_id, count(*) AS appearances FROM fact_artists WHERE artist_id IS NOT NULL
GROUP BY artist_id HAVING count(*) < 5"""

LOW_COVERAGE_COUNT_SQL = WAREHOUSE_SQL + """
SELECT count(*) AS value FROM (SELECT artist_id FROM fact_artists WHERE artist_id IS NOT NULL
GROUP BY artist_id HAVING count(*) < 5) x"""
