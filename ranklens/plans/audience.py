"""Artist popularity within listener groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklens.plans.warehouse import WAREHOUSE_SQL, Warehouse


def country_top_artists(w: Warehouse, k: int = 10) -> DataFrame:
    """Per country, the k artists with the most distinct listeners from that
    country, with their share of the country's listeners.

    Listeners join countries on the user (a user with two countries counts in
    both), so a populous country never concentrates a join key; per-country
    counts are map-side combined and the per-country top-k is a ranked window
    over (country, artist) counts, limited before its shuffle."""
    countries = w.dim_user.where(F.col("user_id").isNotNull() & F.col("country").isNotNull()).select(
        "user_id", "country").distinct()
    listened = w.fact_artists.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull()).select(
        "user_id", "artist_id").distinct()
    per_artist = listened.join(countries, "user_id").groupBy("country", "artist_id").agg(
        F.count(F.lit(1)).alias("listeners"))
    users = countries.join(listened.select("user_id").distinct(), "user_id", "left_semi").groupBy("country").agg(
        F.count(F.lit(1)).alias("_users"))
    order = Window.partitionBy("country").orderBy(F.desc("listeners"), F.asc("artist_id"))
    top = per_artist.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k)
    ranked = top.withColumn("ranking", F.rank().over(Window.partitionBy("country").orderBy(F.desc("listeners"))))
    return ranked.join(users, "country").select(
        "country", F.col("ranking").cast("int"), "artist_id", "listeners",
        (F.col("listeners") / F.col("_users") * 100).cast("double").alias("share_pct"))


def country_overlap(w: Warehouse) -> DataFrame:
    """How much the sets of artists listened to in two countries overlap, for
    every pair of countries with artists.

    Artists heard in the same countries are counted together first, so the
    pairs that are added up are as many as there are different sets of
    countries, not artists. The result itself has a row for each pair."""
    countries = w.dim_user.where("user_id is not null and country is not null").select("user_id", "country").distinct()
    listened = w.fact_artists.where("user_id is not null and artist_id is not null").select("user_id", "artist_id").distinct()
    heard = listened.join(countries, "user_id").select("artist_id", "country").distinct()
    sets = heard.groupBy("artist_id").agg(F.sort_array(F.collect_set("country")).alias("_in")).groupBy("_in").agg(
        F.count(F.lit(1)).alias("_n"))
    sizes = sets.select(F.explode("_in").alias("country"), "_n").groupBy("country").agg(F.sum("_n").alias("artists"))
    shared = (sets.select("_n", "_in", F.posexplode("_in").alias("_at", "country_1"))
              .select("_n", "country_1", F.explode(F.slice("_in", F.col("_at") + 2, F.size("_in"))).alias("country_2"))
              .groupBy("country_1", "country_2").agg(F.sum("_n").alias("shared_artists")))
    first = sizes.select(F.col("country").alias("country_1"), F.col("artists").alias("_a"))
    second = sizes.select(F.col("country").alias("country_2"), F.col("artists").alias("_b"))
    pairs = first.join(second, F.col("country_1") < F.col("country_2")).join(shared, ["country_1", "country_2"], "left")
    both = F.coalesce("shared_artists", F.lit(0))
    return pairs.select("country_1", "country_2", both.alias("shared_artists"), (F.col("_a") + F.col("_b") - both).alias("all_artists")
                        ).withColumn("jaccard", F.col("shared_artists") / F.col("all_artists"))


COUNTRY_TOP_ARTISTS_SQL = WAREHOUSE_SQL + """,
c AS (SELECT DISTINCT user_id, country FROM dim_user WHERE user_id IS NOT NULL AND country IS NOT NULL),
l AS (SELECT DISTINCT user_id, artist_id FROM fact_artists WHERE user_id IS NOT NULL AND artist_id IS NOT NULL),
cu AS (SELECT country, count(*) AS users FROM c WHERE user_id IN (SELECT user_id FROM l) GROUP BY country),
pa AS (SELECT c.country, l.artist_id, count(*) AS listeners FROM l JOIN c ON l.user_id = c.user_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY listeners DESC, artist_id) AS n,
             rank() OVER (PARTITION BY country ORDER BY listeners DESC) AS ranking FROM pa)
SELECT r.country, CAST(r.ranking AS INTEGER) AS ranking, r.artist_id, r.listeners,
       CAST(r.listeners AS DOUBLE) / cu.users * 100 AS share_pct
FROM r JOIN cu ON r.country = cu.country WHERE r.n <= 10"""


COUNTRY_OVERLAP_SQL = WAREHOUSE_SQL + """,
h AS (SELECT DISTINCT u.country, f.artist_id FROM fact_artists f JOIN dim_user u ON f.user_id = u.user_id
      WHERE u.country IS NOT NULL AND f.artist_id IS NOT NULL),
n AS (SELECT country, count(*) AS artists FROM h GROUP BY 1),
s AS (SELECT a.country AS c1, b.country AS c2, count(*) AS shared FROM h a JOIN h b
      ON a.artist_id = b.artist_id AND a.country < b.country GROUP BY 1, 2)
SELECT a.country AS country_1, b.country AS country_2, coalesce(s.shared, 0) AS shared_artists,
       a.artists + b.artists - coalesce(s.shared, 0) AS all_artists,
       coalesce(s.shared, 0) / (a.artists + b.artists - coalesce(s.shared, 0)) AS jaccard
FROM n a JOIN n b ON a.country < b.country LEFT JOIN s ON s.c1 = a.country AND s.c2 = b.country"""
