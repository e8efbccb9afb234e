"""Name lookups, collected scalar tables, key audits and conforming results to
serving schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklens.functions import cut_chars
from ranklens.plans import popularity, positions, quality, sharing
from ranklens.plans.warehouse import WAREHOUSE_SQL, Warehouse, results_sql
from ranklens.schemas import ServingTable

ARTIST_NAME_CHARS = 500
SONG_NAME_CHARS = 450
ALBUM_NAME_CHARS = 500


def artist_name_lookup(w: Warehouse) -> DataFrame:
    """Artist id -> name cut to 500 characters; the NULL id is left out."""
    return w.dim_artist.where(F.col("artist_id").isNotNull()).select(
        F.col("artist_id").alias("id"), cut_chars("artist_name", ARTIST_NAME_CHARS).alias("name"))


def song_name_lookup(w: Warehouse) -> DataFrame:
    """Track id -> title cut to 450 characters; NULL titles stay NULL."""
    return w.dim_track.select(F.col("track_id").alias("id"), cut_chars("track_name", SONG_NAME_CHARS).alias("name"))


def album_name_lookup(w: Warehouse) -> DataFrame:
    """Album id -> title cut to 500 characters."""
    return w.dim_album.select(F.col("album_id").alias("id"), cut_chars("album_name", ALBUM_NAME_CHARS).alias("name"))


def metrics_table(results: Mapping[str, DataFrame] | Callable[[str], DataFrame]) -> DataFrame:
    """The summary statistics of questions 5 and 7 in one table."""
    get = results if callable(results) else results.__getitem__
    parts = [get(name).select(F.lit(q).alias("query"), "average", "median", "standard_deviation")
             for q, name in ((5, "artist_mention_stats"), (7, "items_per_user_stats"))]
    return parts[0].unionByName(parts[1])


SINGLE_VALUES = (
    (6, "long_tail_head_share", "value"),
    (10, "loyal_listeners_total", "value"),
    (21, "incomplete_users_count", "total_users_with_issues"),
    (22, "outlier_users_count", "outlier_count"),
    (23, "low_coverage_count", "value"),
)


def single_values_table(results: Mapping[str, DataFrame] | Callable[[str], DataFrame]) -> DataFrame:
    """The scalar answers under their question numbers, as doubles."""
    get = results if callable(results) else results.__getitem__
    parts = [get(name).select(F.lit(q).alias("query"), F.col(col).cast("double").alias("value"))
             for q, name, col in SINGLE_VALUES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_audit(df: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """NULL keys (a NULL in any key column) and distinct all-non-NULL key values
    held by more than one row."""
    any_null = F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1 else F.col(key[0]).isNull()
    nulls = df.agg(F.count_if(any_null).cast("bigint").alias("null_keys"))
    dups = (df.where(~any_null).groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.count(F.lit(1)).alias("duplicate_keys")))
    return nulls.crossJoin(dups).select(F.lit(table_name).alias("table_name"), "null_keys", "duplicate_keys")


def orphan_audit(df: DataFrame, column: str, lookup: DataFrame, table_name: str) -> DataFrame:
    """Rows whose non-NULL ``column`` value is absent from ``lookup.id``."""
    ids = lookup.select(F.col("id").alias("_id"))
    missing = df.where(F.col(column).isNotNull()).join(ids, F.col(column) == F.col("_id"), "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orphans")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "orphans")


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


INT_RANGE = (-(2**31), 2**31 - 1)


def _fit(source: str, sql_type: str, table: str) -> Column:
    """Cast ``source`` to ``sql_type``; an integer that does not fit an INT
    fails the job whatever the session's ANSI setting, instead of wrapping."""
    c = F.col(source)
    if sql_type != "INT":
        return c.cast(sql_type)
    lo, hi = INT_RANGE
    return F.when(c.isNull() | c.between(lo, hi), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{table}.{source}: value does not fit INT: "), c.cast("string")))
    ).cast("int")


def conform(df: DataFrame, table: ServingTable) -> DataFrame:
    """Select, rename and cast a result to its serving schema."""
    return df.select(*[_fit(source, sql_type, table.name).alias(target) for target, source, sql_type in table.columns])


ARTIST_NAME_LOOKUP_SQL = WAREHOUSE_SQL + """
SELECT artist_id AS id, substring(artist_name, 1, 500) AS name FROM dim_artist WHERE artist_id IS NOT NULL"""
SONG_NAME_LOOKUP_SQL = WAREHOUSE_SQL + "SELECT track_id AS id, substring(track_name, 1, 450) AS name FROM dim_track"
ALBUM_NAME_LOOKUP_SQL = WAREHOUSE_SQL + "SELECT album_id AS id, substring(album_name, 1, 500) AS name FROM dim_album"




METRICS_TABLE_SQL = results_sql(
    [("a", popularity.ARTIST_MENTION_STATS_SQL), ("b", sharing.ITEMS_PER_USER_STATS_SQL)],
    "SELECT 5 AS query, average, median, standard_deviation FROM a "
    "UNION ALL SELECT 7, average, median, standard_deviation FROM b")

SINGLE_VALUES_TABLE_SQL = results_sql(
    [("q6", popularity.LONG_TAIL_HEAD_SHARE_SQL), ("q10", sharing.LOYAL_LISTENERS_TOTAL_SQL),
     ("q21", quality.INCOMPLETE_USERS_COUNT_SQL), ("q22", quality.OUTLIER_USERS_COUNT_SQL),
     ("q23", quality.LOW_COVERAGE_COUNT_SQL)],
    "SELECT 6 AS query, CAST(value AS DOUBLE) AS value FROM q6 "
    "UNION ALL SELECT 10, CAST(value AS DOUBLE) FROM q10 "
    "UNION ALL SELECT 21, CAST(total_users_with_issues AS DOUBLE) FROM q21 "
    "UNION ALL SELECT 22, CAST(outlier_count AS DOUBLE) FROM q22 "
    "UNION ALL SELECT 23, CAST(value AS DOUBLE) FROM q23")


PRIMARY_KEY_CHECKS = (
    ("dim_user", "listener_dimension", ("user_id",)),
    ("artists", "artist_name_lookup", ("id",)),
    ("songs", "song_name_lookup", ("id",)),
    ("albums", "album_name_lookup", ("id",)),
    ("items_per_user", "items_per_user", ("user_id",)),
    ("unique_items", "distinct_items_per_user", ("user_id",)),
    ("same_top_1_and_2", "same_artist_top_two_tracks", ("id_artist_position_1", "id_artist_position_2")),
)

FOREIGN_KEY_CHECKS = (
    ("artist_mentions", "artist_id", "artist_name_lookup"),
    ("favourite_artist_counts", "artist_id", "artist_name_lookup"),
    ("cross_list_popularity", "artist_id", "artist_name_lookup"),
    ("diverse_artists", "artist_id", "artist_name_lookup"),
    ("top_tracks_by_listeners", "song_id", "song_name_lookup"),
    ("top_albums_by_listeners", "album_id", "album_name_lookup"),
    ("shared_top3_artist_lists", "artist_id_1", "artist_name_lookup"),
    ("shared_top3_artist_lists", "artist_id_2", "artist_name_lookup"),
    ("shared_top3_artist_lists", "artist_id_3", "artist_name_lookup"),
)


def primary_key_audit(results: Callable[[str], DataFrame]) -> DataFrame:
    """NULL and repeated keys of the tables that serving keys."""
    return union_all([key_audit(results(source), list(key), name) for name, source, key in PRIMARY_KEY_CHECKS])


def foreign_key_audit(results: Callable[[str], DataFrame]) -> DataFrame:
    """Result rows whose non-NULL id is missing from its name lookup."""
    return union_all([orphan_audit(results(table), column, results(lookup), table)
                      for table, column, lookup in FOREIGN_KEY_CHECKS])


def _key_audit_sql(name: str, sql: str, key: tuple[str, ...]) -> tuple[str, str]:
    any_null = " OR ".join(f"{k} IS NULL" for k in key)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
    cols = ", ".join(key)
    return (name, sql), (
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name} WHERE {any_null}) AS null_keys, "
        f"(SELECT count(*) FROM (SELECT {cols} FROM {name} WHERE {not_null} GROUP BY {cols} HAVING count(*) > 1) d) "
        f"AS duplicate_keys")


_PK_PARTS = [_key_audit_sql(name, sql, key) for name, sql, key in (
    ("dim_user_rows", WAREHOUSE_SQL + "SELECT * FROM dim_user", ("user_id",)),
    ("artists", ARTIST_NAME_LOOKUP_SQL, ("id",)),
    ("songs", SONG_NAME_LOOKUP_SQL, ("id",)),
    ("albums", ALBUM_NAME_LOOKUP_SQL, ("id",)),
    ("items_per_user", sharing.ITEMS_PER_USER_SQL, ("user_id",)),
    ("unique_items", sharing.DISTINCT_ITEMS_PER_USER_SQL, ("user_id",)),
    ("same_top_1_and_2", positions.SAME_ARTIST_TOP_TWO_TRACKS_SQL, ("id_artist_position_1", "id_artist_position_2")),
)]

PRIMARY_KEY_AUDIT_SQL = results_sql(
    [p[0] for p in _PK_PARTS],
    " UNION ALL ".join(p[1] for p in _PK_PARTS).replace("'dim_user_rows'", "'dim_user'"))

_FK_SOURCES = {
    "artist_mentions": popularity.ARTIST_MENTIONS_SQL,
    "favourite_artist_counts": popularity.FAVOURITE_ARTIST_COUNTS_SQL,
    "cross_list_popularity": quality.CROSS_LIST_POPULARITY_SQL,
    "diverse_artists": quality.DIVERSE_ARTISTS_SQL,
    "top_tracks_by_listeners": popularity.TOP_TRACKS_BY_LISTENERS_SQL,
    "top_albums_by_listeners": popularity.TOP_ALBUMS_BY_LISTENERS_SQL,
    "shared_top3_artist_lists": sharing.SHARED_TOP3_ARTIST_LISTS_SQL,
    "artist_name_lookup": ARTIST_NAME_LOOKUP_SQL,
    "song_name_lookup": SONG_NAME_LOOKUP_SQL,
    "album_name_lookup": ALBUM_NAME_LOOKUP_SQL,
}

FOREIGN_KEY_AUDIT_SQL = results_sql(
    list(_FK_SOURCES.items()),
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS orphans FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {lk})"
        for t, c, lk in FOREIGN_KEY_CHECKS))
