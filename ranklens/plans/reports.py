"""Dashboard reports: results joined to the name lookups.

Joins are inner, so a result row whose id has no lookup row (or a NULL id)
is left out of its report.  The result side of each join is a top-k table
of at most k rows and is broadcast; the lookups are never broadcast."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.operators import ranking
from ranklens.plans import popularity as _pop
from ranklens.plans import publish as _pub
from ranklens.plans import sharing as _share
from ranklens.plans.warehouse import results_sql as _sql

Get = Callable[[str], DataFrame]


def _named(result: DataFrame, lookup: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Attach lookup names for each (id column, name column) pair."""
    out = result
    for i, (id_col, name_col) in enumerate(pairs):
        names = lookup.select(F.col("id").alias(f"_id{i}"), F.col("name").alias(name_col))
        out = names.join(F.broadcast(out), out[id_col] == names[f"_id{i}"], "inner").drop(f"_id{i}")
    return out


def report_top_artists(r: Get) -> DataFrame:
    named = _named(r("top_artists_by_listeners"), r("artist_name_lookup"), [("artist_id", "name")])
    return named.orderBy("ranking", "artist_id").select("name", "listeners", "participation_percentage")


def report_top_songs(r: Get) -> DataFrame:
    named = _named(r("top_tracks_by_listeners"), r("song_name_lookup"), [("song_id", "name")])
    return named.orderBy("ranking", "song_id").select("name", "listeners", "participation_percentage")


def report_top_albums(r: Get) -> DataFrame:
    named = _named(r("top_albums_by_listeners"), r("album_name_lookup"), [("album_id", "name")])
    return named.orderBy("ranking", "album_id").select("name", "listeners", "participation_percentage")


def report_modal_top_artist(r: Get) -> DataFrame:
    """The most frequent favourite artist with a lookup row, ties to the
    smallest id."""
    names = r("artist_name_lookup").select(F.col("id").alias("artist_id"), "name")
    named = r("favourite_artist_counts").join(names, "artist_id", "inner")
    return named.orderBy(F.desc("frequency"), F.asc("artist_id")).limit(1).select("name", "frequency")


def report_artist_mentions(r: Get, n: int = 100) -> DataFrame:
    names = r("artist_name_lookup").select(F.col("id").alias("artist_id"), "name")
    named = r("artist_mentions").join(names, "artist_id", "inner")
    return named.orderBy(F.desc("mentions"), F.asc("artist_id")).limit(n).select("name", "mentions", "artist_id")


def report_mention_metrics(r: Get) -> DataFrame:
    return r("metrics_table").where(F.col("query") == 5).select("average", "median", "standard_deviation")


def report_long_tail(r: Get) -> DataFrame:
    return r("single_values_table").where(F.col("query") == 6).select("value")


def report_item_metrics(r: Get) -> DataFrame:
    return r("metrics_table").where(F.col("query") == 7).select("average", "median")


def report_unique_items(r: Get, n: int = 100) -> DataFrame:
    """The ``n`` listener rows with the fewest distinct artists."""
    rows = r("distinct_items_per_user").orderBy(
        F.asc("amount_artists"), F.asc_nulls_last("user_id"), F.asc("amount_tracks"), F.asc("amount_albums")
    ).limit(n)
    return rows.select("user_id", F.col("amount_artists").alias("artists"), F.col("amount_tracks").alias("songs"),
                       F.col("amount_albums").alias("albums"))


def _three_names(result: DataFrame, lookup: DataFrame, item: str, label: str) -> DataFrame:
    named = _named(result, lookup, [(f"{item}_{i}", f"{label}{i}") for i in (1, 2, 3)])
    order = ["ranking_triple"] + [F.asc_nulls_last(f"{item}_{i}") for i in (1, 2, 3)]
    return named.orderBy(*order).select(f"{label}1", f"{label}2", f"{label}3", "total_users")


def report_duplicate_artists(r: Get) -> DataFrame:
    return _three_names(r("shared_top3_artist_lists"), r("artist_name_lookup"), "artist_id", "artist")


def report_duplicate_albums(r: Get) -> DataFrame:
    return _three_names(r("shared_top3_album_lists"), r("album_name_lookup"), "album_id", "album")


def report_duplicate_songs(r: Get) -> DataFrame:
    return _three_names(r("shared_top3_track_lists"), r("song_name_lookup"), "track_id", "song")


def report_loyal_listeners(r: Get) -> DataFrame:
    return r("single_values_table").where(F.col("query") == 10).select("value")


def report_artist_pairs(r: Get) -> DataFrame:
    named = _named(r("artist_pairs"), r("artist_name_lookup"), [("artist_1", "artist1"), ("artist_2", "artist2")])
    return named.orderBy("ranking", "artist_1", "artist_2").select("artist1", "artist2", "total_users")


def report_artist_trios(r: Get) -> DataFrame:
    named = _named(r("artist_trios"), r("artist_name_lookup"),
                   [("artist_1", "artist1"), ("artist_2", "artist2"), ("artist_3", "artist3")])
    return named.orderBy("ranking", "artist_1", "artist_2", "artist_3").select(
        "artist1", "artist2", "artist3", "total_users")


#: Artist ids of results and the columns that show the names instead.
NAMED_COLUMNS = {"artist_id": "name", "id_artist_position_1": "artist1", "id_artist_position_2": "artist2"}


def whole_result(r: Get, name: str) -> DataFrame:
    """All rows of a result, with artist names in place of ids; rows whose id has no name are left out.

    Results may be as long as the catalogue, so neither side of a join is broadcast by force."""
    result = out = r(name)
    for column in [c for c in result.columns if c in NAMED_COLUMNS]:
        names = r("artist_name_lookup").select(F.col("id").alias(column), F.col("name").alias(NAMED_COLUMNS[column]))
        out = out.join(names, column)
    return out.select(*(NAMED_COLUMNS.get(c, c) for c in result.columns))


def share_of_selection(r: Get) -> DataFrame:
    """The top-artists participation rescaled to 100 over the shown rows, with
    running start and end offsets in ranking order."""
    board = r("top_artists_by_listeners")
    out = ranking.share_of_selection(board, "participation_percentage", [F.asc("ranking"), F.asc("artist_id")])
    return out.select("artist_id", "ranking", "share_pct", "start_pct", "end_pct").orderBy("ranking", "artist_id")


def relative_to_leader(r: Get, n: int = 20) -> DataFrame:
    """Mentions of the most-mentioned artists relative to the leader."""
    rows = report_artist_mentions(r)
    out = ranking.relative_to_leader(rows, "mentions", "name", [F.desc("mentions"), F.asc("artist_id")], n)
    return out.select("position", "label", "mentions", "pct_of_max").orderBy("position")


REPORTS: dict[str, Callable[[Get], DataFrame]] = {
    "report_top_artists": report_top_artists,
    "report_top_songs": report_top_songs,
    "report_top_albums": report_top_albums,
    "report_modal_top_artist": report_modal_top_artist,
    "report_artist_mentions": lambda r: report_artist_mentions(r).select("name", "mentions"),
    "report_mention_metrics": report_mention_metrics,
    "report_long_tail": report_long_tail,
    "report_item_metrics": report_item_metrics,
    "report_unique_items": report_unique_items,
    "report_duplicate_artists": report_duplicate_artists,
    "report_duplicate_albums": report_duplicate_albums,
    "report_duplicate_songs": report_duplicate_songs,
    "report_loyal_listeners": report_loyal_listeners,
    "report_artist_pairs": report_artist_pairs,
    "report_artist_trios": report_artist_trios,
}


# Reference SQL (DuckDB) for the reports, built on the result SQL.
REPORT_TOP_ARTISTS_SQL = _sql(
    [("r", _pop.TOP_ARTISTS_BY_LISTENERS_SQL), ("l", _pub.ARTIST_NAME_LOOKUP_SQL)],
    "SELECT l.name, r.listeners, r.participation_percentage FROM r JOIN l ON r.artist_id = l.id")
REPORT_TOP_SONGS_SQL = _sql(
    [("r", _pop.TOP_TRACKS_BY_LISTENERS_SQL), ("l", _pub.SONG_NAME_LOOKUP_SQL)],
    "SELECT l.name, r.listeners, r.participation_percentage FROM r JOIN l ON r.song_id = l.id")
REPORT_TOP_ALBUMS_SQL = _sql(
    [("r", _pop.TOP_ALBUMS_BY_LISTENERS_SQL), ("l", _pub.ALBUM_NAME_LOOKUP_SQL)],
    "SELECT l.name, r.listeners, r.participation_percentage FROM r JOIN l ON r.album_id = l.id")
REPORT_MODAL_TOP_ARTIST_SQL = _sql(
    [("r", _pop.FAVOURITE_ARTIST_COUNTS_SQL), ("l", _pub.ARTIST_NAME_LOOKUP_SQL)],
    "SELECT l.name, r.frequency FROM r JOIN l ON r.artist_id = l.id ORDER BY r.frequency DESC, r.artist_id LIMIT 1")
REPORT_ARTIST_MENTIONS_SQL = _sql(
    [("r", _pop.ARTIST_MENTIONS_SQL), ("l", _pub.ARTIST_NAME_LOOKUP_SQL)],
    "SELECT l.name, r.mentions FROM r JOIN l ON r.artist_id = l.id ORDER BY r.mentions DESC, r.artist_id LIMIT 100")
REPORT_MENTION_METRICS_SQL = _pop.ARTIST_MENTION_STATS_SQL
REPORT_LONG_TAIL_SQL = _pop.LONG_TAIL_HEAD_SHARE_SQL
REPORT_ITEM_METRICS_SQL = _sql([("r", _share.ITEMS_PER_USER_STATS_SQL)], "SELECT average, median FROM r")
REPORT_UNIQUE_ITEMS_SQL = _sql(
    [("r", _share.DISTINCT_ITEMS_PER_USER_SQL)],
    "SELECT user_id, amount_artists AS artists, amount_tracks AS songs, amount_albums AS albums FROM r "
    "ORDER BY amount_artists, user_id NULLS LAST, amount_tracks, amount_albums LIMIT 100")
REPORT_DUPLICATE_ARTISTS_SQL = _sql(
    [("r", _share.SHARED_TOP3_ARTIST_LISTS_SQL), ("l", _pub.ARTIST_NAME_LOOKUP_SQL)],
    "SELECT a.name AS artist1, b.name AS artist2, c.name AS artist3, r.total_users FROM r "
    "JOIN l a ON r.artist_id_1 = a.id JOIN l b ON r.artist_id_2 = b.id JOIN l c ON r.artist_id_3 = c.id")
REPORT_DUPLICATE_ALBUMS_SQL = _sql(
    [("r", _share.SHARED_TOP3_ALBUM_LISTS_SQL), ("l", _pub.ALBUM_NAME_LOOKUP_SQL)],
    "SELECT a.name AS album1, b.name AS album2, c.name AS album3, r.total_users FROM r "
    "JOIN l a ON r.album_id_1 = a.id JOIN l b ON r.album_id_2 = b.id JOIN l c ON r.album_id_3 = c.id")
REPORT_DUPLICATE_SONGS_SQL = _sql(
    [("r", _share.SHARED_TOP3_TRACK_LISTS_SQL), ("l", _pub.SONG_NAME_LOOKUP_SQL)],
    "SELECT a.name AS song1, b.name AS song2, c.name AS song3, r.total_users FROM r "
    "JOIN l a ON r.track_id_1 = a.id JOIN l b ON r.track_id_2 = b.id JOIN l c ON r.track_id_3 = c.id")
REPORT_LOYAL_LISTENERS_SQL = _sql([("r", _share.LOYAL_LISTENERS_TOTAL_SQL)], "SELECT CAST(value AS DOUBLE) AS value FROM r")
REPORT_ARTIST_PAIRS_SQL = _sql(
    [("r", _share.ARTIST_PAIRS_SQL), ("l", _pub.ARTIST_NAME_LOOKUP_SQL)],
    "SELECT a.name AS artist1, b.name AS artist2, r.total_users FROM r "
    "JOIN l a ON r.artist_1 = a.id JOIN l b ON r.artist_2 = b.id")
REPORT_ARTIST_TRIOS_SQL = _sql(
    [("r", _share.ARTIST_TRIOS_SQL), ("l", _pub.ARTIST_NAME_LOOKUP_SQL)],
    "SELECT a.name AS artist1, b.name AS artist2, c.name AS artist3, r.total_users FROM r "
    "JOIN l a ON r.artist_1 = a.id JOIN l b ON r.artist_2 = b.id JOIN l c ON r.artist_3 = c.id")
SHARE_OF_SELECTION_SQL = _sql(
    [("r", _pop.TOP_ARTISTS_BY_LISTENERS_SQL)],
    """SELECT artist_id, ranking, share_pct,
       CASE WHEN share_pct IS NOT NULL THEN coalesce(sum(share_pct) OVER (ORDER BY ranking, artist_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) END AS start_pct,
       CASE WHEN share_pct IS NOT NULL THEN coalesce(sum(share_pct) OVER (ORDER BY ranking, artist_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + share_pct END AS end_pct
FROM (SELECT artist_id, ranking,
             participation_percentage / NULLIF(sum(participation_percentage) OVER (), 0) * 100 AS share_pct FROM r) x""")
RELATIVE_TO_LEADER_SQL = _sql(
    [("r", _pop.ARTIST_MENTIONS_SQL), ("l", _pub.ARTIST_NAME_LOOKUP_SQL)],
    """SELECT CAST(row_number() OVER (ORDER BY mentions DESC, artist_id) AS INTEGER) AS position,
       CASE WHEN length(name) > 20 THEN substring(name, 1, 20) || '...' ELSE name END AS label, mentions,
       CAST(mentions AS DOUBLE) / max(mentions) OVER () * 100 AS pct_of_max
FROM (SELECT r.artist_id, l.name, r.mentions FROM r JOIN l ON r.artist_id = l.id
      ORDER BY r.mentions DESC, r.artist_id LIMIT 100) x""")

#: The results about positions, comparisons and quality, each shown whole.
WHOLE_RESULT_REPORTS: dict[str, Callable[[Get], DataFrame]] = {
    f"report_{name}": partial(whole_result, name=name)
    for name in (
        "average_artist_position", "global_top5_reciprocal_rank", "same_artist_top_two_tracks", "top_two_artist_pairs",
        "heavy_listener_favourites", "cross_list_popularity", "diverse_artists", "low_coverage_artists",
        "top5_favourite_share", "catalog_distinct_totals", "incomplete_users_count", "outlier_users_count", "low_coverage_count")
}
