"""Declared schemas: raw exports, the warehouse and the serving tables.

Raw tables are always read with these types; nothing is inferred from values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    LongType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DOUBLE": DoubleType(),
          "TIMESTAMP": TimestampType()}


def schema(spec: str) -> StructType:
    """A nullable StructType from 'name TYPE, ...' using the few types here."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

RAW_SCHEMAS: dict[str, StructType] = {
    "listeners": schema(
        "user_id BIGINT, country STRING, total_scrobbles BIGINT, fetched_at TIMESTAMP"
    ),
    "top_artists": schema(
        "user_id BIGINT, rank INT, artist_name STRING, playcount STRING, fetched_at TIMESTAMP"
    ),
    "top_tracks": schema(
        "user_id BIGINT, rank INT, track_name STRING, artist_name STRING, playcount STRING, fetched_at TIMESTAMP"
    ),
    "top_albums": schema(
        "user_id BIGINT, rank INT, album_name STRING, artist_name STRING, playcount STRING, fetched_at TIMESTAMP"
    ),
}

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_artist": schema("artist_id STRING, artist_name STRING, artist_key STRING"),
    "dim_track": schema("track_key STRING, track_name STRING, artist_key STRING, track_id STRING"),
    "dim_album": schema("album_key STRING, album_name STRING, artist_key STRING, album_id STRING"),
    "dim_user": schema("user_id BIGINT, country STRING, total_scrobbles BIGINT"),
    "fact_artists": schema("user_id BIGINT, artist_id STRING, rank INT, playcount_artist BIGINT"),
    "fact_tracks": schema(
        "user_id BIGINT, track_id STRING, artist_id STRING, rank INT, playcount_track BIGINT"
    ),
    "fact_albums": schema(
        "user_id BIGINT, album_id STRING, artist_id STRING, rank INT, playcount_album BIGINT"
    ),
}

WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)


@dataclass(frozen=True)
class ServingTable:
    """A serving table: where a result goes, how it is written and keyed.

    ``columns`` maps serving column -> (source column, SQL type).  ``mode`` is
    'append' or 'replace' (empty the table, keep its definition, insert)."""

    name: str
    source: str
    columns: tuple[tuple[str, str, str], ...]
    mode: str
    key: tuple[str, ...] = ()
    references: tuple[tuple[str, str], ...] = ()  # (column, lookup table)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, _, sql_type in self.columns)


def _cols(*spec: str) -> tuple[tuple[str, str, str], ...]:
    out = []
    for item in spec:
        target, sql_type = item.split(":")
        source = target
        if "<" in target:
            target, source = target.split("<")
        out.append((target, source, sql_type))
    return tuple(out)


# Name lookups come first: results refer to them.
LOOKUP_TABLES = (
    ServingTable("artists", "artist_name_lookup", _cols("id:STRING", "name:STRING"), "append", ("id",)),
    ServingTable("songs", "song_name_lookup", _cols("id:STRING", "name:STRING"), "append", ("id",)),
    ServingTable("albums", "album_name_lookup", _cols("id:STRING", "name:STRING"), "append", ("id",)),
)

# Result tables.  "target<source" renames a column on the way out.
RESULT_TABLES = (
    ServingTable("top_20_general_artists", "top_artists_by_listeners",
                 _cols("ranking:INT", "artist_id:STRING", "listeners:INT", "participation_percentage:DOUBLE"),
                 "append", ("artist_id",), (("artist_id", "artists"),)),
    ServingTable("top_20_general_songs", "top_tracks_by_listeners",
                 _cols("ranking:INT", "song_id:STRING", "listeners:INT", "participation_percentage:DOUBLE"),
                 "append", ("song_id",), (("song_id", "songs"),)),
    ServingTable("top_20_general_albums", "top_albums_by_listeners",
                 _cols("ranking:INT", "album_id:STRING", "listeners:INT", "participation_percentage:DOUBLE"),
                 "append", ("album_id",), (("album_id", "albums"),)),
    ServingTable("same_top_one_artist", "favourite_artist_counts",
                 _cols("artist_id:STRING", "frequency:INT"), "append", ("artist_id",), (("artist_id", "artists"),)),
    ServingTable("mentions_per_artist", "artist_mentions",
                 _cols("artist_id:STRING", "mentions:INT"), "append", ("artist_id",), (("artist_id", "artists"),)),
    ServingTable("long_tail", "long_tail_head",
                 _cols("artist_id:STRING", "mentions_percentage:DOUBLE"), "append", ("artist_id",),
                 (("artist_id", "artists"),)),
    ServingTable("metrics", "metrics_table",
                 _cols("query:INT", "average:DOUBLE", "median:DOUBLE", "standard_deviation:DOUBLE"),
                 "append", ("query",)),
    ServingTable("single_value_queries", "single_values_table", _cols("query:INT", "value:DOUBLE"),
                 "append", ("query",)),
    ServingTable("items_per_user", "items_per_user", _cols("user_id:BIGINT", "items<total_items:INT"),
                 "replace", ("user_id",)),
    ServingTable("unique_items", "distinct_items_per_user",
                 _cols("user_id:BIGINT", "artists<amount_artists:INT", "songs<amount_tracks:INT",
                       "albums<amount_albums:INT"), "replace", ("user_id",)),
    ServingTable("top_10_duplicated_artists", "shared_top3_artist_lists",
                 _cols("ranking<ranking_triple:INT", "artist_id_1:STRING", "artist_id_2:STRING",
                       "artist_id_3:STRING", "total_users:INT"), "replace",
                 ("artist_id_1", "artist_id_2", "artist_id_3"),
                 (("artist_id_1", "artists"), ("artist_id_2", "artists"), ("artist_id_3", "artists"))),
    ServingTable("top_10_duplicated_albums", "shared_top3_album_lists",
                 _cols("ranking<ranking_triple:INT", "album_id_1:STRING", "album_id_2:STRING",
                       "album_id_3:STRING", "total_users:INT"), "replace",
                 ("album_id_1", "album_id_2", "album_id_3"),
                 (("album_id_1", "albums"), ("album_id_2", "albums"), ("album_id_3", "albums"))),
    ServingTable("top_10_duplicated_songs", "shared_top3_track_lists",
                 _cols("ranking<ranking_triple:INT", "song_id_1<track_id_1:STRING", "song_id_2<track_id_2:STRING",
                       "song_id_3<track_id_3:STRING", "total_users:INT"), "replace",
                 ("song_id_1", "song_id_2", "song_id_3"),
                 (("song_id_1", "songs"), ("song_id_2", "songs"), ("song_id_3", "songs"))),
    ServingTable("loyal_listeners", "loyal_listeners",
                 _cols("artist_id:STRING", "loyal_listeners<loyal_user_count:INT"), "replace", ("artist_id",),
                 (("artist_id", "artists"),)),
    ServingTable("top_50_paired_artists", "artist_pairs",
                 _cols("ranking:INT", "artist_1_id<artist_1:STRING", "artist_2_id<artist_2:STRING",
                       "total_users:INT"), "replace", ("artist_1_id", "artist_2_id"),
                 (("artist_1_id", "artists"), ("artist_2_id", "artists"))),
    ServingTable("top_20_trio_artists", "artist_trios",
                 _cols("ranking:INT", "artist_1_id<artist_1:STRING", "artist_2_id<artist_2:STRING",
                       "artist_3_id<artist_3:STRING", "total_users:INT"), "replace",
                 ("artist_1_id", "artist_2_id", "artist_3_id"),
                 (("artist_1_id", "artists"), ("artist_2_id", "artists"), ("artist_3_id", "artists"))),
    ServingTable("global_top_5_correlates_top_per_user", "global_top5_reciprocal_rank",
                 _cols("ranking:INT", "artist_id:STRING", "users:INT"), "replace", ("ranking",),
                 (("artist_id", "artists"),)),
    ServingTable("average_artist_position", "average_artist_position",
                 _cols("artist_id:STRING", "average:DOUBLE"), "replace", ("artist_id",), (("artist_id", "artists"),)),
    ServingTable("same_top_1_and_2", "same_artist_top_two_tracks",
                 _cols("id_artist_position_1:STRING", "id_artist_position_2:STRING", "users:INT"), "replace",
                 ("id_artist_position_1", "id_artist_position_2"),
                 (("id_artist_position_1", "artists"), ("id_artist_position_2", "artists"))),
    ServingTable("top_artists_in_between_listeners", "heavy_listener_favourites",
                 _cols("ranking:INT", "artist_id:STRING"), "replace", ("ranking",), (("artist_id", "artists"),)),
    ServingTable("cross_popularity", "cross_list_popularity",
                 _cols("artist_id:STRING", "song_frequency:INT", "artist_frequency:INT", "difference:INT"),
                 "replace", ("artist_id",), (("artist_id", "artists"),)),
    ServingTable("diverse_artists", "diverse_artists",
                 _cols("artist_id:STRING", "listeners:INT", "songs:INT"), "replace", ("artist_id",),
                 (("artist_id", "artists"),)),
    ServingTable("low_coverage_artists", "low_coverage_artists",
                 _cols("artist_id:STRING", "appearances:INT"), "replace", ("artist_id",), (("artist_id", "artists"),)),
)

SERVING_TABLES = {t.name: t for t in LOOKUP_TABLES + RESULT_TABLES}
