"""The star schema: three name dimensions, the listener dimension and three
fact tables, built lazily from the raw exports.

Dimensions are built from the distinct raw spellings first (a keys-only hash
aggregate that collapses repeats map-side), then grouped by key to pick the
representative spelling, so the expensive per-row work happens once per
spelling rather than once per list row.  Facts keep every raw row; the track
and album facts are a left join of the list rows to the artists that own
their keys: the whole dimension, or just the keys that several artists may
share, which are so few that the rows need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklens.functions import artist_id, item_key, joined_names, valid_playcount
from ranklens.schemas import WAREHOUSE_TABLES
from ranklens.sources.raw import RawTables
from ranklens.sources.scratch import Scratch


def artist_dimension(top_artists: DataFrame, top_tracks: DataFrame, top_albums: DataFrame) -> DataFrame:
    """One row per artist id over all three lists, plus a NULL-id row when a
    name is NULL.  The display name is the shortest raw spelling, ties to the
    smallest by code point."""
    names = spellings(
        top_artists.select("artist_name")
        .unionByName(top_tracks.select("artist_name"))
        .unionByName(top_albums.select("artist_name")),
        ["artist_name"],
    )
    best = (
        names.withColumn("artist_id", artist_id("artist_name"))
        .groupBy("artist_id")
        .agg(
            F.min(F.struct(F.length("artist_name").alias("len"), F.col("artist_name").alias("name"))).alias("best"),
            F.sum("_rows").alias("_rows"),
        )
        .where(F.col("_rows") > 0)
    )
    return best.select("artist_id", F.col("best.name").alias("artist_name"), F.col("artist_id").alias("artist_key"))


def spellings(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct raw spellings with the number of rows carrying each.

    Keys are hashed once per spelling instead of once per row.  The row count
    is carried up to the per-key aggregate (and checked there), which keeps
    this a real pre-aggregation: a bare distinct under a duplicate-insensitive
    ``min`` would be removed by the optimizer, hashing and sorting every raw
    row instead."""
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))


def item_dimension(items: DataFrame, title: str, kind: str) -> DataFrame:
    """One row per item key (normalised title plus artist).

    The representative row has the smallest non-NULL artist id, then the
    shortest title (NULL last), then the smallest title by code point."""
    best = (
        spellings(items, [title, "artist_name"])
        .withColumn("key", item_key(title, "artist_name"))
        .withColumn("aid", artist_id("artist_name"))
        .groupBy("key")
        .agg(
            F.min(
                F.struct(
                    F.col("aid").isNull().alias("no_artist"),
                    F.col("aid"),
                    F.col(title).isNull().alias("no_title"),
                    F.length(title).alias("len"),
                    F.col(title).alias("title"),
                )
            ).alias("best"),
            F.sum("_rows").alias("_rows"),
        )
        .where(F.col("_rows") > 0)
    )
    return best.select(
        F.col("key").alias(f"{kind}_key"),
        F.col("best.title").alias(f"{kind}_name"),
        F.col("best.aid").alias("artist_key"),
        F.col("key").alias(f"{kind}_id"),
    )


def listener_dimension(listeners: DataFrame) -> DataFrame:
    """Distinct (user_id, country, total_scrobbles); fetched_at is ignored."""
    return listeners.select("user_id", "country", "total_scrobbles").distinct()


def artist_facts(top_artists: DataFrame) -> DataFrame:
    """Every top-artists row with its artist id and cleaned play count."""
    return top_artists.select(
        "user_id",
        artist_id("artist_name").alias("artist_id"),
        "rank",
        valid_playcount("playcount").alias("playcount_artist"),
    )


def shared_keys(items: DataFrame, title: str, kind: str, scratch: Scratch) -> DataFrame:
    """The rows of the dimension whose keys several artists may share.

    Two artists share a key only if its text can be split at '::' in two ways,
    or if one of them comes without a title. Keys are found first and stored,
    so that Spark knows how few they are when it joins them. Names without a
    colon are passed over, unless a row without a title may share theirs."""
    text, untitled = joined_names(title, "artist_name"), F.col(title).isNull()
    named = items.where(F.contains("artist_name", F.lit(":")) | (F.contains(F.coalesce(title, F.lit("")), F.lit(":")) & F.col("artist_name").isNotNull()))
    splits = text.rlike("(?s):::|::.*::") | (untitled & text.contains("::"))
    key = item_key(title, "artist_name")
    keys = scratch.keep(named.where(splits).groupBy(key.alias("_key")).agg(F.max(untitled).alias("_untitled")), f"{kind}-keys")
    rows = named if keys.where("_untitled").isEmpty() else items
    return scratch.keep(item_dimension(rows.join(keys, key == keys["_key"], "left_semi"), title, kind), f"{kind}-owners")


def item_facts(items: DataFrame, dimension: DataFrame, title: str, kind: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every list row resolved to its item id and artist id, with the columns ``keep`` as they are.

    The item id is the row's key only when the dimension chose this row's
    artist for that key; a NULL artist or a losing '::' collision gives NULL.
    ``dimension`` needs no more rows than those of :func:`shared_keys`."""
    rows = items.select(
        "user_id",
        item_key(title, "artist_name").alias("_key"),
        F.col("artist_name").alias("_artist"),
        "rank",
        valid_playcount("playcount").alias(f"playcount_{kind}"),
        *keep,
    )
    dim = dimension.select(F.col(f"{kind}_key").alias("_dkey"), F.col("artist_key").alias("_dartist"))
    # Keys are never NULL; the null-safe comparison only keeps the optimizer
    # from adding an IS NOT NULL test on the key that it would push below the
    # dimension's aggregate, hashing every raw row a second time.
    joined = rows.join(dim, rows["_key"].eqNullSafe(dim["_dkey"]), "left")
    # The artist is hashed only where a key has another owner or the id is asked for.
    artist = artist_id("_artist")
    owned = F.col("_artist").isNotNull() & (F.col("_dartist").isNull() | (F.col("_dartist") == artist))
    return joined.select(
        "user_id",
        F.when(owned, F.col("_key")).alias(f"{kind}_id"),
        artist.alias("artist_id"),
        "rank",
        f"playcount_{kind}",
        *keep,
    )


def exported_facts(items: DataFrame, title: str, kind: str, keep: Sequence[str] = (), owners: DataFrame | None = None) -> DataFrame:
    """Facts of exported ``items``; their keys' artists are looked up in all exports ``owners``, by default the same rows."""
    shared = shared_keys(items if owners is None else owners, title, kind, Scratch(items.sparkSession, f"{kind}-facts"))
    return item_facts(items, shared, title, kind, keep)


@dataclass(frozen=True)
class Warehouse:
    """The seven warehouse tables as lazy DataFrames."""

    dim_artist: DataFrame
    dim_track: DataFrame
    dim_album: DataFrame
    dim_user: DataFrame
    fact_artists: DataFrame
    fact_tracks: DataFrame
    fact_albums: DataFrame
    #: The track lists without track ids, if they come cheaper than the facts.
    listed_tracks: DataFrame | None = None

    @property
    def track_artists(self) -> DataFrame:
        """user_id, artist_id, rank and playcount_track of every track row, for questions about artists alone."""
        rows = self.fact_tracks if self.listed_tracks is None else self.listed_tracks
        return rows.select("user_id", "artist_id", "rank", "playcount_track")

    @classmethod
    def from_raw(cls, raw: RawTables) -> "Warehouse":
        return ExportedWarehouse(raw)

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        return cls.from_raw(RawTables.read(spark, source_dir))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Open a stored warehouse (one Parquet directory per table)."""
        return cls(*(spark.read.parquet(f"{path.rstrip('/')}/{name}") for name in WAREHOUSE_TABLES))

    def replaced(self, **tables: DataFrame) -> "Warehouse":
        """This warehouse with other rows in some of its tables."""
        other = copy(self)
        vars(other).update(tables)
        return other

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_TABLES}

    def register_views(self) -> None:
        """Expose the tables to SQL under their warehouse names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


class ExportedWarehouse(Warehouse):
    """The warehouse tables straight from the raw exports, each made when it is first asked for.

    Only then are the keys found that several tracks' or albums' artists may
    share: with these few, facts need neither the dimension nor a shuffle."""

    __repr__ = object.__repr__

    def __init__(self, raw: RawTables):
        vars(self)["raw"] = raw

    dim_artist = cached_property(lambda self: artist_dimension(self.raw.top_artists, self.raw.top_tracks, self.raw.top_albums))
    dim_track = cached_property(lambda self: item_dimension(self.raw.top_tracks, "track_name", "track"))
    dim_album = cached_property(lambda self: item_dimension(self.raw.top_albums, "album_name", "album"))
    dim_user = cached_property(lambda self: listener_dimension(self.raw.listeners))
    fact_artists = cached_property(lambda self: artist_facts(self.raw.top_artists))
    fact_tracks = cached_property(lambda self: exported_facts(self.raw.top_tracks, "track_name", "track"))
    fact_albums = cached_property(lambda self: exported_facts(self.raw.top_albums, "album_name", "album"))
    listed_tracks = cached_property(lambda self: artist_facts(self.raw.top_tracks).withColumnRenamed("playcount_artist", "playcount_track"))


def _norm_sql(x: str) -> str:
    # DuckDB lower-cases dotted capital I without its combining dot; the JVM's
    # root locale keeps it, so it is spelled out before lower-casing.
    return f"trim(lower(replace({x}, 'İ', 'i' || chr(775))), ' ')"


def _playcount_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _item_sql(kind: str, table: str, title: str) -> str:
    key = f"sha256(concat_ws('::', {_norm_sql(title)}, {_norm_sql('artist_name')}))"
    aid = f"sha256({_norm_sql('artist_name')})"
    return f"""
dim_{kind} AS (
  SELECT k AS {kind}_key, {title} AS {kind}_name, aid AS artist_key, k AS {kind}_id FROM (
    SELECT k, {title}, aid, row_number() OVER (
             PARTITION BY k ORDER BY aid NULLS LAST, length({title}) NULLS LAST, {title} NULLS LAST) AS rn
    FROM (SELECT {key} AS k, {aid} AS aid, {title} FROM (SELECT DISTINCT {title}, artist_name FROM {table}) s) s2
  ) s3 WHERE rn = 1),
fact_{kind}s AS (
  SELECT t.user_id, CASE WHEN d.{kind}_key IS NOT NULL THEN t.k END AS {kind}_id, t.aid AS artist_id, t.rank,
         t.pc AS playcount_{kind}
  FROM (SELECT user_id, rank, {key} AS k, {aid} AS aid, {_playcount_sql('playcount')} AS pc FROM {table}) t
  LEFT JOIN dim_{kind} d ON d.{kind}_key = t.k AND d.artist_key = t.aid),"""


# Reference SQL (DuckDB) for the seven warehouse tables over the raw views
# listeners, top_artists, top_tracks and top_albums, as a WITH prefix that
# the reference SQL of every analysis starts from.
WAREHOUSE_SQL = f"""WITH
dim_artist AS (
  SELECT aid AS artist_id, artist_name, aid AS artist_key FROM (
    SELECT aid, artist_name, row_number() OVER (
             PARTITION BY aid ORDER BY length(artist_name) NULLS LAST, artist_name NULLS LAST) AS rn
    FROM (SELECT sha256({_norm_sql('artist_name')}) AS aid, artist_name FROM (
            SELECT artist_name FROM top_artists UNION SELECT artist_name FROM top_tracks
            UNION SELECT artist_name FROM top_albums) n) n2
  ) n3 WHERE rn = 1),
dim_user AS (SELECT DISTINCT user_id, country, total_scrobbles FROM listeners),
fact_artists AS (
  SELECT user_id, sha256({_norm_sql('artist_name')}) AS artist_id, rank,
         {_playcount_sql('playcount')} AS playcount_artist FROM top_artists),{_item_sql('track', 'top_tracks', 'track_name')}{_item_sql('album', 'top_albums', 'album_name')}
noop AS (SELECT 1)
"""

ARTIST_DIMENSION_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_artist"
TRACK_DIMENSION_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_track"
ALBUM_DIMENSION_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_album"
LISTENER_DIMENSION_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_user"
ARTIST_FACTS_SQL = WAREHOUSE_SQL + "SELECT * FROM fact_artists"
TRACK_FACTS_SQL = WAREHOUSE_SQL + "SELECT * FROM fact_tracks"
ALBUM_FACTS_SQL = WAREHOUSE_SQL + "SELECT * FROM fact_albums"


def results_sql(results: list[tuple[str, str]], select: str) -> str:
    """Reference SQL that names other results' SQL as CTEs, then selects."""
    parts = [WAREHOUSE_SQL.rstrip()]
    for name, sql in results:
        body = sql[len(WAREHOUSE_SQL):].strip()
        parts.append(f",\n{name} AS (\n{_inline(body)}\n)")
    return "".join(parts) + "\n" + select


def _inline(body: str) -> str:
    """Turn ', a AS (...), b AS (...) SELECT ...' into a subquery with its own WITH."""
    body = body.strip()
    if body.startswith(","):
        return "WITH " + body[1:].strip()
    return body
