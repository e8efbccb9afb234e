"""One clean list per listener and kind, and the rows that did not fit with their reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklens.functions import artist_id, valid_playcount
from ranklens.plans.warehouse import WAREHOUSE_SQL, item_facts, shared_keys, _norm_sql, _playcount_sql
from ranklens.sources.raw import RawTables
from ranklens.sources.scratch import Scratch
from ranklens.sources.store import TableStore

_RAW = ("user_id", "rank", "title", "artist_name", "playcount", "fetched_at")


def _exported(raw: RawTables, kind: str) -> DataFrame:
    """The list rows of one kind as exported; artists have no title."""
    rows = raw.table(f"top_{kind}s")
    return rows.withColumn("title", F.lit(None).cast("string") if kind == "artist" else F.col(f"{kind}_name")).select(*_RAW)


def _identified(rows: DataFrame, kind: str, owners: DataFrame | None) -> DataFrame:
    """Adds item_id and the valid play count as ``plays``."""
    if kind == "artist":
        return rows.withColumn("item_id", artist_id("artist_name")).withColumn("plays", valid_playcount("playcount"))
    kept = [c for c in rows.columns if c not in ("user_id", "rank")]
    return item_facts(rows, owners, "title", kind, keep=kept).select(
        *rows.columns, F.col(f"{kind}_id").alias("item_id"), F.col(f"playcount_{kind}").alias("plays"))


def judged_rows(raw: RawTables, kind: str, scratch: Scratch) -> DataFrame:
    """Every list row of one kind with the reason why it is set aside, or with its position in the clean list.

    Rows are dealt by listener once, with their names; the much longer ids are
    worked out after that, and nothing later needs another shuffle."""
    rows = _exported(raw, kind)
    fit = F.col("user_id").isNotNull() & F.col("fetched_at").isNotNull()
    dated = rows.where(fit)
    # A grouped maximum and a join, rather than a window, since one listener may have very many rows.
    newest = dated.groupBy("user_id").agg(F.max("fetched_at").alias("_newest"))
    owners = None if kind == "artist" else shared_keys(rows, "title", kind, scratch)
    listed = _identified(dated.repartition("user_id").join(newest, "user_id"), kind, owners)
    name = F.col("artist_name" if kind == "artist" else "title")
    reason = (F.when(F.col("fetched_at") < F.col("_newest"), "outdated")
              .when(F.col("item_id").isNull() | name.isNull(), "no_item")
              .when(F.col("rank").isNull() | (F.col("rank") < 1), "bad_rank"))
    best_first = [F.asc("rank"), F.desc_nulls_last("plays")]
    repeat = F.row_number().over(Window.partitionBy("user_id", "reason", "item_id").orderBy(*best_first))
    judged = listed.withColumn("reason", reason).withColumn(
        "reason", F.when(F.col("reason").isNull() & (repeat > 1), "repeated_item").otherwise(F.col("reason")))
    position = F.row_number().over(Window.partitionBy("user_id", "reason").orderBy(*best_first, "item_id"))
    unfit = rows.where(~fit).withColumn("reason", F.when(F.col("user_id").isNull(), "no_user").otherwise("no_date"))
    return judged.withColumn("position", position).drop("_newest").unionByName(unfit, allowMissingColumns=True).withColumn("kind", F.lit(kind))


def build_clean_lists(raw: RawTables, store: TableStore) -> DataFrame:
    """Stores ``clean_lists`` and ``set_aside`` and returns the clean lists.

    A row is set aside for the first reason that holds: no_user, no_date,
    outdated (the listener has a later export of that kind), no_item, bad_rank
    and repeated_item (the best-placed row of an item stays, then the one with
    most plays). Clean rows are numbered from 1 without gaps; rows set aside
    keep their exported values. Together they are all exported rows."""
    scratch = Scratch(store.spark, "clean-lists")
    store.write(reduce(DataFrame.unionByName, [judged_rows(raw, kind, scratch) for kind in ("artist", "track", "album")]), "judged_rows")
    judged = store.read("judged_rows")
    store.write(judged.where("reason is not null").select("kind", "reason", *_RAW), "set_aside")
    store.write(judged.where("reason is null").select("kind", "user_id", "position", "item_id", F.col("plays").alias("playcount")), "clean_lists")
    return store.read("clean_lists")


def _rows_sql(kind: str, title: str) -> str:
    key = f"sha256(concat_ws('::', {_norm_sql(title)}, {_norm_sql('artist_name')}))"
    return f"""SELECT '{kind}', user_id, rank, {_playcount_sql('playcount')}, fetched_at, {title}, d.{kind}_id
  FROM top_{kind}s LEFT JOIN (SELECT {kind}_key, artist_key, {kind}_id FROM dim_{kind}) d ON d.{kind}_key = {key} AND d.artist_key = sha256({_norm_sql('artist_name')})"""


CLEAN_LISTS_BUILD_SQL = WAREHOUSE_SQL + f""",
r(kind, user_id, rank, playcount, fetched_at, title, item_id) AS (
  SELECT 'artist', user_id, rank, {_playcount_sql('playcount')}, fetched_at, artist_name, sha256({_norm_sql('artist_name')}) FROM top_artists
  UNION ALL {_rows_sql('track', 'track_name')} UNION ALL {_rows_sql('album', 'album_name')}),
u AS (SELECT * FROM r WHERE user_id IS NOT NULL AND fetched_at IS NOT NULL
      QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY kind, user_id)),
c AS (SELECT * FROM u WHERE title IS NOT NULL AND item_id IS NOT NULL AND rank >= 1
      QUALIFY row_number() OVER (PARTITION BY kind, user_id, item_id ORDER BY rank, playcount DESC NULLS LAST) = 1)
SELECT kind, user_id, CAST(row_number() OVER (PARTITION BY kind, user_id ORDER BY rank, playcount DESC NULLS LAST, item_id) AS INTEGER) AS position,
       item_id, playcount FROM c"""
