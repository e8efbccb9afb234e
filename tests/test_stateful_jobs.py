"""Stores, restarts and streams: repeated runs store the same tables, a
restart neither loses nor doubles rows, and streams end equal to the batch
results over everything they read."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ranklens.plans import batches, popularity
from ranklens.plans.catalog import Results
from ranklens.plans.warehouse import Warehouse
from ranklens.sources.raw import RawTables
from ranklens.sources.store import TableStore
from ranklens.streaming.leaderboard import stream_artist_leaderboard, stream_artist_mentions
from ranklens.streaming.volume import export_volume_by_day
from tests.helpers import canon

T = dt.datetime(2026, 3, 1, 12, 0, 0)


def write_artists(folder: str, name: str, rows: list[tuple]) -> None:
    table = pa.table({
        "user_id": pa.array([r[0] for r in rows], pa.int64()),
        "rank": pa.array([r[1] for r in rows], pa.int32()),
        "artist_name": pa.array([r[2] for r in rows], pa.string()),
        "playcount": pa.array([r[3] for r in rows], pa.string()),
        "fetched_at": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, name))


def write_titles(folder: str, name: str, title: str, rows: list[tuple]) -> None:
    table = pa.table({
        "user_id": pa.array([r[0] for r in rows], pa.int64()),
        "rank": pa.array([r[1] for r in rows], pa.int32()),
        title: pa.array([r[2] for r in rows], pa.string()),
        "artist_name": pa.array([r[3] for r in rows], pa.string()),
        "playcount": pa.array([r[4] for r in rows], pa.string()),
        "fetched_at": pa.array([r[5] for r in rows], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, name))


FIRST = [(1, 1, "A", "10", T), (1, 2, "B", "5", T), (2, 1, "A", "3", T), (2, 2, "a ", "x", T),
         (None, 1, "C", "7", T), (3, 1, None, "1", T)]
# Late rows: an older export of user 1 and a repeat of a row already read.
SECOND = [(1, 1, "B", "4", T - dt.timedelta(days=3)), (2, 1, "A", "3", T), (4, 1, "C", "2", T + dt.timedelta(days=1))]


def test_streams_restart_without_double_counting(spark, tmp_path):
    src = str(tmp_path / "exports")
    os.makedirs(src)
    root = str(tmp_path / "state")
    write_artists(src, "top_artists-1.parquet", FIRST)
    stream_artist_mentions(spark, src, root + "/m")
    stream_artist_leaderboard(spark, src, root + "/l")
    write_artists(src, "top_artists-2.parquet", SECOND)
    mentions = stream_artist_mentions(spark, src, root + "/m")
    board = stream_artist_leaderboard(spark, src, root + "/l")
    again = stream_artist_mentions(spark, src, root + "/m")
    batch = Warehouse.from_raw(RawTables(
        spark.createDataFrame([], "user_id BIGINT, country STRING, total_scrobbles BIGINT, fetched_at TIMESTAMP"),
        spark.read.parquet(src), spark.createDataFrame([], "user_id BIGINT, rank INT, track_name STRING, "
                                                           "artist_name STRING, playcount STRING, fetched_at TIMESTAMP"),
        spark.createDataFrame([], "user_id BIGINT, rank INT, album_name STRING, artist_name STRING, "
                                  "playcount STRING, fetched_at TIMESTAMP")))
    assert canon(mentions.collect()) == canon(popularity.artist_mentions(batch).collect())
    assert canon(again.collect()) == canon(mentions.collect())
    assert canon(board.collect()) == canon(popularity.top_artists_by_listeners(batch).collect())


def test_volume_counts_late_rows_in_their_day(spark, tmp_path):
    src = str(tmp_path / "exports")
    os.makedirs(src)
    write_artists(src, "top_artists-1.parquet", FIRST)
    write_titles(src, "top_tracks-1.parquet", "track_name", [(1, 1, "x", "A", "1", T)])
    write_titles(src, "top_albums-1.parquet", "album_name", [(1, 1, "y", "A", "1", None)])
    root = str(tmp_path / "vol")
    export_volume_by_day(spark, src, root)
    write_artists(src, "top_artists-2.parquet", SECOND)
    got = {(r.kind, r.day): (r.rows, r.users, r.lists) for r in export_volume_by_day(spark, src, root).collect()}
    day = T.date()
    assert got[("artist", day)] == (7, 3, 3)
    assert got[("artist", day - dt.timedelta(days=3))] == (1, 1, 1)
    assert got[("artist", day + dt.timedelta(days=1))] == (1, 1, 1)
    assert got[("track", day)] == (1, 1, 1)
    assert ("album", day) not in got


def test_results_reload_by_name(spark, data_root, tmp_path):
    raw = RawTables.read(spark, os.path.join(data_root, "sf0.001"))
    wh = TableStore(spark, str(tmp_path / "wh"))
    batches.build_warehouse(spark, raw, wh)
    res = TableStore(spark, str(tmp_path / "res"))
    counts = {r.result_name: r.row_count for r in batches.results_batch(spark, wh.root, res, "popularity").collect()}
    fresh = Results(Warehouse.from_raw(raw))
    for name, n in counts.items():
        assert canon(res.read(name).collect()) == canon(fresh.get(name).collect())
        assert n == res.read(name).count()
