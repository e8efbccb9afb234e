"""Streams with a repeating trigger hand their queries and a current result to the caller."""

from __future__ import annotations

from ranklens.streaming.leaderboard import start_artist_leaderboard
from ranklens.streaming.volume import start_export_volume
from tests.helpers import raw_tables

EVERY_SECOND = {"processingTime": "1 second"}


def _arrive(spark, folder, number, rows):
    raw_tables(spark, artists=rows).top_artists.write.parquet(f"{folder}/top_artists_{number}.parquet")


def test_results_follow_new_files(spark, tmp_path):
    folder = str(tmp_path / "in")
    _arrive(spark, folder, 1, [(1, 1, "A", "5"), (2, 1, "B", "1"), (3, 1, "B", "1")])
    for kind, title in (("tracks", "track"), ("albums", "album")):
        getattr(raw_tables(spark, **{kind: [(1, 1, "T", "A", "1")]}), f"top_{kind}").write.parquet(f"{folder}/top_{kind}.parquet")
    board = start_artist_leaderboard(spark, folder, str(tmp_path / "board"), trigger=EVERY_SECOND)
    volume = start_export_volume(spark, folder, str(tmp_path / "volume"), trigger=EVERY_SECOND)
    try:
        for query in board.queries + volume.queries:
            query.processAllAvailable()
        assert [r["listeners"] for r in board.read().orderBy("ranking").collect()] == [2, 1]
        _arrive(spark, folder, 2, [(u, 1, "A", "5") for u in range(4, 8)])
        for query in board.queries + volume.queries:
            query.processAllAvailable()
        assert [r["listeners"] for r in board.read().orderBy("ranking").collect()] == [5, 2]
        assert {r["kind"]: (r["rows"], r["users"]) for r in volume.read().collect()} == {
            "artist": (7, 7), "track": (1, 1), "album": (1, 1)}
    finally:
        board.stop()
        volume.stop()
    assert not any(q.isActive for q in board.queries + volume.queries)
