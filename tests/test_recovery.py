"""Tables that survive a stop at any step, and sums beyond 64 bits."""

from __future__ import annotations

from ranklens.operators.ranking import leaderboard, reciprocal_rank_leaders
from ranklens.streaming.leaderboard import stream_artist_mentions


def test_scores_and_plays_beyond_64_bits(spark):
    top = spark.range(10_000_000).selectExpr("'a' AS artist_id", "1 AS rank")
    assert reciprocal_rank_leaders(top).first()["users"] == 10_000_000
    facts = spark.createDataFrame([("a", 1, 2**63 - 1), ("a", 2, 5), ("b", 1, 7)], "artist_id string, user_id long, playcount long")
    assert [r["artist_id"] for r in leaderboard(facts, "artist_id", "playcount").collect()] == ["a", "b"]


def test_streams_read_folders_of_part_files(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/top_artists.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / "in" / "top_artists.parquet"))
    found = stream_artist_mentions(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    whole = stream_artist_mentions(spark, sf0001, str(tmp_path / "whole"))
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty() and not found.isEmpty()
