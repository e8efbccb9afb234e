"""Summaries, contradicting play counts and whole-result reports on made-up rows."""

from __future__ import annotations

from ranklens.plans import batches
from ranklens.plans.reconciliation import play_count_reconciliation
from ranklens.plans.reports import WHOLE_RESULT_REPORTS
from ranklens.plans.summaries import listener_summaries
from ranklens.sources.store import TableStore
from tests.helpers import baskets_as_artists, canon, raw_tables


def test_summaries_of_three_listeners_and_one_without_artists(spark, tmp_path):
    raw = raw_tables(spark, artists=baskets_as_artists({1: "AB", 2: "A", 3: "A"}), tracks=[(4, 3, "Song", "A", "1")])
    found = {r["user_id"]: tuple(r)[1:] for r in listener_summaries(raw, TableStore(spark, str(tmp_path))).collect()}
    assert found[1] == ("A", None, None, 2, "B", 2.0, 0.0)
    assert found[2] == found[3] == ("A", None, None, 1, "A", 3.0, 100 / 3)
    assert found[4] == (None, "Song", None, None, None, None, None)


def test_contradicting_play_counts(spark):
    """Listener 1 has more plays of tracks than of their artist, 2 equal ones, 3 more plays than fit 64 bits."""
    most = str(2**63 - 1)
    raw = raw_tables(
        spark, listeners=[(1, "Peru", 10), (2, "Peru", None), (3, "Peru", 2**63 - 1)],
        artists=[(1, 1, "A", "10"), (2, 1, "A", "5"), (3, 1, "A", most), (3, 2, "B", most)],
        tracks=[(1, 1, "T", "A", "6"), (1, 2, "t ", "a", "7"), (1, 3, "U", "A", "4"), (2, 1, "T", "A", "5"), (3, 1, "V", "C", "9")],
        albums=[(1, 1, "L", "A", "n/a")])
    found = [(r["check"], r["user_id"], int(r["part_plays"]), r["whole_plays"]) for r in play_count_reconciliation(raw).collect()]
    assert sorted(found) == [("artists_over_profile", 3, 2 * (2**63 - 1), 2**63 - 1), ("tracks_over_artist", 1, 11, 10)]


def test_reports_of_whole_results(spark, tmp_path):
    raw = raw_tables(spark, listeners=[(1, "Peru", 5)], artists=baskets_as_artists({1: "ABC", 2: "AB"}) + [(3, 1, None, "1")])
    warehouse, results, reports = (TableStore(spark, str(tmp_path / name)) for name in ("warehouse", "results", "reports"))
    batches.build_warehouse(spark, raw, warehouse)
    for _ in range(2):
        counts = batches.build_reports(spark, warehouse.root, results, reports, WHOLE_RESULT_REPORTS)
    counts = dict(map(tuple, counts.collect()))
    assert len(counts) == 13 and counts["report_same_artist_top_two_tracks"] == 0
    assert reports.read("report_average_artist_position").columns[0] == "name"
    pairs = reports.read("report_top_two_artist_pairs")
    assert pairs.columns[:2] == ["artist1", "artist2"] and canon(pairs.select("artist1", "artist2").collect()) == [("A", "B")]
    assert all(column not in reports.read(name).columns for name in counts for column in ("artist_id", "id_artist_position_1"))
