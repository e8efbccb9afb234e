"""Hand-made cases for the analyses' edge rules (ties, NULLs, empty input)."""

from __future__ import annotations

from ranklens.plans import popularity, positions, quality, sharing
from ranklens.plans.catalog import Results
from ranklens.plans import reports
from tests.helpers import baskets_as_artists, canon, warehouse


def _artist_rows(spec):
    """spec: list of (artist, listeners, plays per row) -> artist-list rows."""
    rows = []
    for artist, listeners, plays in spec:
        for u in range(listeners):
            rows.append((100 + u, 1, artist, str(plays // listeners)))
    return rows


def test_leaderboard_ties_share_a_ranking(spark):
    w = warehouse(spark, artists=_artist_rows([("A", 3, 51), ("B", 2, 20), ("C", 2, 20), ("D", 1, 10)]))
    got = popularity.top_artists_by_listeners(w).orderBy("ranking", "artist_id").collect()
    assert [r.ranking for r in got] == [1, 2, 2, 4]
    assert [round(r.participation_percentage, 6) for r in got] == [round(51 / 101 * 100, 6)] + \
        [round(20 / 101 * 100, 6)] * 2 + [round(10 / 101 * 100, 6)]
    top2 = popularity.top_artists_by_listeners(w, k=2).collect()
    assert len(top2) == 2 and sorted(r.ranking for r in top2) == [1, 2]


def test_leaderboard_with_no_valid_plays(spark):
    w = warehouse(spark, artists=[(1, 1, "A", "0"), (2, 1, "B", "n/a")])
    got = {r.artist_id is not None: r.participation_percentage for r in popularity.top_artists_by_listeners(w).collect()}
    assert list(got.values()) == [None]


def test_mention_statistics(spark):
    w = warehouse(spark, artists=baskets_as_artists({1: "ABCD", 2: "BCD", 3: "CD", 4: "D"}))
    row = popularity.artist_mention_stats(w).collect()[0]
    assert (row.average, row.median, round(row.standard_deviation, 6)) == (2.5, 2.5, 1.290994)
    empty = warehouse(spark, artists=[(1, 1, None, "1")])
    assert tuple(popularity.artist_mention_stats(empty).collect()[0]) == (None, None, None)


def _mentions(spark, counts: dict[str, int]):
    rows = []
    for artist, n in counts.items():
        rows += [(i, 1, artist, "1") for i in range(n)]
    return warehouse(spark, artists=rows)


def test_long_tail_head(spark):
    w = _mentions(spark, {"A": 5, "B": 3, "C": 1, "D": 1})
    assert canon([(r.mentions_percentage,) for r in popularity.long_tail_head(w).collect()]) == [(50.0,), (80.0,)]
    assert popularity.long_tail_head_share(w).collect()[0].value == 50.0
    assert [r.mentions_percentage for r in popularity.long_tail_head(_mentions(spark, {"A": 6, "B": 2, "C": 2})).collect()] == [60.0]
    assert popularity.long_tail_head(_mentions(spark, {"A": 5, "B": 5})).count() == 0


def test_items_per_user_discrete_median(spark):
    w = warehouse(spark, artists=baskets_as_artists({1: "A", 2: "AB", 3: "ABC", 4: "ABCD"}))
    row = sharing.items_per_user_stats(w).collect()[0]
    assert row.median == 2.0 and row.average == 2.5


def test_shared_prefixes(spark):
    w = warehouse(spark, artists=baskets_as_artists({1: "ABC", 2: "ABC", 3: "BAC", 4: "AB", 5: "AB"}))
    rows = sharing.shared_top3_artist_lists(w).collect()
    assert [(r.total_users, r.ranking_triple, r.artist_id_3 is None) for r in rows] == [(2, 1, False), (2, 1, True)] or \
        [(r.total_users, r.ranking_triple, r.artist_id_3 is None) for r in rows] == [(2, 1, True), (2, 1, False)]


def test_loyal_listeners(spark):
    def tracks(user, artists):
        return [(user, i, f"t{user}{i}", a, "1") for i, a in enumerate(artists, start=1)]

    w = warehouse(spark, tracks=tracks(1, "AAAAA") + tracks(2, "BBBBB") + tracks(3, "AAAAB") + tracks(4, "AAAA"))
    got = sorted((r.loyal_user_count for r in sharing.loyal_listeners(w).collect()))
    assert got == [1, 1]
    assert sharing.loyal_listeners_total(w).collect()[0].value == 2
    assert sharing.loyal_listeners_total(warehouse(spark, tracks=tracks(4, "AAAA"))).collect()[0].value == 0


def test_pairs_and_trios(spark):
    w = warehouse(spark, artists=baskets_as_artists({1: "ABC", 2: "ABCD", 3: "AAB"}))
    dim = {r.artist_id: r.artist_name for r in w.dim_artist.collect()}
    pairs = {frozenset((dim[r.artist_1], dim[r.artist_2])): r.total_users for r in sharing.artist_pairs(w).collect()}
    assert pairs == {frozenset("AB"): 3, frozenset("AC"): 2, frozenset("BC"): 2, frozenset("AD"): 1,
                     frozenset("BD"): 1, frozenset("CD"): 1}
    trios = {frozenset(dim[x] for x in (r.artist_1, r.artist_2, r.artist_3)): r.total_users
             for r in sharing.artist_trios(w).collect()}
    assert trios == {frozenset("ABC"): 2, frozenset("ABD"): 1, frozenset("ACD"): 1, frozenset("BCD"): 1}
    three = sharing.artist_trios(w, candidates=3).collect()
    assert [frozenset(dim[x] for x in (r.artist_1, r.artist_2, r.artist_3)) for r in three] == [frozenset("ABC")]


def test_pair_pruning_matches_full_count(spark):
    import random

    rnd = random.Random(3)
    b = {u: "".join(rnd.sample("ABCDEFGHIJKLMNOP", rnd.randint(1, 9))) for u in range(60)}
    w = warehouse(spark, artists=baskets_as_artists(b))
    from ranklens.operators.lists import baskets, top_pairs

    from ranklens.operators.lists import top_combinations_exact

    rows = baskets(w.fact_artists, "artist_id")
    for k in (1, 5, 50):
        assert canon(top_pairs(rows, k, candidates=3).collect()) == canon(top_pairs(rows, k, candidates=None).collect())
        assert canon(top_pairs(rows, k, candidates=12).collect()) == canon(top_pairs(rows, k, candidates=None).collect())
        names = ["a", "b", "c"]
        full = canon(top_combinations_exact(rows, 3, k, names, candidates=None).collect())
        assert canon(top_combinations_exact(rows, 3, k, names, candidates=4).collect()) == full
        assert canon(top_combinations_exact(rows, 3, k, names, candidates=16).collect()) == full


def test_reciprocal_rank_leaders(spark):
    w = warehouse(spark, artists=[(1, 1, "A", "1"), (2, 2, "B", "1"), (3, 2, "B", "1"), (4, 2, "B", "1"),
                                  (5, 0, "C", "1"), (6, None, "C", "1")])
    got = positions.global_top5_reciprocal_rank(w).collect()
    dim = {r.artist_id: r.artist_name for r in w.dim_artist.collect()}
    assert [(r.ranking, dim[r.artist_id], r.users) for r in got][:2] == [(1, "B", 0), (2, "A", 1)]


def test_heavy_listener_cohort_boundary(spark):
    def tracks(user, n):
        return [(user, i, f"t{i}", "X", "1") for i in range(1, n + 1)]

    w = warehouse(spark, tracks=tracks(1, 40) + tracks(2, 41), artists=[(1, 1, "A", "1"), (2, 1, "B", "1")])
    got = positions.heavy_listener_favourites(w).collect()
    dim = {r.artist_id: r.artist_name for r in w.dim_artist.collect()}
    assert [(r.ranking, dim[r.artist_id], r.users) for r in got] == [(1, "B", 1)]


def test_cross_list_popularity(spark):
    w = warehouse(spark, tracks=[(1, 1, "x", "A", "1"), (2, 1, "y", "A", "1"), (3, 1, "z", "A", "1")],
                  artists=[(1, 1, "B", "1"), (2, 1, "B", "1")])
    dim = {r.artist_id: r.artist_name for r in w.dim_artist.collect()}
    got = sorted((dim[r.artist_id], r.song_frequency, r.artist_frequency, r.difference)
                 for r in quality.cross_list_popularity(w).collect())
    assert got == [("A", 3, 0, 3), ("B", 0, 2, 2)]


def test_incomplete_and_outliers(spark):
    def artists(user, n):
        return [(user, i, f"a{i}", "1") for i in range(1, n + 1)]

    full = [(u, i, f"t{i}", "X", "1") for u in (1, 2) for i in range(1, 51)]
    albums = [(u, i, f"b{i}", "X", "1") for u in (1, 2) for i in range(1, 51)]
    w = warehouse(spark, listeners=[(1, "CR", 5), (2, "CR", 5), (3, "CR", 5), (3, "MX", 5)],
                  artists=artists(1, 49) + artists(2, 50), tracks=full, albums=albums)
    assert quality.incomplete_users_count(w).collect()[0][0] == 3
    ten = warehouse(spark, artists=[(u, 1, "A", "1") for u in range(10)])
    assert quality.outlier_users_count(ten).collect()[0][0] == 10


def test_low_coverage_boundary(spark):
    w = _mentions(spark, {"A": 4, "B": 5})
    got = quality.low_coverage_artists(w).collect()
    assert [r.appearances for r in got] == [4]
    assert quality.low_coverage_count(w).collect()[0].value == 1


def test_reports_drop_rows_with_null_slots(spark):
    w = warehouse(spark, artists=baskets_as_artists({1: "ABC", 2: "ABC", 3: "AB", 4: "AB"}))
    r = Results(w)
    assert r.get("shared_top3_artist_lists").count() == 2
    names = [tuple(x) for x in reports.report_duplicate_artists(r).collect()]
    assert names == [("A", "B", "C", 2)]


def test_relative_to_leader_labels(spark):
    long_name = "An Artist With A Very Long Name"
    w = _mentions(spark, {long_name: 4, "Short": 2})
    got = [tuple(r) for r in reports.relative_to_leader(Results(w)).collect()]
    assert got == [(1, long_name[:20] + "...", 4, 100.0), (2, "Short", 2, 50.0)]


def test_share_of_selection_ends_at_100(spark):
    w = warehouse(spark, artists=_artist_rows([("A", 3, 51), ("B", 2, 20), ("C", 2, 20), ("D", 1, 10)]))
    rows = reports.share_of_selection(Results(w)).collect()
    assert round(rows[-1].end_pct, 9) == 100.0 and rows[0].start_pct == 0.0


def test_lookups_cut_names(spark):
    name = "n" * 600
    w = warehouse(spark, artists=[(1, 1, name, "1")], tracks=[(1, 1, name, name, "1")],
                  albums=[(1, 1, name, name, "1")])
    r = Results(w)
    assert {len(x.name) for x in r.get("artist_name_lookup").collect()} == {500}
    assert {len(x.name) for x in r.get("song_name_lookup").collect()} == {450}
    assert {len(x.name) for x in r.get("album_name_lookup").collect()} == {500}


def test_key_audits(spark):
    from ranklens.plans.publish import key_audit, orphan_audit

    keys = spark.createDataFrame([("A",), ("A",), ("D",), (None,)], "id string")
    lookup = spark.createDataFrame([("A", "a")], "id string, name string")
    assert tuple(key_audit(keys, ["id"], "t").collect()[0]) == ("t", 1, 1)
    assert orphan_audit(keys, "id", lookup, "t").collect()[0].orphans == 1


def test_distinct_items_for_listeners_without_lists(spark):
    w = warehouse(spark, listeners=[(1, "CR", 5), (1, "CR", 5), (1, "MX", 5)])
    got = sharing.distinct_items_per_user(w).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, 0), (1, 0, 0, 0)]
    assert sharing.items_per_user(w).count() == 0
    assert quality.incomplete_users_count(w).collect()[0][0] == 2


def test_artist_rank_shifts_compare_the_two_newest_exports(spark):
    import datetime as dt

    from ranklens.plans.snapshots import artist_rank_shifts
    from ranklens.plans.warehouse import artist_dimension
    from tests.helpers import raw_tables

    t0 = dt.datetime(2026, 3, 1)
    t1, t2 = t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=2)
    rows = [
        (1, 1, "A", "9", t0), (1, 2, "B", "9", t0),            # oldest export: ignored
        (1, 3, "A", "9", t1), (1, 1, "B", "9", t1), (1, 2, "C", "9", t1),
        (1, 1, "A", "9", t2), (1, 2, "B", "9", t2), (1, 4, "A", "9", t2),
        (2, 1, "A", "9", t2),                                   # one export only
        (3, 2, "B", "9", t1), (3, 2, "B", "9", t2), (3, None, "C", "9", t2),
    ]
    raw = raw_tables(spark, artists=rows)
    names = {r.artist_id: r.artist_name
             for r in artist_dimension(raw.top_artists, raw.top_tracks, raw.top_albums).collect()}
    got = {names[r.artist_id]: tuple(r)[1:] for r in artist_rank_shifts(raw).collect()}
    assert got == {"A": (1, 2.0, 1, 0, 0), "B": (2, -0.5, 0, 1, 1)}


def test_artist_rank_shifts_hash_artists_after_the_last_shuffle(spark):
    from ranklens.plans.snapshots import artist_rank_shifts
    from tests.helpers import raw_tables

    rows = artist_rank_shifts(raw_tables(spark, artists=[(1, 1, "A", "1")]))
    _, *below = rows._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert below and not any("sha2(" in part for part in below)
