"""Hand-made cases for name normalisation, keys, play counts and facts."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ranklens.functions import artist_id, valid_playcount
from ranklens.plans.warehouse import item_dimension, item_facts, shared_keys
from ranklens.sources.scratch import Scratch
from tests.helpers import canon, raw_tables, warehouse


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_spellings_of_one_artist_share_an_id(spark):
    # Made-up list rows: one name in several spellings, as exports carry them.
    composed = "Björk"
    decomposed = "Björk"
    w = warehouse(spark, artists=[(1, 1, composed, "1"), (1, 2, " björk ", "1"), (2, 1, "BJÖRK", "1"),
                                  (2, 2, decomposed, "1"), (3, 1, "Björk\t", "1")])
    dim = {r.artist_id: r.artist_name for r in w.dim_artist.collect()}
    assert dim[sha("björk")] == "BJÖRK"  # shortest spelling, then smallest code point
    assert dim[sha("björk")] == decomposed
    assert dim[sha("björk\t")] == "Björk\t"
    assert len(dim) == 3


def test_root_locale_lower_casing(spark):
    df = spark.createDataFrame([("İstanbul",), ("ΟΔΟΣ",), ("ß",)], "n string")
    got = [r[0] for r in df.select(artist_id("n")).collect()]
    assert got == [sha("i̇stanbul"), sha("οδος"), sha("ß")]


def test_null_artist_gives_null_ids_but_a_dimension_row(spark):
    w = warehouse(spark, tracks=[(1, 1, "x", None, "5")], artists=[(1, 1, None, "5")])
    assert w.fact_tracks.select("track_id", "artist_id").collect()[0] == (None, None)
    dim = w.dim_track.collect()
    assert len(dim) == 1 and dim[0].track_name == "x" and dim[0].track_key == sha("x")
    assert [r.artist_id for r in w.dim_artist.collect()] == [None]


def test_null_title_keys_by_artist(spark):
    w = warehouse(spark, tracks=[(1, 1, None, "y", "5")])
    row = w.fact_tracks.collect()[0]
    assert row.track_id == row.artist_id == sha("y")


def test_separator_collision_keeps_one_dimension_row(spark):
    w = warehouse(spark, tracks=[(1, 1, "a::b", "c", "1"), (2, 1, "a", "b::c", "1")])
    dim = w.dim_track.collect()
    assert len(dim) == 1
    ids = sorted((r.track_id is None) for r in w.fact_tracks.collect())
    assert ids == [False, True]
    winner = min(sha("c"), sha("b::c"))
    assert dim[0].artist_key == winner


def test_play_count_cleaning(spark):
    # Made-up export values, including junk a real export contains.
    values = ["12", "007", "-5", "1.5", " 3", "n/a", "", "1,204", "４２", "12\n", "99999999999999999999999",
              None, "9223372036854775807"]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r[0] for r in df.select(valid_playcount("p")).collect()]
    assert got == [12, 7, None, None, None, None, None, None, None, None, None, None, 9223372036854775807]


def test_facts_keep_every_row(spark):
    rows = [(1, 1, "A", "1"), (1, 1, "A", "1"), (None, 2, "B", "x"), (2, None, None, None)]
    w = warehouse(spark, artists=rows)
    assert w.fact_artists.count() == 4


def test_listener_dimension_keeps_conflicting_rows(spark):
    w = warehouse(spark, listeners=[(1, "CR", 5), (1, "CR", 5), (1, "MX", 5), (None, None, None)])
    assert sorted(w.dim_user.collect(), key=str) == sorted(
        [(1, "CR", 5), (1, "MX", 5), (None, None, None)], key=str)


def test_album_title_shared_by_artists(spark):
    w = warehouse(spark, albums=[(1, 1, "Greatest Hits", "A", "1"), (1, 2, "Greatest Hits", "B", "1"),
                                 (2, 1, "greatest hits ", "a", "1")])
    assert w.dim_album.count() == 2
    assert w.fact_albums.where(F.col("album_id").isNull()).count() == 0


def test_few_shared_keys_resolve_all_rows_without_a_shuffle(spark):
    # Made-up names whose joined texts can be split in more than one way.
    names = [("a", "b::c"), ("a::b", "c"), ("x:", "y"), ("x", ":y"), ("p", "q"), (None, "p::q"), (None, "r"), ("s", None), ("t", "u")]
    tracks = [(1, i, title, artist, "5") for i, (title, artist) in enumerate(names)]
    items = raw_tables(spark, tracks=tracks).top_tracks
    shared = shared_keys(items, "track_name", "track", Scratch(spark, "shared-keys"))
    assert sorted(r.track_key for r in shared.collect()) == sorted(map(sha, ["a::b::c", "x:::y", "p::q"]))
    facts = item_facts(items, shared, "track_name", "track")
    assert canon(facts.collect()) == canon(warehouse(spark, tracks=tracks).fact_tracks.collect())
    assert facts.where("track_id is null").count() == 4
    assert "Exchange hashpartitioning" not in facts._jdf.queryExecution().executedPlan().toString()


def test_facts_from_exports_need_no_shuffle(spark):
    # Made-up names; two of them collide in each list.
    rows = [(1, 1, "a", "b::c", "5"), (1, 2, "a::b", "c", "6"), (2, 1, None, "p::q", "7"), (2, 2, "p", "q", "8"), (3, 1, "t", None, "9")]
    w, raw = warehouse(spark, tracks=rows, albums=rows), raw_tables(spark, tracks=rows, albums=rows)
    for kind, facts in (("track", w.fact_tracks), ("album", w.fact_albums)):
        items, title = raw.table(f"top_{kind}s"), f"{kind}_name"
        whole = item_facts(items, item_dimension(items, title, kind), title, kind)
        assert canon(facts.collect()) == canon(whole.collect())
        assert "Exchange hashpartitioning" not in facts._jdf.queryExecution().executedPlan().toString()
