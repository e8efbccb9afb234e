"""Spellings of one artist name share an id and an audience."""

from __future__ import annotations

from ranklens.plans.aliases import artist_alias_map
from tests.helpers import warehouse


def test_spellings_share_one_id_and_count_each_user_once(spark):
    # Made-up lists: composed and decomposed accents, sharp s, white space of several kinds.
    lists = [(1, 1, "Björk", "1"), (2, 1, "Björk", "1"), (1, 2, "Björk", "1"), (3, 1, "björk\t", "1"),
             (4, 1, "Bjork", "1"), (1, 3, "Groß", "1"), (2, 3, "GROSS", "1"), (5, 1, "A  B", "1"), (5, 2, "a b", "1"),
             (None, 1, "Nobody", "1"), (6, 1, None, "1")]
    w = warehouse(spark, artists=lists)
    names = {r["artist_id"]: r["artist_name"] for r in w.dim_artist.collect()}
    found = {names[r["artist_id"]]: (names[r["canonical_id"]], r["listeners"]) for r in artist_alias_map(w).collect()}
    assert len(found) == 9
    assert {found[n] for n in ("Björk", "Björk", "björk\t")} == {("Björk", 3)}
    assert found["Bjork"] == ("Bjork", 1)
    assert found["Groß"] == found["GROSS"] and found["GROSS"][1] == 2
    assert found["A  B"] == found["a b"] and found["a b"][1] == 1
    assert found["Nobody"] == ("Nobody", 0)
