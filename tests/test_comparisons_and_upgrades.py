"""Comparing stored warehouses, upgrading old serving tables, clean lists and hidden artists, on made-up rows."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

from ranklens.plans import batches
from ranklens.plans.clean_lists import build_clean_lists, judged_rows
from ranklens.plans.comparison import compare_warehouses, table_difference
from ranklens.plans.inspection import inspect_warehouse
from ranklens.sources.raw import RawTables
from ranklens.sources.scratch import Scratch
from ranklens.sources.store import TableStore
from tests.helpers import T0, raw_tables, warehouse


def test_difference_counts_repeated_rows_and_nulls(spark):
    table = lambda rows: spark.createDataFrame(rows, "x string, y int")
    a, b, c, n = ("a", 1), ("b", None), ("c", 1), (None, None)
    found = table_difference(table([a, a, b, n]), table([a, b, b, c, n]), "t").first()
    assert tuple(found) == ("t", 4, 5, 3, 1, 2)
    assert tuple(table_difference(table([]), table([]), "t").first()) == ("t", 0, 0, 0, 0, 0)


def test_rows_are_compared_without_moving_their_names(spark):
    table = lambda *rows: spark.createDataFrame(rows, "x string, y string")
    found = table_difference(table(("a", None), ("b", "c")), table((None, "a"), ("c", "b")), "t")
    assert tuple(found.first()) == ("t", 2, 2, 0, 2, 2)
    moved = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert moved and not any("hashpartitioning(x#" in line for line in moved)


def test_comparison_and_inspection_write_nothing(spark, tmp_path):
    raw = raw_tables(spark, listeners=[(1, "Peru", 5)], artists=[(1, 1, "A", "2"), (1, 1, "A", "2")], tracks=[(1, 1, "T", "A", "2")])
    for name in ("old", "new"):
        batches.build_warehouse(spark, raw, TableStore(spark, str(tmp_path / name)))
    files = lambda: sorted((str(p), p.stat().st_mtime_ns) for p in tmp_path.rglob("*"))
    before = files()
    assert all(r["removed"] == r["added"] == 0 for r in compare_warehouses(spark, str(tmp_path / "old"), str(tmp_path / "new")).collect())
    assert dict(map(tuple, inspect_warehouse(spark, str(tmp_path / "old")).collect()))["fact_artists"] == 2
    assert files() == before


def test_clean_and_set_aside_rows_are_all_rows(spark, data_root, tmp_path):
    raw = RawTables.read(spark, os.path.join(data_root, "odd"))
    store = TableStore(spark, str(tmp_path))
    clean, aside = build_clean_lists(raw, store), store.read("set_aside")
    count = lambda df: Counter(dict(df.groupBy("kind").count().collect()))
    assert count(clean) + count(aside) == Counter(artist=raw.top_artists.count(), track=raw.top_tracks.count(), album=raw.top_albums.count())


def test_rows_are_set_aside_for_the_first_reason(spark, tmp_path):
    old = T0.replace(day=1, hour=1)
    rows = [(1, 2, "B", "9"), (1, 2, "A", "9"), (1, 1, "a", "3"), (1, 1, "a ", "4"), (1, 5, "Old", "1", old), (1, 0, "Zero", "1"),
            (1, None, None, "1"), (None, 1, "A", "1", None), (2, 1, "A", "1", None), (2, 7, "A", "x", old)]
    store = TableStore(spark, str(tmp_path))
    clean = build_clean_lists(raw_tables(spark, artists=rows), store).collect()
    assert sorted((r["user_id"], r["position"], r["playcount"]) for r in clean) == [(1, 1, 4), (1, 2, 9), (2, 1, None)]
    assert sorted((r["reason"], r["artist_name"], r["playcount"]) for r in store.read("set_aside").collect() if r["artist_name"]) == [
        ("bad_rank", "Zero", "1"), ("no_date", "A", "1"), ("no_user", "A", "1"), ("outdated", "Old", "1"),
        ("repeated_item", "A", "9"), ("repeated_item", "a", "3")]


def test_lists_are_dealt_by_listener_once(spark):
    artists = judged_rows(raw_tables(spark, artists=[(1, 1, "A", "9")]), "artist", Scratch(spark, "judged"))
    plan = artists._jdf.queryExecution().executedPlan().toString()
    assert "item_id" in plan and not any("item_id" in line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_a_second_refresh_replaces_the_first(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "STAGES", ("warehouse", "lookups"))
    first, second = (raw_tables(spark, artists=[(1, 1, "A", "2"), (1, 2, other, "2")]) for other in ("B", "C"))
    batches.full_refresh(spark, first, str(tmp_path), "monday")
    batches.full_refresh(spark, second, str(tmp_path), "tuesday")
    names = spark.read.parquet(str(tmp_path / "serving" / "artists"))
    assert sorted(r["name"] for r in names.collect()) == ["A", "C"]
