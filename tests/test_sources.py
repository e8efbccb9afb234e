"""Readers and writers: CSV exports with declared types, SQL views over the
warehouse and literal rows into serving tables."""

from __future__ import annotations

import os

from ranklens.plans.warehouse import Warehouse
from ranklens.schemas import SERVING_TABLES
from ranklens.sources.raw import RawTables, read_raw_csv


def test_csv_reads_text_then_converts(spark, tmp_path):
    path = tmp_path / "artists.csv"
    # Made-up export rows: a quoted name with doubled quotes and a comma, a
    # value that does not fit its column, and an extra column.
    path.write_text(
        'extra,user_id,rank,artist_name,playcount,fetched_at\n'
        'x,1,1,"a ""b"", c",1.5,2026-03-01 10:00:00\n'
        'y,2,two,Plain,12,not a time\n'
        'z,99999999999999999999999,3,,007,2026-03-02 00:00:00\n', encoding="utf-8")
    df = read_raw_csv(spark, str(path), "top_artists")
    rows = df.collect()
    assert df.columns == ["user_id", "rank", "artist_name", "playcount", "fetched_at"]
    assert rows[0].artist_name == 'a "b", c' and rows[0].playcount == "1.5"
    assert rows[1].rank is None and rows[1].fetched_at is None
    assert rows[2].user_id is None and rows[2].artist_name is None and rows[2].playcount == "007"


def test_warehouse_views_answer_sql(spark, data_root):
    w = Warehouse.from_source(spark, os.path.join(data_root, "sf0.001"))
    w.register_views()
    n = spark.sql("SELECT count(*) AS n FROM fact_artists f JOIN dim_artist d ON f.artist_id = d.artist_id").first().n
    assert n == w.fact_artists.where("artist_id IS NOT NULL").count()
    raw = RawTables.read(spark, os.path.join(data_root, "sf0.001"))
    assert spark.table("fact_tracks").count() == raw.top_tracks.count()


def test_conform_refuses_values_that_do_not_fit(spark):
    import pytest
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import CapturedException

    from ranklens.plans.publish import conform

    table = SERVING_TABLES["items_per_user"]
    ok = spark.createDataFrame([(1, 5)], "user_id BIGINT, total_items BIGINT")
    assert [tuple(r) for r in conform(ok, table).collect()] == [(1, 5)]
    assert conform(ok, table).schema["items"].dataType.simpleString() == "int"
    big = spark.createDataFrame([(1, 2**40)], "user_id BIGINT, total_items BIGINT")
    with pytest.raises((PySparkException, CapturedException)):
        conform(big, table).collect()
