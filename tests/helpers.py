"""Building small raw exports in tests and comparing results."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import SparkSession

from ranklens.plans.warehouse import Warehouse
from ranklens.schemas import RAW_SCHEMAS
from ranklens.sources.raw import RawTables

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def raw_tables(spark: SparkSession, listeners=(), artists=(), tracks=(), albums=()) -> RawTables:
    """Raw exports from tuples; a missing fetched_at is filled with T0.

    artists: (user, rank, artist_name, playcount)
    tracks / albums: (user, rank, title, artist_name, playcount)
    listeners: (user, country, total_scrobbles)"""
    def fill(rows, width):
        return [tuple(r) + (T0,) * (width - len(r)) for r in rows]

    return RawTables(
        spark.createDataFrame(fill(listeners, 4), RAW_SCHEMAS["listeners"]),
        spark.createDataFrame(fill(artists, 5), RAW_SCHEMAS["top_artists"]),
        spark.createDataFrame(fill(tracks, 6), RAW_SCHEMAS["top_tracks"]),
        spark.createDataFrame(fill(albums, 6), RAW_SCHEMAS["top_albums"]),
    )


def warehouse(spark: SparkSession, **kw) -> Warehouse:
    return Warehouse.from_raw(raw_tables(spark, **kw))


def baskets_as_artists(baskets: dict[int, str]) -> list[tuple]:
    """Artist-list rows from {user: 'ABC'}: one row per letter, ranked in order."""
    rows = []
    for user, letters in baskets.items():
        for i, letter in enumerate(letters, start=1):
            rows.append((user, i, letter, "1"))
    return rows


def canon(rows) -> list[tuple]:
    """Rows as sorted tuples with doubles rounded to 6 places."""
    def norm(v):
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        if isinstance(v, list):
            return tuple(v)
        return v

    out = [tuple(norm(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x) for x in r))
