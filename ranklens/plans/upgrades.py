"""Upgrades of serving tables from an older layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.plans.publish import orphan_audit
from ranklens.schemas import SERVING_TABLES
from ranklens.sources.states import TableStates

#: Tables whose layout changed. The first three once held one id per row, the others no number of users.
UPGRADED_TABLES = ("top_10_duplicated_artists", "top_10_duplicated_albums", "top_10_duplicated_songs",
                   "top_50_paired_artists", "top_20_trio_artists")
CURRENT_LAYOUT = 2


def upgraded(old: DataFrame, table: str) -> DataFrame:
    """The rows of ``old`` in the table's current columns; what the old layout did not know is NULL.

    A column such as ``artist_id`` becomes the first of ``artist_id_1``, ``artist_id_2`` and so on."""
    names = {name for name, *_ in SERVING_TABLES[table].columns}
    present = {f"{c}_1" if f"{c}_1" in names else c: c for c in old.columns}
    return old.select(*(
        (F.col(present[name]) if name in present else F.lit(None)).cast(sql_type).alias(name)
        for name, _, sql_type in SERVING_TABLES[table].columns))


def upgrade_serving_tables(states: TableStates, lookups: dict[str, DataFrame]) -> DataFrame:
    """Brings all UPGRADED_TABLES to the current layout at once and returns their rows.

    Readers see the old tables until all new ones are stored. Each table's
    layout is noted with it, so an upgraded table is left as it is and a
    stopped upgrade can be repeated. ``lookups`` maps artists, albums and songs
    to their id tables; ids that these lack are counted in ``unknown_ids``.

    Output: table_name, ranking, id_1 to id_3 and total_users."""
    change = states.change()
    layouts = dict(change.notes.get("layouts", {}))
    todo = [name for name in UPGRADED_TABLES if layouts.get(name) != CURRENT_LAYOUT and name in change.tables]
    checks = []
    for name in todo:
        change.replace(name, upgraded(change.read(name), name))
        checks += [orphan_audit(change.read(name), column, lookups[lookup], name) for column, lookup in SERVING_TABLES[name].references]
    if todo:
        change.replace("unknown_ids", reduce(DataFrame.unionByName, checks))
        change.commit(layouts=layouts | dict.fromkeys(todo, CURRENT_LAYOUT))
    read, parts = states.reader(), []
    for name in UPGRADED_TABLES:
        ids = [column for column, _ in SERVING_TABLES[name].references]
        columns = [F.col(ids[i]) if i < len(ids) else F.lit(None).cast("string") for i in range(3)]
        if read(name) is not None:
            parts.append(read(name).select(F.lit(name).alias("table_name"), "ranking", *(c.alias(f"id_{i}") for i, c in enumerate(columns, 1)), "total_users"))
    return reduce(DataFrame.unionByName, parts)
