"""Batch jobs that store their outputs: the warehouse build, the four result
batches, publication to the serving store, the dashboard reports and the
end-to-end refresh that chains them and can restart after a stop.

Every job writes with replace semantics (or batch-tagged appends), so
repeating a job, or a stage of the refresh, stores the same contents again.
Outputs report the rows actually stored, read back from the written tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklens.plans import publish, reports
from ranklens.plans.catalog import RESULT_GROUPS, Results
from ranklens.plans.warehouse import (
    Warehouse,
    artist_dimension,
    artist_facts,
    item_dimension,
    item_facts,
    listener_dimension,
    shared_keys,
)
from ranklens.schemas import LOOKUP_TABLES, RESULT_TABLES, SERVING_TABLES
from ranklens.sources.raw import RawTables
from ranklens.sources.scratch import Scratch
from ranklens.sources.serving import ParquetServingStore
from ranklens.sources.store import TableStore


# Independent outputs of one batch are submitted as concurrent Spark jobs;
# small outputs then share the cluster instead of running one after another.
PARALLEL_WRITES = 4


def write_all(tasks: list[tuple[str, Callable[[], int]]], workers: int | None = None) -> list[tuple[str, int]]:
    """Run (name, write) tasks concurrently; results keep the given order."""
    with ThreadPoolExecutor(max_workers=workers or PARALLEL_WRITES) as pool:
        futures = [(name, pool.submit(fn)) for name, fn in tasks]
        return [(name, f.result()) for name, f in futures]


def _counts(spark: SparkSession, rows: Iterable[tuple[str, int]], name_col: str, count_col: str = "row_count") -> DataFrame:
    return spark.createDataFrame(list(rows), f"{name_col} STRING, {count_col} BIGINT")


def by_rank(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions("rank", "user_id")


def build_warehouse(spark: SparkSession, raw: RawTables, store: TableStore) -> DataFrame:
    """Write the seven warehouse tables, replacing any earlier build.

    All seven are concurrent jobs, since facts need no dimension but the few
    keys that several artists may share. Facts are sorted by rank inside each
    file: the many questions about the top of the lists (rank = 1, rank <= 3,
    rank <= 5) then skip most row groups through Parquet min/max statistics.
    The sort comes before the hashes, which are longer than most names."""
    scratch = Scratch(spark, "warehouse")

    def write_items(kind: str) -> int:
        items, title = raw.table(f"top_{kind}s"), f"{kind}_name"
        return store.write(item_facts(by_rank(items), shared_keys(items, title, kind, scratch), title, kind), f"fact_{kind}s")

    written = write_all([
        ("dim_artist", lambda: store.write(artist_dimension(raw.top_artists, raw.top_tracks, raw.top_albums),
                                           "dim_artist")),
        ("dim_track", lambda: store.write(item_dimension(raw.top_tracks, "track_name", "track"), "dim_track")),
        ("dim_album", lambda: store.write(item_dimension(raw.top_albums, "album_name", "album"), "dim_album")),
        ("dim_user", lambda: store.write(listener_dimension(raw.listeners), "dim_user")),
        ("fact_artists", lambda: store.write(artist_facts(by_rank(raw.top_artists)), "fact_artists")),
        ("fact_tracks", lambda: write_items("track")),
        ("fact_albums", lambda: write_items("album")),
    ])
    return _counts(spark, written, "table_name")


def store_results(spark: SparkSession, warehouse_path: str, results_store: TableStore, names: Iterable[str]) -> DataFrame:
    """Compute each named result from the stored warehouse and store it under
    its name, replacing the earlier copy."""
    r = Results(Warehouse.read(spark, warehouse_path))
    frames = [(name, r.get(name)) for name in names]
    written = write_all([(name, lambda df=df, name=name: results_store.write(df, name)) for name, df in frames])
    return _counts(spark, written, "result_name")


def results_batch(spark: SparkSession, warehouse_path: str, results_store: TableStore, group: str) -> DataFrame:
    """One of the four result batches: 'popularity', 'list', 'position' or
    'quality'."""
    return store_results(spark, warehouse_path, results_store, RESULT_GROUPS[group])


SUMMARY_RESULTS = ("metrics_table", "single_values_table")
LOOKUP_RESULTS = ("artist_name_lookup", "song_name_lookup", "album_name_lookup")


def stored_results(spark: SparkSession, warehouse_path: str, results_store: TableStore) -> Results:
    """A resolver that reloads every result already in ``results_store``."""
    names = {n for group in RESULT_GROUPS.values() for n in group} | set(SUMMARY_RESULTS) | set(LOOKUP_RESULTS)
    stored = {n for n in names if results_store.exists(n)}
    return Results(Warehouse.read(spark, warehouse_path), spark, results_store.root, stored)


def publish_lookups(spark: SparkSession, warehouse_path: str, results_store: TableStore,
                    serving: ParquetServingStore, batch_id: str) -> DataFrame:
    """Append the artist, song and album name lookups to their serving tables.
    A key already present fails the append instead of storing it twice."""
    r = Results(Warehouse.read(spark, warehouse_path))
    written = []
    for table in LOOKUP_TABLES:
        results_store.write(r.get(table.source), table.source)
        written.append((table.name, serving.append(results_store.read(table.source), table, batch_id)))
    return _counts(spark, written, "table_name", "rows_written")


def publish_results(spark: SparkSession, warehouse_path: str, results_store: TableStore,
                    serving: ParquetServingStore, batch_id: str) -> DataFrame:
    """Conform every stored result to its serving table and append or replace
    it; then audit keys and references of the serving tables."""
    r = stored_results(spark, warehouse_path, results_store)
    for name in SUMMARY_RESULTS:
        results_store.write(r.get(name), name)
    written = []
    for table in RESULT_TABLES:
        source = results_store.read(table.source)
        if table.mode == "append":
            written.append((table.name, serving.append(source, table, batch_id)))
        else:
            written.append((table.name, serving.replace(source, table)))
    audit_serving(spark, serving).write.mode("overwrite").parquet(f"{serving.root}/_audit")
    return _counts(spark, written, "table_name", "rows_written")


def audit_serving(spark: SparkSession, serving: ParquetServingStore) -> DataFrame:
    """NULL/repeated keys and orphan references over the serving tables."""
    parts = []
    for table in SERVING_TABLES.values():
        df = serving.read(table.name)
        if df is None:
            continue
        if table.key:
            keys = publish.key_audit(df, list(table.key), table.name)
        else:
            keys = spark.createDataFrame([(table.name, 0, 0)], "table_name STRING, null_keys BIGINT, duplicate_keys BIGINT")
        for column, lookup in table.references or ((None, None),):
            if column is None:
                orphans = F.lit(0).cast("bigint")
                parts.append(keys.select("table_name", F.lit(None).cast("string").alias("column_name"),
                                         "null_keys", "duplicate_keys", orphans.alias("orphans")))
                continue
            target = serving.read(lookup)
            if target is None:
                continue
            o = publish.orphan_audit(df, column, target, table.name)
            parts.append(keys.join(o, "table_name").select("table_name", "column_name", "null_keys",
                                                          "duplicate_keys", "orphans"))
    return publish.union_all(parts)


def build_reports(spark: SparkSession, warehouse_path: str, results_store: TableStore, reports_store: TableStore,
                  chosen: Mapping[str, Callable[[Callable[[str], DataFrame]], DataFrame]] = reports.REPORTS) -> DataFrame:
    """Compute the ``chosen`` dashboard reports from the stored results and
    lookups and store each under its name (an empty report is stored empty)."""
    r = stored_results(spark, warehouse_path, results_store)
    frames = [(name, fn(r)) for name, fn in chosen.items()]
    written = write_all([(name, lambda df=df, name=name: reports_store.write(df, name)) for name, df in frames])
    return _counts(spark, written, "report_name")


STAGES = ("warehouse", "popularity", "list", "position", "quality", "lookups", "serving", "reports")


def full_refresh(spark: SparkSession, raw: RawTables, root: str, batch_id: str = "refresh") -> DataFrame:
    """Raw exports to warehouse, results, serving tables and reports.

    Each finished stage records its output rows under
    ``root/_stages/<batch_id>``; a restart with the same ``root`` and
    ``batch_id`` skips finished stages and repeats the rest. Another
    ``batch_id`` starts a new refresh, which replaces all outputs of the one
    before, its serving rows included."""
    root = root.rstrip("/")
    warehouse = TableStore(spark, f"{root}/warehouse")
    results = TableStore(spark, f"{root}/results")
    report_store = TableStore(spark, f"{root}/reports")
    serving = ParquetServingStore(spark, f"{root}/serving")
    log = TableStore(spark, f"{root}/_stages/{batch_id}")
    schema = "stage STRING, output_name STRING, row_count BIGINT"

    def run(stage: str) -> DataFrame:
        if stage == "warehouse":
            return build_warehouse(spark, raw, warehouse).select(F.lit("warehouse").alias("stage"),
                                                                 F.col("table_name").alias("output_name"), "row_count")
        if stage in RESULT_GROUPS:
            return results_batch(spark, warehouse.root, results, stage).select(
                F.lit("result").alias("stage"), F.col("result_name").alias("output_name"), "row_count")
        if stage == "lookups":
            return publish_lookups(spark, warehouse.root, results, serving, "refresh").select(
                F.lit("serving").alias("stage"), F.col("table_name").alias("output_name"),
                F.col("rows_written").alias("row_count"))
        if stage == "serving":
            return publish_results(spark, warehouse.root, results, serving, "refresh").select(
                F.lit("serving").alias("stage"), F.col("table_name").alias("output_name"),
                F.col("rows_written").alias("row_count"))
        return build_reports(spark, warehouse.root, results, report_store).select(
            F.lit("report").alias("stage"), F.col("report_name").alias("output_name"), "row_count")

    for stage in STAGES:
        if not log.exists(stage):
            rows = [tuple(r) for r in run(stage).collect()]
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(log.path(stage))
    out = log.read(STAGES[0])
    for stage in STAGES[1:]:
        out = out.unionByName(log.read(stage))
    return out
