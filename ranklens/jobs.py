"""Entry points: one function per named analysis, each taking a session and
the folder that holds the raw exports (``listeners``, ``top_artists``,
``top_tracks`` and ``top_albums`` as Parquet) and returning a DataFrame.

The analyses build the warehouse lazily from the raw exports, so each job
reads only the tables and columns its plan needs; Catalyst prunes the rest.
Jobs that store or publish (warehouse builds, result batches, serving
tables, upserts) are built on :mod:`ranklens.plans.batches` and
:mod:`ranklens.plans.upserts`, streams on :mod:`ranklens.streaming`; their
entry points here work in a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranklens.plans import reports
from ranklens.plans.catalog import Results
from ranklens.plans.quality import raw_input_validation as _raw_input_validation
from ranklens.plans.warehouse import Warehouse
from ranklens.sources.raw import RawTables


def results(spark: SparkSession, source_dir: str) -> Results:
    """A resolver that computes every named result from the raw exports."""
    return Results(Warehouse.from_source(spark, source_dir))


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_source(spark, source_dir)


def artist_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_artist

def track_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_track

def album_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_album

def listener_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_user

def artist_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fact_artists

def track_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fact_tracks

def album_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fact_albums

def top_artists_by_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("top_artists_by_listeners")

def top_tracks_by_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("top_tracks_by_listeners")

def top_albums_by_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("top_albums_by_listeners")

def favourite_artist_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("favourite_artist_counts")

def artist_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("artist_mentions")

def artist_mention_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("artist_mention_stats")

def long_tail_head(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("long_tail_head")

def long_tail_head_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("long_tail_head_share")

def items_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("items_per_user")

def items_per_user_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("items_per_user_stats")

def distinct_items_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("distinct_items_per_user")

def catalog_distinct_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("catalog_distinct_totals")

def shared_top3_artist_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("shared_top3_artist_lists")

def shared_top3_album_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("shared_top3_album_lists")

def shared_top3_track_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("shared_top3_track_lists")

def loyal_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("loyal_listeners")

def loyal_listeners_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("loyal_listeners_total")

def artist_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("artist_pairs")

def artist_trios(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("artist_trios")

def average_artist_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("average_artist_position")

def global_top5_reciprocal_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("global_top5_reciprocal_rank")

def top5_favourite_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("top5_favourite_share")

def same_artist_top_two_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("same_artist_top_two_tracks")

def top_two_artist_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("top_two_artist_pairs")

def heavy_listener_favourites(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("heavy_listener_favourites")

def cross_list_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("cross_list_popularity")

def diverse_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("diverse_artists")

def incomplete_users_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("incomplete_users_count")

def outlier_users_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("outlier_users_count")

def low_coverage_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("low_coverage_artists")

def low_coverage_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("low_coverage_count")

def artist_name_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("artist_name_lookup")

def song_name_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("song_name_lookup")

def album_name_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("album_name_lookup")

def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("warehouse_row_counts")

def fact_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("fact_preview")

def artists_by_total_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("artists_by_total_plays")

def tracks_by_total_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("tracks_by_total_plays")

def albums_by_total_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("albums_by_total_plays")

def metrics_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("metrics_table")

def single_values_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("single_values_table")

def report_top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_top_artists'](results(spark, source_dir))

def report_top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_top_songs'](results(spark, source_dir))

def report_top_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_top_albums'](results(spark, source_dir))

def report_modal_top_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_modal_top_artist'](results(spark, source_dir))

def report_artist_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_artist_mentions'](results(spark, source_dir))

def report_mention_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_mention_metrics'](results(spark, source_dir))

def report_long_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_long_tail'](results(spark, source_dir))

def report_item_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_item_metrics'](results(spark, source_dir))

def report_unique_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_unique_items'](results(spark, source_dir))

def report_duplicate_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_duplicate_artists'](results(spark, source_dir))

def report_duplicate_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_duplicate_albums'](results(spark, source_dir))

def report_duplicate_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_duplicate_songs'](results(spark, source_dir))

def report_loyal_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_loyal_listeners'](results(spark, source_dir))

def report_artist_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_artist_pairs'](results(spark, source_dir))

def report_artist_trios(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.REPORTS['report_artist_trios'](results(spark, source_dir))

def share_of_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.share_of_selection(results(spark, source_dir))

def relative_to_leader(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.relative_to_leader(results(spark, source_dir))

def raw_input_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _raw_input_validation(RawTables.read(spark, source_dir))


# Jobs that store what they compute.  Each run works in a fresh folder below
# the shared folder named by spark.checkpoint.dir; the library functions in
# ranklens.plans.batches take any folder, so a caller can rerun or restart a
# job in place.

def _stores(spark: SparkSession, name: str):
    from ranklens.session import new_run_dir
    from ranklens.sources.store import TableStore

    root = new_run_dir(spark, name)
    return root, TableStore(spark, f"{root}/warehouse"), TableStore(spark, f"{root}/results")


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans.batches import build_warehouse

    _, wh, _ = _stores(spark, "warehouse_build")
    return build_warehouse(spark, RawTables.read(spark, source_dir), wh)


def _results_batch(spark: SparkSession, source_dir: str, group: str) -> DataFrame:
    from ranklens.plans.batches import build_warehouse, results_batch

    _, wh, res = _stores(spark, f"{group}_results_batch")
    build_warehouse(spark, RawTables.read(spark, source_dir), wh)
    return results_batch(spark, wh.root, res, group)


def popularity_results_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return _results_batch(spark, source_dir, "popularity")


def list_results_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return _results_batch(spark, source_dir, "list")


def position_results_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return _results_batch(spark, source_dir, "position")


def quality_results_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return _results_batch(spark, source_dir, "quality")


def name_lookups_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans.batches import build_warehouse, publish_lookups
    from ranklens.sources.serving import ParquetServingStore

    root, wh, res = _stores(spark, "name_lookups_publish")
    build_warehouse(spark, RawTables.read(spark, source_dir), wh)
    return publish_lookups(spark, wh.root, res, ParquetServingStore(spark, f"{root}/serving"), "lookups")


def serving_results_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans.batches import build_warehouse, publish_lookups, publish_results, results_batch
    from ranklens.plans.catalog import RESULT_GROUPS
    from ranklens.sources.serving import ParquetServingStore

    root, wh, res = _stores(spark, "serving_results_publish")
    build_warehouse(spark, RawTables.read(spark, source_dir), wh)
    for group in RESULT_GROUPS:
        results_batch(spark, wh.root, res, group)
    serving = ParquetServingStore(spark, f"{root}/serving")
    publish_lookups(spark, wh.root, res, serving, "publish")
    return publish_results(spark, wh.root, res, serving, "publish")


def dashboard_reports_build(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans.batches import build_reports, build_warehouse, results_batch
    from ranklens.plans.catalog import RESULT_GROUPS
    from ranklens.sources.store import TableStore

    root, wh, res = _stores(spark, "dashboard_reports_build")
    build_warehouse(spark, RawTables.read(spark, source_dir), wh)
    for group in RESULT_GROUPS:
        results_batch(spark, wh.root, res, group)
    return build_reports(spark, wh.root, res, TableStore(spark, f"{root}/reports"))


def remaining_reports_build(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans.batches import build_reports, build_warehouse, results_batch
    from ranklens.sources.store import TableStore

    root, wh, res = _stores(spark, "remaining_reports_build")
    build_warehouse(spark, RawTables.read(spark, source_dir), wh)
    for group in ("position", "quality"):
        results_batch(spark, wh.root, res, group)
    return build_reports(spark, wh.root, res, TableStore(spark, f"{root}/reports"), reports.WHOLE_RESULT_REPORTS)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans.batches import full_refresh as _full_refresh
    from ranklens.session import new_run_dir

    return _full_refresh(spark, RawTables.read(spark, source_dir), new_run_dir(spark, "full_refresh"))


def latest_lists_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every list export into a fresh current-lists table (each export
    merged twice, to show that a repeated merge changes nothing)."""
    from ranklens.plans.upserts import list_rows, merge_latest_lists, upsert
    from ranklens.session import new_run_dir
    from ranklens.sources.states import KeyedTable

    table = KeyedTable(spark, new_run_dir(spark, "latest_lists"), "user_id")
    rows = list_rows(RawTables.read(spark, source_dir))
    upsert(table, rows, merge_latest_lists)
    return upsert(table, rows, merge_latest_lists)


def listener_profile_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every profile export into a fresh profile table (twice, as above)."""
    from ranklens.plans.upserts import merge_listener_profiles, upsert
    from ranklens.session import new_run_dir
    from ranklens.sources.states import KeyedTable

    table = KeyedTable(spark, new_run_dir(spark, "listener_profiles"), "user_id")
    rows = RawTables.read(spark, source_dir).listeners
    upsert(table, rows, merge_listener_profiles)
    return upsert(table, rows, merge_listener_profiles)


def stream_artist_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.session import new_run_dir
    from ranklens.streaming.leaderboard import stream_artist_mentions as _run

    return _run(spark, source_dir, new_run_dir(spark, "stream_artist_mentions"))


def stream_artist_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.session import new_run_dir
    from ranklens.streaming.leaderboard import stream_artist_leaderboard as _run

    return _run(spark, source_dir, new_run_dir(spark, "stream_artist_leaderboard"))


def export_volume_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.session import new_run_dir
    from ranklens.streaming.volume import export_volume_by_day as _run

    return _run(spark, source_dir, new_run_dir(spark, "export_volume_by_day"))


def list_snapshot_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.session import new_run_dir
    from ranklens.streaming.ingest import ingest_lists

    return ingest_lists(spark, source_dir, new_run_dir(spark, "list_snapshot_stream_ingest"))


def approx_artist_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import approximate

    return approximate.approx_artist_listeners(warehouse(spark, source_dir))


def items_per_user_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import approximate

    return approximate.items_per_user_percentiles_approx(warehouse(spark, source_dir))


def approx_top_artists_by_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import approximate

    return approximate.approx_top_artists_by_mentions(warehouse(spark, source_dir))


def frequent_artist_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import associations

    return associations.frequent_artist_itemsets(warehouse(spark, source_dir))


def artist_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import associations

    return associations.artist_association_rules(warehouse(spark, source_dir))


def country_top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import audience

    return audience.country_top_artists(warehouse(spark, source_dir))


def listener_taste_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import taste

    return taste.listener_taste_clusters(warehouse(spark, source_dir))


def artist_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import taste

    return taste.artist_recommendations(warehouse(spark, source_dir))


def artist_cooccurrence_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import taste

    return taste.artist_cooccurrence_communities(warehouse(spark, source_dir))


def primary_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("primary_key_audit")


def foreign_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).get("foreign_key_audit")


def artist_rank_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans.snapshots import artist_rank_shifts as _shifts

    return _shifts(RawTables.read(spark, source_dir))


def list_completeness_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import exports

    return exports.list_completeness_by_day(RawTables.read(spark, source_dir))


def track_rank_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import exports

    return exports.track_rank_shifts(RawTables.read(spark, source_dir))


def country_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import audience

    return audience.country_overlap(warehouse(spark, source_dir))


def artist_alias_map(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import aliases

    return aliases.artist_alias_map(warehouse(spark, source_dir))


def similar_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import similarity

    return similarity.similar_artists(warehouse(spark, source_dir))


def continuous_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reads all exports of the folder as streams; see ``start_refresh`` for a refresh that goes on."""
    from ranklens.session import new_run_dir
    from ranklens.streaming.refresh import start_refresh

    return start_refresh(spark, source_dir, new_run_dir(spark, "continuous_refresh")).finish()


def clean_lists_build(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans.clean_lists import build_clean_lists
    from ranklens.session import new_run_dir
    from ranklens.sources.store import TableStore

    return build_clean_lists(RawTables.read(spark, source_dir), TableStore(spark, new_run_dir(spark, "clean_lists")))


def weekly_artist_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import charts

    return charts.weekly_artist_chart(RawTables.read(spark, source_dir))


def recommendation_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import evaluation

    return evaluation.recommendation_evaluation(warehouse(spark, source_dir))


def listener_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import summaries
    from ranklens.session import new_run_dir
    from ranklens.sources.store import TableStore

    return summaries.listener_summaries(RawTables.read(spark, source_dir), TableStore(spark, new_run_dir(spark, "summaries")))


def play_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    from ranklens.plans import reconciliation

    return reconciliation.play_count_reconciliation(RawTables.read(spark, source_dir))
