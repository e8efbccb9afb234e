"""The named results and a resolver that computes or reloads them by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ranklens.plans import inspection, popularity, positions, publish, quality, sharing
from ranklens.plans.warehouse import Warehouse

# Results computed from the warehouse alone.
WAREHOUSE_RESULTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "top_artists_by_listeners": popularity.top_artists_by_listeners,
    "top_tracks_by_listeners": popularity.top_tracks_by_listeners,
    "top_albums_by_listeners": popularity.top_albums_by_listeners,
    "favourite_artist_counts": popularity.favourite_artist_counts,
    "artist_mentions": popularity.artist_mentions,
    "artist_mention_stats": popularity.artist_mention_stats,
    "long_tail_head": popularity.long_tail_head,
    "long_tail_head_share": popularity.long_tail_head_share,
    "items_per_user": sharing.items_per_user,
    "items_per_user_stats": sharing.items_per_user_stats,
    "distinct_items_per_user": sharing.distinct_items_per_user,
    "catalog_distinct_totals": sharing.catalog_distinct_totals,
    "shared_top3_artist_lists": sharing.shared_top3_artist_lists,
    "shared_top3_album_lists": sharing.shared_top3_album_lists,
    "shared_top3_track_lists": sharing.shared_top3_track_lists,
    "loyal_listeners": sharing.loyal_listeners,
    "loyal_listeners_total": sharing.loyal_listeners_total,
    "artist_pairs": sharing.artist_pairs,
    "artist_trios": sharing.artist_trios,
    "average_artist_position": positions.average_artist_position,
    "global_top5_reciprocal_rank": positions.global_top5_reciprocal_rank,
    "top5_favourite_share": positions.top5_favourite_share,
    "same_artist_top_two_tracks": positions.same_artist_top_two_tracks,
    "top_two_artist_pairs": positions.top_two_artist_pairs,
    "heavy_listener_favourites": positions.heavy_listener_favourites,
    "cross_list_popularity": quality.cross_list_popularity,
    "diverse_artists": quality.diverse_artists,
    "incomplete_users_count": quality.incomplete_users_count,
    "outlier_users_count": quality.outlier_users_count,
    "low_coverage_artists": quality.low_coverage_artists,
    "low_coverage_count": quality.low_coverage_count,
    "artist_name_lookup": publish.artist_name_lookup,
    "song_name_lookup": publish.song_name_lookup,
    "album_name_lookup": publish.album_name_lookup,
    "warehouse_row_counts": inspection.warehouse_row_counts,
    "fact_preview": inspection.fact_preview,
    "artists_by_total_plays": inspection.artists_by_total_plays,
    "tracks_by_total_plays": inspection.tracks_by_total_plays,
    "albums_by_total_plays": inspection.albums_by_total_plays,
    "listener_dimension": lambda w: w.dim_user,
}

# Results collected from other results.
DERIVED_RESULTS: dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]] = {
    "metrics_table": publish.metrics_table,
    "single_values_table": publish.single_values_table,
    "primary_key_audit": publish.primary_key_audit,
    "foreign_key_audit": publish.foreign_key_audit,
}

RESULT_GROUPS = {
    "popularity": ("top_artists_by_listeners", "top_tracks_by_listeners", "top_albums_by_listeners",
                   "favourite_artist_counts", "artist_mentions", "artist_mention_stats", "long_tail_head",
                   "long_tail_head_share"),
    "list": ("items_per_user", "items_per_user_stats", "distinct_items_per_user", "shared_top3_artist_lists",
             "shared_top3_album_lists", "shared_top3_track_lists", "loyal_listeners", "loyal_listeners_total",
             "artist_pairs", "artist_trios"),
    "position": ("average_artist_position", "global_top5_reciprocal_rank", "top5_favourite_share",
                 "same_artist_top_two_tracks", "top_two_artist_pairs", "heavy_listener_favourites",
                 "catalog_distinct_totals"),
    "quality": ("cross_list_popularity", "diverse_artists", "incomplete_users_count", "outlier_users_count",
                "low_coverage_artists", "low_coverage_count"),
}


class Results:
    """Resolve results by name: reload a stored copy when ``store_path`` holds
    one, otherwise compute it from the warehouse.  Each name is resolved once
    per instance, so reports that share a result share its plan."""

    def __init__(self, warehouse: Warehouse, spark: SparkSession | None = None, store_path: str | None = None,
                 stored: set[str] | None = None):
        self.warehouse = warehouse
        self.spark = spark
        self.store_path = store_path.rstrip("/") if store_path else None
        self.stored = set(stored or ())
        self._cache: dict[str, DataFrame] = {}

    def __call__(self, name: str) -> DataFrame:
        return self.get(name)

    def use(self, name: str, rows: DataFrame) -> None:
        """From now on ``name`` resolves to these rows, such as its stored copy."""
        self._cache[name] = rows

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.store_path and name in self.stored:
                self._cache[name] = self.spark.read.parquet(f"{self.store_path}/{name}")
            elif name in WAREHOUSE_RESULTS:
                self._cache[name] = WAREHOUSE_RESULTS[name](self.warehouse)
            elif name in DERIVED_RESULTS:
                self._cache[name] = DERIVED_RESULTS[name](self.get)
            else:
                raise KeyError(name)
        return self._cache[name]
