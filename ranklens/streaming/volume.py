"""Daily export volume per list kind, kept current from the list streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklens.functions import utc_day
from ranklens.sources.states import KeyedTable
from ranklens.streaming.common import LiveResult, list_stream, replace_by_key, run

KEY = ["kind", "day"]


def start_export_volume(spark: SparkSession, folder: str, root: str, trigger: dict | None = None) -> LiveResult:
    """Keeps, per (kind, UTC day of fetched_at), the rows, distinct users and
    distinct lists (user, export time) current.  Late rows update their own
    day; nothing is dropped, so the de-duplication state keeps every (kind,
    day, user) and (kind, user, export time) seen."""
    rows = list_stream(spark, folder).where(F.col("fetched_at").isNotNull()).withColumn("day", utc_day("fetched_at"))
    with_user = rows.where(F.col("user_id").isNotNull())
    measures = {
        "rows": rows,
        "users": with_user.dropDuplicates(["kind", "day", "user_id"]),
        "lists": with_user.dropDuplicates(["kind", "user_id", "fetched_at"]),
    }
    tables = {name: KeyedTable(spark, f"{root}/{name}", "day", buckets=4) for name in measures}
    queries = [run(counted.groupBy(*KEY).agg(F.count(F.lit(1)).alias(name)), replace_by_key(tables[name], KEY),
                   f"{root}/_checkpoints/{name}", trigger) for name, counted in measures.items()]

    def read() -> DataFrame | None:
        out = tables["rows"].read()
        if out is None:
            return None
        for name in ("users", "lists"):
            other = tables[name].read()
            out = out.withColumn(name, F.lit(0)) if other is None else out.join(other, KEY, "left")
        count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
        return out.select("kind", "day", "rows", count("users"), count("lists"))

    return LiveResult(queries, read)


def export_volume_by_day(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The daily volume of everything that has arrived so far."""
    return start_export_volume(spark, folder, root).finish()


EXPORT_VOLUME_BY_DAY_SQL = """
WITH r AS (SELECT 'artist' AS kind, user_id, fetched_at FROM top_artists
           UNION ALL SELECT 'track', user_id, fetched_at FROM top_tracks
           UNION ALL SELECT 'album', user_id, fetched_at FROM top_albums)
SELECT kind, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS rows, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN user_id IS NOT NULL THEN (user_id, fetched_at) END) AS lists
FROM r WHERE fetched_at IS NOT NULL GROUP BY 1, 2"""
