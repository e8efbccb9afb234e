"""Clusters of vectors around centroids, in exact integer arithmetic.

Every vector keeps its inner product with each centroid. When a centroid
moves, only the components that changed are multiplied and added to the kept
products, so late rounds, in which few components move, cost little. The
nearest centroid follows from the products alone, since a vector's own length
is the same for all centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.sources.scratch import Scratch

#: Components become integers of this unit; beyond LARGEST units, squared distances might not fit 64 bits.
UNITS, LARGEST = 1024, 1 << 27
STATE = "vec_id long, vector binary, products binary, cluster int, distance long"


def integer_vectors(table: DataFrame, dimensions: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, units``: floor(UNITS * x) of every component, for vectors of that many components, all finite."""
    vector = F.col(vector_col).cast("array<double>")
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * UNITS) < LARGEST)
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    return (rows.where((F.size("vector") == dimensions) & F.forall("vector", fits))
            .select("vec_id", F.transform("vector", lambda x: F.floor(x * UNITS).cast("int")).alias("units")))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    chosen = vectors.where("vec_id is not null").orderBy(order, "units").limit(clusters).collect()
    return np.array([row["units"] for row in chosen], np.int64)


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    data = column.buffers()[2]
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset] if len(column) else 0
    return np.frombuffer(data, kind, len(column) * width, start).reshape(-1, width) if len(column) else np.zeros((0, width), kind)


def _binary(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    width = matrix.shape[1] * matrix.itemsize
    ends = np.arange(0, (len(matrix) + 1) * width, width, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(matrix))])


def _state(ids: pa.Array, vectors: np.ndarray, products: np.ndarray, centroids: np.ndarray) -> pa.RecordBatch:
    """Vectors with their nearest centroid; of equally near ones, the first."""
    beyond = (centroids**2).sum(axis=1) - 2 * products
    nearest = beyond.argmin(axis=1)
    distance = (vectors.astype(np.int64) ** 2).sum(axis=1) + beyond[np.arange(len(beyond)), nearest]
    return pa.RecordBatch.from_arrays(
        [ids, _binary(vectors), _binary(products), pa.array(nearest.astype(np.int32)), pa.array(distance)],
        ["vec_id", "vector", "products", "cluster", "distance"])


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Every vector with its inner products and its nearest centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int32).reshape(-1, centroids.shape[1])
            yield _state(batch.column(0), units, units.astype(np.int64) @ centroids.T, centroids)

    return vectors.mapInArrow(run, STATE)


def reassigned(state: DataFrame, before: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """The same vectors after the centroids have moved: products change by the components that did."""
    moves = [(k, np.flatnonzero(step), step[step != 0]) for k, step in enumerate(centroids - before) if step.any()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), np.int32, centroids.shape[1])
            products = _matrix(batch.column(2), np.int64, len(centroids)).copy()
            for k, components, steps in moves:
                products[:, k] += vectors[:, components].astype(np.int64) @ steps
            yield _state(batch.column(0), vectors, products, centroids)

    return state.mapInArrow(run, STATE)


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster's vectors; a centroid without vectors stays where it is."""
    clusters, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            vectors, cluster = _matrix(batch.column(0), np.int32, dimensions), batch.column(1).to_numpy()
            for k in np.unique(cluster):
                own = vectors[cluster == k]
                sums[k] += np.append(own.sum(axis=0, dtype=np.int64), len(own))
        at = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (*at, sums)], ["cluster", "component", "total"])

    parts = state.select("vector", "cluster").mapInArrow(run, "cluster long, component long, total long")
    sums = np.zeros((clusters, dimensions + 1), np.int64)
    for row in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():
        sums[row["cluster"], row["component"]] = row["total"]
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(table: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable vector.

    The first centroids are the vectors whose ``seed:vec_id`` has the smallest
    SHA-256. Each round assigns all vectors to their nearest centroid, by
    squared distance and then by number, and moves every centroid to the mean
    of its vectors, rounded down. After the last round all are assigned again.

    Vectors that are null, have another number of components, or a component
    that is null, not finite or 131072 and more in size take no part. Rows that repeat
    an id are vectors each. With fewer vectors than ``clusters``, each starts a
    cluster; an empty table gives an empty result."""
    vectors = integer_vectors(table, dimensions, id_col, vector_col)
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return table.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    # A lost executor's part is worked out again from the rounds before: all steps stay within their partition.
    state, older = assigned(vectors, centroids).persist(), None
    for _ in range(rounds):
        before, centroids = centroids, moved_centroids(state, centroids)
        if older is not None:
            older.unpersist()
        if (before == centroids).all():
            break
        older, state = state, reassigned(state, before, centroids).persist()
    found = Scratch(table.sparkSession, "centroids").keep(state.select("vec_id", "cluster", "distance"), "clusters")
    for held in (older, state):
        if held is not None:
            held.unpersist()
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(k, inertia.get(k, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for k, c in enumerate(centroids.tolist())]
    facts = table.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
