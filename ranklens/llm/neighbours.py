"""Nearest vectors by inner product, through a low-dimensional index.

One more component makes all vectors equally long, so that the largest inner
product is the smallest distance. Normal random directions then map vectors
to a few dimensions, in which squared distances follow the true ones times a
chi-square variable. Each block of vectors has a kd-tree over its projections.
A query takes up vectors by growing projected distance and checks them
exactly, until a neighbour closer than the k-th found would, with the chosen
confidence, already have been seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklens.llm.vectors import directions, stack, usable_vectors

#: Projected dimensions (an even number), and the chance of having seen a closer neighbour when the search stops.
DIMENSIONS, CONFIDENCE = 32, 0.95
#: Vectors of one index, queries that one task puts to it, vectors of a leaf, and vectors checked between two tests.
BLOCK_VECTORS, TASK_QUERIES, LEAF_VECTORS, CHECKED_AT_ONCE = 16384, 16384, 128, 1024


def chi_square(x: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Chance that a chi-square variable with an even number of degrees of freedom is at most x."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(dimensions // 2))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest dimension."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF_VECTORS:
            done.append(rows)
            continue
        part = points[rows]
        order = np.argsort(part[:, np.argmax(np.ptp(part, axis=0))], kind="stable")
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


class BlockIndex:
    """The vectors of one block, none longer than ``longest``, and the kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        self.axes = directions(vectors.shape[1] + 1, DIMENSIONS, 6)
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        self.points = np.column_stack([vectors, rest]) @ self.axes
        self.squares = (self.points**2).sum(1)
        self.leaves = leaves(self.points)
        self.low, self.high = (np.stack([f(self.points[rows], axis=0) for rows in self.leaves]) for f in (np.min, np.max))

    def by_projected_distance(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows by growing squared distance from the projected query, each step with the least distance of all later ones."""
        at = query @ self.axes[:-1]
        reach = (np.maximum(np.maximum(self.low - at, at - self.high), 0) ** 2).sum(1)
        order, step = np.argsort(reach, kind="stable"), max(4, len(reach) // 8)
        rows, away = np.zeros(0, int), np.zeros(0)
        for first in range(0, len(order), step):
            opened = np.concatenate([self.leaves[leaf] for leaf in order[first:first + step]])
            rows, away = np.append(rows, opened), np.append(away, self.squares[opened] - 2 * (self.points[opened] @ at) + at @ at)
            border = reach[order[first + step]] if first + step < len(order) else np.inf
            ready = away <= border
            near, distances = rows[ready], away[ready]
            rows, away = rows[~ready], away[~ready]
            nearest = np.argsort(distances)
            for start in range(0, len(near), CHECKED_AT_ONCE):
                stop = start + CHECKED_AT_ONCE
                yield near[nearest[start:stop]], distances[nearest[stop]] if stop < len(near) else border

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Rows and scores of up to k neighbours of a query, and the number of vectors checked.

        Products are added up component by component, so that equal vectors
        have equal scores; a faster product only sorts out those far behind."""
        scores, rows, compared = np.zeros(0), np.zeros(0, int), 0
        slack = 1e-14 * len(query) * self.longest * np.linalg.norm(query)
        for new, next_distance in self.by_projected_distance(query):
            compared += len(new)
            new = new[self.ids[new] != query_id]
            products = self.vectors[new] @ query
            least = scores.min() if len(scores) == k else -np.inf
            if len(new) > k:
                least = max(least, np.partition(products, -k)[-k])
            new = new[products >= least - slack]
            scores = np.append(scores, np.cumsum(self.vectors[new] * query, axis=1)[:, -1])
            rows = np.append(rows, new)
            best = np.lexsort((self.ids[rows], -scores))[:k]
            scores, rows = scores[best], rows[best]
            if len(rows) == k:
                distance = self.longest**2 + query @ query - 2 * scores.min()
                if chi_square(next_distance / max(distance, 1e-300)) >= CONFIDENCE:
                    break
        return rows, scores, compared

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        """The neighbours of all queries; ``n_compared`` stands in the first row of each and is 0 in the others."""
        rows, scores, compared = zip(*(self.nearest(i, query, k) for i, query in zip(query_ids, queries)))
        counts = [np.where(np.arange(len(own)) == 0, n, 0) for own, n in zip(rows, compared)]
        return pd.DataFrame({"query_id": np.repeat(query_ids, [len(own) for own in rows]), "vec_id": self.ids[np.concatenate(rows)],
                             "score": np.concatenate(scores), "n_compared": np.concatenate(counts)})


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score, n_compared``: the k vectors of ``table`` with the largest inner products for each query.

    Both tables have the two columns; others are left out. A query's own id is
    no neighbour. Ties go to the smaller id, and a query has fewer rows where
    there are fewer candidates. Unusable vectors take no part, and vectors are
    only compared with those of their own length. Repeated ids stay separate
    candidates, while queries need ids of their own. An empty table gives an
    empty result. ``n_compared`` is the number of vectors that the query was
    compared with.

    The queries are copied to every block of vectors and read there in small
    batches. Vectors are copied only once for every TASK_QUERIES queries."""
    vectors, asked = (usable_vectors(t, id_col, vector_col) for t in (table, queries))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    blocks, parts = -(-n // BLOCK_VECTORS) or 1, -(-asked.count() // TASK_QUERIES) or 1
    key = lambda count: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    size = F.size("vector").alias("size")
    left = vectors.select(size, key(blocks).alias("block"), every(parts).alias("part"), F.lit(False).alias("asks"), "vec_id", "vector")
    right = asked.select(size, every(blocks).alias("block"), key(parts).alias("part"), F.lit(True).alias("asks"), "vec_id", "vector")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Builds the index of each block from its vectors, which come first, and puts the queries behind them to it."""
        block, members, index = None, [], None
        for batch in batches:
            for (*now, asks), rows in batch.groupby(["size", "block", "part", "asks"]):
                if now != block:
                    block, members, index = now, [], None
                if not asks:
                    members.append(rows[["vec_id", "vector"]])
                elif members:
                    if index is None:
                        own = pd.concat(members)
                        index = BlockIndex(own["vec_id"].to_numpy(), stack(own["vector"]), longest)
                    yield index.search(rows["vec_id"].to_numpy(), stack(rows["vector"]), k)

    keys = ("size", "block", "part")
    ordered = left.union(right).repartition(blocks * parts, *keys).sortWithinPartitions(*keys, "asks")
    found = ordered.mapInPandas(search, "query_id long, vec_id long, score double, n_compared long")
    of_query = Window.partitionBy("query_id")
    rank = F.row_number().over(of_query.orderBy(F.desc("score"), "vec_id"))
    compared = F.sum("n_compared").over(of_query)
    return (found.select("query_id", rank.alias("rank"), "vec_id", "score", compared.alias("n_compared"))
            .where(F.col("rank") <= k))
