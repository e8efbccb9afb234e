"""Clusters of vectors against the same rounds in plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

from ranklens.llm.centroids import cluster_vectors


def plain_clusters(rows, clusters, rounds, dimensions):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
              if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centroids = [v for _, v in sorted(usable, key=lambda r: (digest(f"3:{r[0]}"), r[1]))[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in usable:
            groups[near(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(i, *near(v)) for i, v in usable]
    inertia = [sum(d for _, d, k in found if k == c) for c in range(len(centroids))]
    return sorted((i, k, d, inertia[k], sum(inertia), digest(",".join(map(str, centroids[k])))) for i, d, k in found)


def made_up_vectors(dimensions):
    random.seed(5)
    centres = [[random.gauss(0, 1) for _ in range(dimensions)] for _ in range(5)]
    rows = [(i, [c + random.gauss(0, 0.4) for c in random.choice(centres)]) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(20)] + [(7, rows[9][1]), (500, [0.0] * dimensions)]
    odd = [None, [], [1.0], [None] + [1.0] * (dimensions - 1), [math.nan] * dimensions, [math.inf] * dimensions]
    return rows + [(600 + i, v) for i, v in enumerate(odd)]


def test_clusters(spark):
    rows = made_up_vectors(6)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, cluster int, units string").repartition(4)
    for clusters, rounds in ((8, 10), (3, 1), (400, 2)):
        found = sorted(map(tuple, cluster_vectors(table, clusters, rounds, 6).collect()))
        assert found == plain_clusters(rows, clusters, rounds, 6)


def test_empty_table(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert cluster_vectors(empty).count() == 0
