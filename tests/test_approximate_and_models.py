"""Approximate answers within their stated error, itemsets against brute
force, and sanity of the learned models, on the sf0.01 tables."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import pytest

from ranklens.plans import approximate
from ranklens.plans.warehouse import Warehouse
from tests.helpers import warehouse


@pytest.fixture(scope="module")
def w(spark, data_root):
    return Warehouse.from_source(spark, os.path.join(data_root, "sf0.01"))


def test_listener_estimates_within_error(w):
    from pyspark.sql import functions as F

    exact = {r.artist_id: r.n for r in w.fact_artists.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.countDistinct("user_id").alias("n")).collect()}
    est = {r.artist_id: r.listeners_estimate for r in approximate.approx_artist_listeners(w).collect()}
    assert set(est) == set(exact)
    rel = []
    for a, n in exact.items():
        assert abs(est[a] - n) <= max(1, 0.05 * n)
        if n:
            rel.append(abs(est[a] - n) / n)
    assert sum(rel) / len(rel) <= 0.02


def test_percentiles_within_rank_error(w):
    from ranklens.operators.profile import items_per_user
    from ranklens.plans.sharing import identified_lists

    values = sorted(r.total_items for r in items_per_user(identified_lists(w)).collect())
    n = len(values)
    row = approximate.items_per_user_percentiles_approx(w).collect()[0]
    for q, v in ((0.01, row.p01), (0.5, row.median), (0.99, row.p99)):
        assert v in values
        pos = math.ceil(q * n)
        slack = max(1, 0.001 * n)
        assert sum(x < v for x in values) <= pos - 1 + slack
        assert sum(x <= v for x in values) >= pos - slack


def test_heavy_hitters_within_error(w):
    from pyspark.sql import functions as F

    exact = {r.artist_id: r.n for r in w.fact_artists.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    eps = 0.001 * total
    m = sorted(exact.values(), reverse=True)[99]
    got = {r.artist_id: r.mentions_estimate for r in approximate.approx_top_artists_by_mentions(w).collect()}
    assert len(got) == 100
    for a, e in got.items():
        assert abs(e - exact[a]) <= eps
        assert exact[a] >= m - 2 * eps
    for a, n in exact.items():
        if n > m + 2 * eps:
            assert a in got


def _brute_itemsets(baskets: dict[int, set[str]], min_support: float, max_size: int) -> dict[tuple, int]:
    need = math.ceil(min_support * len(baskets))
    counts: Counter = Counter()
    for items in baskets.values():
        for size in range(1, max_size + 1):
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] += 1
    return {c: n for c, n in counts.items() if n >= need}
