"""Generic operators checked against straightforward versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ranklens.operators.distribution import cumulative_head, discrete_percentiles, tail_count
from ranklens.operators.ranking import global_row_number, ranked_top_k


def test_global_row_number_numbers_every_row_in_order(spark):
    rnd = random.Random(1)
    rows = [(rnd.randint(0, 50), f"id{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "score INT, id STRING").repartition(13)
    got = global_row_number(df, [F.desc("score"), F.asc("id")]).collect()
    expect = sorted(rows, key=lambda r: (-r[0], r[1]))
    by_rank = sorted(got, key=lambda r: r.ranking)
    assert [r.ranking for r in by_rank] == list(range(1, len(rows) + 1))
    assert [(r.score, r.id) for r in by_rank] == expect


def test_ranked_top_k_ranks_equal_global_ranks(spark):
    rnd = random.Random(2)
    rows = [(rnd.randint(0, 9), f"x{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "v INT, id STRING").repartition(7)
    top = ranked_top_k(df, [F.desc("v"), F.asc("id")], [F.desc("v")], 25).collect()
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))[:25]
    assert [(r.v, r.id) for r in sorted(top, key=lambda r: (-r.v, r.id))] == ordered
    for r in top:
        assert r.ranking == 1 + sum(1 for v, _ in rows if v > r.v)


def test_cumulative_head_and_percentiles(spark):
    counts = {"a": 7, "b": 7, "c": 3, "d": 2, "e": 1}
    freq = spark.createDataFrame(list(counts.items()), "k STRING, n BIGINT")
    total = sum(counts.values())
    for cutoff in (0.3, 0.7, 0.85, 1.0):
        got = {r.k: r.mentions_percentage for r in cumulative_head(freq, "k", "n", cutoff).collect()}
        expect = {}
        for k, n in counts.items():
            cum = sum(m for m in counts.values() if m >= n) / total
            if cum <= cutoff:
                expect[k] = cum * 100
        assert got.keys() == expect.keys()
        assert all(abs(got[k] - expect[k]) < 1e-9 for k in got)
    values = spark.createDataFrame([(v,) for v in [5, 1, 9, 9, 2, 7, 3, 3, 8, 1]], "v INT")
    row = discrete_percentiles(values, "v", {"p10": 0.1, "p50": 0.5, "p90": 0.9}).collect()[0]
    assert (row.p10, row.p50, row.p90) == (1, 3, 9)
    assert tail_count(values, "v", 0.1, 0.9).collect()[0][0] == 4
