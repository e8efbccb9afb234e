"""Importance resampling against plain Python over the same texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ranklens.llm.importance import draw_documents, ranked


def plain_draw(rows, target, percent, longest):
    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10000 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    source, aim = Counter(), Counter()
    for _, text in rows:
        source.update(features(text))
    for text in target:
        aim.update(features(text))
    s_all, t_all = sum(source.values()), sum(aim.values())
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000))))
    out = []
    for doc, text in rows:
        if doc is None:
            continue
        weight = sum(map(gain, features(text)))
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc, len(features(text)), weight, score, None, len(words(text)) >= 20])
    able = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = place
    return sorted((tuple(r[:5]) for r in out), key=str)


@pytest.mark.parametrize("longest", [1, 2])
def test_draws(spark, longest):
    random.seed(3)
    pool = ["The", "the", "ÉTÉ", "été", "x1", "fish", "Ａ", "sea", "net", "boat", "wind", "日本"]
    text = lambda n: random.choice([" ", ", ", "\n"]).join(random.choice(pool) for _ in range(n))
    rows = [(i, text(random.randint(0, 60))) for i in range(300)] + [(900 + i, t) for i, t in enumerate([None, "", "!!", text(30000)])]
    rows += [(5, rows[5][1]), (None, text(40))]
    target = [None, "", "The boat, the sea and the wind", text(9)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, rank int, score string").repartition(5)
    found = draw_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=25, longest=longest)
    assert sorted(map(tuple, found.collect()), key=str) == plain_draw(rows, target, 25, longest)


def test_ranks_over_many_segments(spark):
    random.seed(4)
    rows = [(i, random.choice([-5, 0, 7, random.randint(-10**6, 10**6)])) for i in range(5000)]
    table = spark.createDataFrame(rows, "doc_id long, score long").repartition(7)
    order = {doc: place for place, (_, doc) in enumerate(sorted((-s, d) for d, s in rows), 1)}
    for drawn in (0, 1, 2600, 5000):
        for doc, _, rank in ranked(table, drawn, segment_rows=300).collect():
            assert rank == (order[doc] if order[doc] <= drawn else None)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert draw_documents(empty, empty).count() == 0
