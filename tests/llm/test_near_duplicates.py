"""Classes of near-duplicates against all pairs, on groups that are alike but mostly not similar enough."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ranklens.llm import near_duplicates
from ranklens.llm.near_duplicates import candidate_pairs, fingerprints, near_duplicate_classes, similarities
from ranklens.sources.scratch import Scratch


def made_up_group(copies: int) -> list[str]:
    """Made-up copies of one text with few or many changes, changed copies of some of these, and texts that share a passage."""
    draw = random.Random(12)
    word = lambda: "".join(draw.choices("abcdefghiklmnoprstu", k=6))
    first = [word() for _ in range(200)]

    def changed(words: list[str], times: int) -> list[str]:
        words = list(words)
        for at in draw.sample(range(len(words)), times):
            words[at] = word()
        return words

    many = [changed(first, draw.choice([2, 4, 5, 6, 8])) for _ in range(copies)]
    again = [changed(words, 1) for words in many[: copies // 10]]
    passage = [changed(first[:120] + [word() for _ in range(30)], 0) for _ in range(copies // 4)]
    return [" ".join(words) for words in many + again + passage]


def classes_of_all_pairs(texts: list[str]) -> list[int]:
    found, column = list(range(len(texts))), pa.array(texts)
    for i in range(len(texts)):
        near = np.flatnonzero(similarities(pa.array([texts[i]] * len(texts)), column) >= near_duplicates.SIMILARITY)
        names = {found[j] for j in near}
        found = [min(names) if c in names else c for c in found]
    return found


@pytest.fixture(scope="module")
def unlike_copies():
    texts = made_up_group(160)
    return texts, classes_of_all_pairs(texts)


@pytest.mark.parametrize("group_rows", [near_duplicates.GROUP_ROWS, 30])
def test_large_group_of_unlike_copies(spark, monkeypatch, unlike_copies, group_rows):
    monkeypatch.setattr(near_duplicates.candidate_pairs, "__defaults__", (group_rows,))
    texts, expected = unlike_copies
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert len(set(expected)) > 30
    # Never joined wrongly, and next to none missed.
    assert all(expected[i] == expected[c] for i, c in found.items())
    assert sum(found[i] != c for i, c in enumerate(expected)) <= 0.02 * len(texts)


def test_pairs_grow_with_the_group_not_its_square(spark):
    counts = []
    for copies in (200, 800):
        docs = spark.createDataFrame(list(enumerate(made_up_group(copies))), "doc_id long, text string")
        scratch = Scratch(spark, "test-pairs")
        prints = scratch.keep(fingerprints(docs), "prints")
        groups = prints.selectExpr("doc_id as row", "explode(bands) as band")
        counts.append(candidate_pairs(groups, prints.selectExpr("doc_id as row", "signature"), scratch).count())
    assert counts[1] <= 8 * counts[0]


def test_negative_ids_lose_no_pair(spark, unlike_copies):
    texts, expected = unlike_copies
    docs = spark.createDataFrame([(i - len(texts), t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"] + len(texts): r["class_id"] + len(texts) for r in near_duplicate_classes(docs).collect()}
    assert sum(found[i] != c for i, c in enumerate(expected)) <= 0.02 * len(texts)
