"""Small inputs with odd rows for the training-data operators."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: null, empty, blank, very long, repeated and near copies, with extra columns of clashing names."""
    random.seed(1)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "ero", "ille", "öst", "umb")]
    text = lambda n: " ".join(random.choice(words) for _ in range(n))
    first = text(80)
    near = first.replace(first.split(" ")[40], "changed", 1)
    texts = [None, "", "  \n ", "!!!", "one", first, first, near, text(80), text(20000), "Don't 🙂 x1y22 \t é", first + " " + text(8)]
    rows = [(i, t, "x", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, sequence_id long, root string")
