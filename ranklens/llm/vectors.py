"""Usable vectors of a table, and comparisons of blocks of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def all_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector`` in double precision; a vector that is empty, zero or not finite everywhere is null, rows without an id go."""
    vector = F.col(vector_col).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    return table.select(F.col(id_col).cast("long").alias("vec_id"), F.when(usable, vector).alias("vector")).where("vec_id is not null")


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The rows of ``all_vectors`` that have a vector."""
    return all_vectors(table, id_col, vector_col).where("vector is not null")


def stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def directions(rows: int, columns: int, seed: int) -> np.ndarray:
    """The same normal random matrix in every task."""
    return np.random.default_rng([seed, rows, columns]).standard_normal((rows, columns))
