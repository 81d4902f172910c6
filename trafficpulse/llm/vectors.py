"""Embedding columns: which vectors are usable, and their values as NumPy arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """Rows with an id and a vector that is not null, empty or zero and holds only finite numbers.

    Columns: id, vec (doubles) and ``others``.
    """
    vec = F.col(vector_col).cast("array<double>")
    limit = float(np.finfo(np.float64).max)
    return (table.select(F.col(id_col).cast("bigint").alias("id"), vec.alias("vec"), *others)
            .where(F.col("id").isNotNull() & F.col("vec").isNotNull())
            .where(F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) <= limit)) & F.exists("vec", lambda x: x != 0)))


def count_by_length(vectors: DataFrame) -> dict[int, int]:
    """How many vectors there are of each length."""
    return {r.n: r["count"] for r in vectors.groupBy(F.size("vec").alias("n")).count().orderBy("n").collect()}


def sample_matrix(vectors: DataFrame, rows: int) -> np.ndarray:
    """Vectors of at most ``rows`` rows, chosen by a hash of their id, as a matrix."""
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(rows).select("vec").collect()
    return np.array([r.vec for r in chosen], dtype=np.float64)


def as_matrix(column) -> np.ndarray:
    """A pandas column of equally long vectors as a matrix."""
    return np.stack(column.to_numpy()).astype(np.float64, copy=False)
