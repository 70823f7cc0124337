"""Embedding vectors on a grid of whole numbers, where sums and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components are multiplied by this and rounded down.
GRID = 64

# Whole components stay below this, so that squared distances of vectors of up to 64 components
# fit into 64 bits.
MOST = 1 << 27


def grid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``x``, the components of ``embedding`` as whole numbers.

    Vectors that are null, of another length or with null or non-finite components are left
    out, and so are those with components above two million, whose squares fit no long.
    """
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda c: c.isNotNull() & (F.abs(c) < MOST // GRID))
    return vectors.where(usable).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID)).alias("x"))


def as_matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """A column of equally long lists of whole numbers as one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
