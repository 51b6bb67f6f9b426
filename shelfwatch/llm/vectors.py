"""Embedding vectors as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components of this size or more would no longer give exact sums of squares.
LARGEST = 1 << 28


def whole_vectors(vectors: DataFrame, scale: int, shift: int = 0, column: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, ``keep`` and ``x``: floor(scale * component) + shift of every component.

    Left out: vectors that are null, empty, or hold a null or non-finite component, and those of
    another length than the vector with the smallest id, which have no place in the same space.
    A component too large for exact sums is an error.
    """
    parts = F.col(column).cast("array<double>")
    usable = vectors.where(F.size(column) > 0).where(~F.exists(
        column, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))))
    size = usable.agg(F.min_by(F.size(column), "vec_id")).first()[0] or 0
    large = F.exists(parts, lambda v: F.abs(v) * scale + abs(shift) >= LARGEST)
    checked = F.when(large, F.raise_error(F.lit("vector component too large"))).otherwise(parts)
    return usable.where(F.size(column) == size).select(
        F.col("vec_id").cast("long"), *keep,
        F.transform(checked, lambda v: (F.floor(v * scale) + shift).cast("int")).alias("x"))


def as_matrix(lists: pa.Array) -> np.ndarray:
    """A column of equally long lists as one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
