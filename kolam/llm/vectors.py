"""Vectors in whole numbers, for results that do not depend on rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kolam.llm.frames import column


def whole(lists: pa.Array, scale: int) -> np.ndarray:
    """A matrix of floor(scale * x) from vectors of equal length."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(lists), -1) if len(lists) else np.empty((0, 0), np.int64)


def comparable(vectors: DataFrame, vector: str, scale: int) -> tuple[DataFrame, int]:
    """(rows, length) of the vectors that can be compared with each other.

    Rows are left out if their vector is null or empty, holds a null, infinite or
    NaN component, or is not of the most frequent length (the shorter, if two are).
    Raises ValueError if components are so large that their squares, in units of
    1 / ``scale``, would not fit into 64 bits.
    """
    vec = column(vector).cast("array<double>")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size(vec) > 0))
    largest = F.greatest(F.array_max(vec), -F.array_min(vec))
    lengths = clean.groupBy(F.size(vec).alias("length")).agg(F.count("*").alias("rows"), F.max(largest).alias("largest"))
    found = lengths.orderBy(F.desc("rows"), "length").first()
    if found is None:
        return clean, 0
    if found.largest >= 2.0**30.5 / found.length**0.5 / scale - 1:
        raise ValueError(f"a component of {found.largest} is too large to be compared in steps of 1/{scale}")
    return clean.where(F.size(vec) == found.length), found.length
