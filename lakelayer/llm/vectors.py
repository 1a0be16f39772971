"""Helpers for tables of vectors: integer components and exact distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Larger components are cut to this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def usable(vector: Column, dimension: int) -> Column:
    """Whether a vector is there, has this many components, and all are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimension) & finite, F.lit(False))


def integer_components(column: pa.Array, dimension: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component x of usable vectors, one row per vector."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64).reshape(-1, dimension)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances between integer vectors, one row per vector of ``a``."""
    largest = max(int(np.abs(a).max(initial=0)), int(np.abs(b).max(initial=0)))
    # Doubles hold these sums exactly up to 2**53; they multiply much faster.
    kind = np.float64 if 4 * a.shape[1] * largest * largest < 1 << 53 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


def one_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """A list column with one row that holds all values."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
