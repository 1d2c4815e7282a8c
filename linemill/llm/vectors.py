"""Embedding columns: which vectors can be compared, and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.columns import only


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that have a direction.

    Null, empty and zero vectors and those with a null, infinite or NaN
    component are left out.  Of rows with the same id, the one with the least
    vector stays.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return (
        only(table, "vec_id", "embedding")
        .where(F.col("vec_id").isNotNull()
               & F.coalesce(F.forall("embedding", finite), F.lit(False))
               & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows have one length, as doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """The same, scaled to length 1; no row may be zero."""
    rows = matrix(column)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # or squares could vanish or overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_least(root: np.ndarray, a: np.ndarray, b: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Spread the least of ``root`` along links until nothing changes.

    ``near[i, j]`` links node ``a[i]`` with ``b[j]``.  Returns the linked nodes.
    """
    rows, columns = near.any(1), near.any(0)
    a, b, near = a[rows], b[columns], near[rows][:, columns]
    far = np.iinfo(root.dtype).max
    while len(a):
        old = root.copy()
        root[a] = np.minimum(root[a], np.where(near, root[b], far).min(1))
        root[b] = np.minimum(root[b], np.where(near, root[a][:, None], far).min(0))
        if (root == old).all():
            break
    return np.union1d(a, b)
