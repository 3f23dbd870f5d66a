"""Embedding vectors as double arrays, without those that no distance or covariance can use."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Larger entries cannot be told from their neighbours once they are scaled to whole numbers.
LARGEST = 2.0**40


def usable_vectors(vectors: DataFrame, largest: float = float("inf")) -> DataFrame:
    """``vec_id, vector`` (array of doubles) of the rows whose ``embedding`` can be computed with.

    Left out are vectors that are null or hold null or non-finite entries or entries of
    ``largest`` or more in size, rows without ``vec_id``, and vectors of another length
    than most have.  Other columns are ignored.
    """
    found = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    found = found.where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < largest)))
    length = found.groupBy(F.size("vector").alias("length")).count().agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return found.where(F.size("vector") == (length or 0))


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """A column of equally long arrays as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def arrays(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    rows, length = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * length, pa.array(values.ravel()))
