"""Validation and conversion helpers for vector columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetvitals.llm.arrays import list_lengths, spread


def is_finite(vector_col: str) -> Column:
    """Return whether a vector is non-null and all its components are finite. The result is never null."""
    # Spark orders NaN above infinity, so this one comparison rules out both.
    return F.coalesce(
        F.forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf")),
        F.lit(False),
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width`` (default: the longest vector's length)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = list_lengths(vectors)
    values = vectors.flatten().to_numpy()
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[spread(lengths)] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))
    return matrix / np.where(norms > 0, norms, 1)
