"""Shared helpers for embedding operators: validation, matrix conversion and normalization."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector: Column | str) -> Column:
    """Return false if the vector is null, empty or zero, or has a null, NaN or infinite value."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return coalesce(all_finite & exists(vector, lambda x: x != 0), lit(False))


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert one or more vectors of equal dimension to a float64 matrix, one row per vector."""
    values = vectors.combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by a power of two to avoid overflow when squaring."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
