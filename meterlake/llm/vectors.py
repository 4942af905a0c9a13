"""Helpers for validating vector columns in Spark and processing them with NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.llm.arrays import flatten_list_array

_VALUES_PER_BATCH = 2**17


def is_finite(vector_col: str) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite components."""
    all_finite = F.forall(
        vector_col, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return F.coalesce(all_finite, F.lit(False))


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    values, lengths = flatten_list_array(column)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit norm in float64, avoiding overflow and underflow. Zero rows stay zero."""
    matrix = matrix.astype(np.float64)
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    matrix /= np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def paired_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair of rows, in batches to bound memory use."""
    products = np.zeros(len(left_rows), left.dtype)
    batch_size = max(_VALUES_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        operands = left.take(left_rows[batch], axis=0), right.take(
            right_rows[batch], axis=0
        )
        products[batch] = np.einsum("ij,ij->i", *operands)
    return products
