"""Helpers for validating vector columns and converting them to and from NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, lit, max_by, size, struct


def is_bounded(vector_col: str, bound: float = math.inf) -> Column:
    """Check that the vector is non-empty and every element is a number of magnitude below ``bound``."""
    return (size(vector_col) > 0) & forall(vector_col, lambda x: F.abs(x) < bound)


def most_common_length(df: DataFrame, length: Column, weight: Column | int = 1) -> int:
    """Return the most common nonzero vector length (the largest on ties), or 0 if there is none."""
    counts_df = df.groupBy(length.alias("length")).agg(
        F.sum(lit(weight)).alias("vectors")
    )
    mode_length = max_by("length", struct("vectors", "length"))
    return counts_df.filter("length > 0").agg(mode_length).first()[0] or 0


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists without nulls to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def find_unique_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each unique row and the inverse indices, comparing rows bitwise."""
    if not matrix.size:
        return np.arange(min(len(matrix), 1)), np.zeros(len(matrix), int)
    row_bytes = np.ascontiguousarray(matrix).view(f"V{matrix[0].nbytes}").ravel()
    return np.unique(row_bytes, return_index=True, return_inverse=True)[1:]


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * n_cols, matrix.ravel())
