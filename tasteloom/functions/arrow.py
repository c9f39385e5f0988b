"""Conversions between Arrow list columns and NumPy matrices, for code that runs on executors."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per vector. The column must have no nulls."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dims)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, dims = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dims, matrix.ravel()
    )


def append_bias_column(matrix: np.ndarray) -> np.ndarray:
    """Append a column of ones so that a matrix product includes a bias term."""
    return np.column_stack([matrix, np.ones(len(matrix))])


def chunks(length: int, chunk_size: int) -> list[slice]:
    """Split `length` rows into slices of at most `chunk_size`, to limit the memory used by a matrix product."""
    return [
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    ]
