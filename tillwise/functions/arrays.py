"""Conversions between Arrow batch data and NumPy arrays."""

import numpy as np
import pyarrow as pa


def arrays_to_matrix(rows: pa.Array) -> np.ndarray:
    """Convert a batch of feature arrays to a matrix of shape (features, rows)."""
    values = rows.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(rows), -1).T)


def matrix_to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a (features, rows) matrix to an Arrow list array. Inverse of `arrays_to_matrix`."""
    n_features, n_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_features, matrix.T.ravel()
    )


def from_bytes(value: pa.Scalar) -> np.ndarray:
    """Return a zero-copy float64 view of a binary scalar."""
    return np.frombuffer(value.as_buffer())
