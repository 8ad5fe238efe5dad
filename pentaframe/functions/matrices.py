"""Conversions between Arrow list columns and NumPy matrices within a Spark task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of lists of length ``width`` to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert an array to a list column with one flattened list per entry along the first axis."""
    width = int(np.prod(matrix.shape[1:]))
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * width, matrix.ravel()
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list; 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def parent_row_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in the flattened column."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def indicator_vectors(
    row_indices: np.ndarray, col_indices: np.ndarray, shape: tuple[int, int]
) -> pa.StructArray:
    """Build MLlib sparse vectors in Spark's storage format, with 1 at the given sorted indices and 0 elsewhere."""
    num_rows, num_cols = shape
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    fields = {
        "type": np.zeros(num_rows, np.int8),
        "size": np.full(num_rows, num_cols, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, col_indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, np.ones(len(col_indices))),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
