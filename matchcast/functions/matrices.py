"""Conversions between Arrow list columns and NumPy matrices within a task. Arrow nulls map to NaN and vice versa."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def group_rows_by_subset(subsets: pa.Array, n_subsets: int) -> list[np.ndarray]:
    """Return the row indices of each subset, given a list column of subset ids per row."""
    subset_ids = subsets.flatten().to_numpy()
    row_indices = pc.list_parent_indices(subsets).to_numpy()
    return [row_indices[subset_ids == subset_id] for subset_id in range(n_subsets)]
