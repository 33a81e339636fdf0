"""Multiply a sparse binary matrix by the transpose of another."""

from typing import NamedTuple

import numpy as np

from tillgate.llm.arrays import list_offsets, ragged_indices, slice_by_size

# One scalar product on the sparse path costs about as much as this many in a dense multiplication.
_DENSE_SPEEDUP = 256
_MAX_BATCH_PRODUCTS = 1 << 20
_MAX_BATCH_COLUMNS = 1 << 11


class Matrix(NamedTuple):
    """A binary matrix with ``height`` rows, in coordinate (COO) format sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def only(self, column_mask: np.ndarray) -> "Matrix":
        """Select the columns in ``column_mask`` and reindex them from 0."""
        entry_mask = column_mask[self.columns]
        new_idx = np.cumsum(column_mask) - 1
        return Matrix(
            self.rows[entry_mask], new_idx[self.columns[entry_mask]], self.height
        )

    def dense(self, first_column: int, width: int) -> np.ndarray:
        entries = slice(
            *np.searchsorted(self.columns, [first_column, first_column + width])
        )
        panel = np.zeros((self.height, width), np.float32)
        panel[self.rows[entries], self.columns[entries] - first_column] = 1
        return panel


def overlap_counts(left: Matrix, right: Matrix, width: int) -> np.ndarray:
    """Count the columns shared by each pair of rows from ``left`` and ``right``.

    Each column adds its outer product to the counts. Sparse columns are accumulated entry by
    entry, while dense columns are batched into dense matrix multiplications.
    """
    left_nnz, right_nnz = (
        np.bincount(side.columns, minlength=width) for side in (left, right)
    )
    num_products = left_nnz * right_nnz
    is_dense = num_products * _DENSE_SPEEDUP > left.height * right.height
    is_sparse = (num_products > 0) & ~is_dense
    counts = _sparse_product(
        left.only(is_sparse), right.only(is_sparse), right_nnz[is_sparse]
    )

    dense_left = left.only(is_dense)
    dense_right = right.only(is_dense)
    dense_width = int(is_dense.sum())
    for start in range(0, dense_width, _MAX_BATCH_COLUMNS):
        panel = start, min(_MAX_BATCH_COLUMNS, dense_width - start)
        counts += (dense_left.dense(*panel) @ dense_right.dense(*panel).T).astype(
            np.int64
        )
    return counts


def _sparse_product(left: Matrix, right: Matrix, right_nnz: np.ndarray) -> np.ndarray:
    counts = np.zeros(left.height * right.height, np.int64)
    match_counts = right_nnz[left.columns]
    match_starts = list_offsets(right_nnz)[left.columns]
    for batch in slice_by_size(match_counts, _MAX_BATCH_PRODUCTS):
        entry_idx, offset = ragged_indices(match_counts[batch])
        cells = left.rows[batch][entry_idx] * right.height
        cells += right.rows[match_starts[batch][entry_idx] + offset]
        counts += np.bincount(cells, minlength=len(counts))
    return counts.reshape(left.height, right.height)
