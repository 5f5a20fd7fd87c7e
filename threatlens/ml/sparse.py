"""A sparse matrix for processing batches of vectors within a task."""

from functools import cached_property

import numpy as np
import pyarrow as pa


class SparseRows:
    """A compressed sparse row (CSR) matrix that supports NumPy-style matrix multiplication.

    Row ``i`` holds ``values[offsets[i]:offsets[i + 1]]`` at the corresponding ``columns``.
    """

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __init__(
        self, offsets: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ):
        self.offsets = offsets
        self.columns = columns.astype(np.intp, copy=False)
        self.values = values.astype(np.float64, copy=False)
        self.shape = (len(offsets) - 1, width)

    @classmethod
    def from_entries(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ) -> "SparseRows":
        """Build the matrix from coordinate (COO) entries, which must be sorted by row."""
        return cls(
            np.searchsorted(rows, np.arange(shape[0] + 1)), columns, values, shape[1]
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of stored entries in each row."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(self.shape[0]), self.sizes)

    def with_values(self, values: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern and the given values."""
        return SparseRows(self.offsets, self.columns, values, self.shape[1])

    def select(self, column_mapping: np.ndarray, width: int) -> "SparseRows":
        """Remap column ``j`` to ``column_mapping[j]``, dropping columns mapped to -1."""
        columns = column_mapping.take(self.columns)
        indices = np.flatnonzero(columns >= 0)
        offsets = np.searchsorted(indices, self.offsets)
        return SparseRows(
            offsets, columns.take(indices), self.values.take(indices), width
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one element per stored entry, by row."""
        sums = np.zeros(self.shape[0])
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return sums

    def to_lists(self, **fields: np.ndarray | pa.Array) -> pa.Array:
        """Build one list of structs per row from ``fields`` with one element per stored entry."""
        entries = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), entries)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 2:
            return np.column_stack([self @ vector for vector in dense.T])
        return self.row_sums(self.values * dense.take(self.columns))

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        weighted = self.values * np.repeat(vector, self.sizes)
        return np.bincount(self.columns, weighted, minlength=self.shape[1]).astype(
            np.float64
        )

    def __pow__(self, exponent: float) -> "SparseRows":
        return self.with_values(self.values**exponent)
