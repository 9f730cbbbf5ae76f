"""Count matrices in compressed sparse row (CSR) format, with row-wise multiplication (Gustavson, 1978)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import sizes_to_offsets, is_run_start

_COLUMN_BITS = 32
_COLUMN_MASK = 2**_COLUMN_BITS - 1


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row i holds the entries in ``offsets[i]:offsets[i + 1]``, sorted by ``columns``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_ranges(cls, bounds: np.ndarray) -> "SparseRows":
        """Build an incidence matrix with ones in columns ``bounds[i]:bounds[i + 1]`` of row i. ``bounds[0]`` must be 0."""
        return cls(bounds, np.arange(bounds[-1]), np.ones(bounds[-1], np.int64))

    @classmethod
    def of_occurrences(
        cls, rows: np.ndarray, columns: np.ndarray, height: int
    ) -> "SparseRows":
        """Build a matrix counting the occurrences of each (row, column) pair. Fastest when ``rows`` is sorted."""
        cell_keys = np.sort(rows << _COLUMN_BITS | columns, kind="stable")
        run_starts = np.flatnonzero(is_run_start(cell_keys))
        return cls._of_cells(
            cell_keys[run_starts], np.diff(run_starts, append=len(cell_keys)), height
        )

    @classmethod
    def _of_cells(
        cls, cell_keys: np.ndarray, values: np.ndarray, height: int
    ) -> "SparseRows":
        return cls(
            sizes_to_offsets(np.bincount(cell_keys >> _COLUMN_BITS, minlength=height)),
            cell_keys & _COLUMN_MASK,
            values,
        )

    @classmethod
    def stacked(cls, blocks: Sequence["SparseRows"]) -> "SparseRows":
        """Stack matrices vertically."""
        empty = np.empty(0, np.int64)
        parts = [
            (empty,) * 3,
            *(
                (np.diff(block.offsets), block.columns, block.values)
                for block in blocks
            ),
        ]
        row_sizes, columns, values = map(np.concatenate, zip(*parts))
        return cls(sizes_to_offsets(row_sizes), columns, values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.cumsum(
            np.bincount(self.offsets[1:-1], minlength=len(self.columns))[
                : len(self.columns)
            ]
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose, with one row per column up to the last non-empty column."""
        order = np.argsort(self.columns, kind="stable")
        return SparseRows(
            sizes_to_offsets(np.bincount(self.columns)),
            self.rows()[order],
            self.values[order],
        )

    def __matmul__(self, other: "SparseRows") -> "SparseRows":
        """Multiply row-wise: row i of the result is the sum of the rows of ``other``, weighted by the entries of row i.

        All rows are computed at once, sorting the partial products by output cell instead of using a dense accumulator.
        """
        row_sizes = np.diff(other.offsets)[self.columns]
        left_indices = np.repeat(np.arange(len(row_sizes)), row_sizes)
        right_indices = (
            other.offsets[self.columns] - sizes_to_offsets(row_sizes)[:-1]
        )[left_indices] + np.arange(len(left_indices))
        cell_keys = (self.rows() << _COLUMN_BITS)[left_indices] | other.columns[
            right_indices
        ]
        products = self.values[left_indices] * other.values[right_indices]
        if (cell_keys[1:] < cell_keys[:-1]).any():
            order = np.argsort(cell_keys)
            cell_keys = cell_keys[order]
            products = products[order]
        run_starts = np.flatnonzero(is_run_start(cell_keys))
        return self._of_cells(
            cell_keys[run_starts],
            np.diff(sizes_to_offsets(products)[np.append(run_starts, len(cell_keys))]),
            len(self),
        )
