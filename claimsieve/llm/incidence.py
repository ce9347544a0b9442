"""Binary matrices in compressed sparse row (CSR) format, multiplied with Gustavson's algorithm."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from claimsieve.llm.batches import counts_to_offsets, concat_ranges

_TERMS_PER_BLOCK = 1 << 16


class SparseEntries(NamedTuple):
    """The nonzero entries of a matrix product in coordinate (COO) format, sorted by row and then column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class IncidenceMatrix:
    """A binary CSR matrix whose row `r` has ones at `columns[offsets[r]:offsets[r + 1]]`."""

    offsets: np.ndarray
    columns: np.ndarray
    n_columns: int

    @classmethod
    def of_runs(cls, offsets: np.ndarray) -> IncidenceMatrix:
        """Build a matrix whose row `r` has ones in the column range `[offsets[r], offsets[r + 1])`."""
        return cls(offsets, np.arange(offsets[-1]), int(offsets[-1]))

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each nonzero entry."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets)
        )

    def transposed(self) -> IncidenceMatrix:
        """Return the transpose of this matrix."""
        offsets = counts_to_offsets(np.bincount(self.columns, minlength=self.n_columns))
        return IncidenceMatrix(
            offsets,
            self.row_numbers()[np.argsort(self.columns, kind="stable")],
            len(self.offsets) - 1,
        )

    def times(self, right: IncidenceMatrix) -> SparseEntries:
        """Return the matrix product with `right`."""
        empty = SparseEntries(*np.empty((3, 0), np.int32))
        return SparseEntries(
            *map(np.concatenate, zip(empty, *self.times_in_blocks(right)))
        )

    def times_in_blocks(self, right: IncidenceMatrix) -> Iterator[SparseEntries]:
        """Yield the product with `right` in row blocks, so the full result never has to fit in memory.

        Each output row sums the rows of `right` selected by the corresponding row of this matrix (Gustavson,
        1978). The terms are accumulated with a merge sort, which takes linear time on banded matrices.
        """
        row_sizes = np.diff(right.offsets)
        term_offsets = counts_to_offsets(row_sizes[self.columns])[self.offsets]
        block_starts = np.flatnonzero(
            np.diff(term_offsets[:-1] // _TERMS_PER_BLOCK, prepend=-1)
        )
        for start, end in pairwise([*block_starts, len(self.offsets) - 1]):
            right_rows = self.columns[self.offsets[start] : self.offsets[end]]
            keys = np.repeat(
                np.arange(start, end) << 32, np.diff(term_offsets[start : end + 1])
            )
            keys |= right.columns[
                concat_ranges(right.offsets[right_rows], row_sizes[right_rows])
            ]
            keys.sort(kind="stable")
            run_starts = np.flatnonzero(np.diff(keys, prepend=-1) != 0)
            unique_keys = keys[run_starts]
            sums = np.diff(run_starts, append=len(keys))
            yield SparseEntries(
                (unique_keys >> 32).astype(np.int32),
                unique_keys.astype(np.int32),
                sums.astype(np.int32),
            )
