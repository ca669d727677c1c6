"""Multiply one task's part of an incidence matrix by its transpose, one pair of row blocks at a time.

The matrix is in CSR layout: the nonzero columns of row i are `n_grams[offsets[i]:offsets[i + 1]]`.
"""

from fractions import Fraction
from itertools import combinations_with_replacement, pairwise, product

import numpy as np

from gaugecast.llm.blocks import segment_positions
from gaugecast.llm.components import find_local_roots
from gaugecast.llm.shingles import find_run_offsets

MAX_BLOCK_ENTRIES = 2**20
# Each row counts as this many extra entries, which caps the rows per block and thus the overlap matrix size.
ROW_OVERHEAD_ENTRIES = 1280
# Accumulating one pair in the sparse path costs as much as this many cells of a dense product.
DENSE_CELLS_PER_PAIR = 512
COLUMN_BATCH_SIZE = 2048


class RowBlock:
    """A slice of matrix rows stored in compressed sparse column (CSC) layout."""

    def __init__(self, n_grams: np.ndarray, offsets: np.ndarray, rows: slice) -> None:
        block_n_grams = n_grams[offsets[rows.start] : offsets[rows.stop]]
        order = np.argsort(block_n_grams)
        self.rows = rows
        self.n_rows = rows.stop - rows.start
        self._marked = np.repeat(
            np.arange(self.n_rows), np.diff(offsets[rows.start : rows.stop + 1])
        )[order]
        self._starts = find_run_offsets(block_n_grams[order])
        self.n_grams, self.heights = block_n_grams[order[self._starts[:-1]]], np.diff(
            self._starts
        )

    def marked_rows(self, columns: np.ndarray) -> np.ndarray:
        """Return the nonzero row indices of each of `columns`, concatenated column by column."""
        column_nnz = self.heights[columns]
        return self._marked[
            np.repeat(self._starts[columns], column_nnz) + segment_positions(column_nnz)
        ]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return `columns` as a dense 0/1 matrix."""
        matrix = np.zeros((self.n_rows, len(columns)), np.float32)
        matrix[
            self.marked_rows(columns),
            np.repeat(np.arange(len(columns)), self.heights[columns]),
        ] = 1
        return matrix


def _batch_columns(columns: np.ndarray) -> list[np.ndarray]:
    return [
        columns[:, start : start + COLUMN_BATCH_SIZE]
        for start in range(0, columns.shape[1], COLUMN_BATCH_SIZE)
    ]


def count_overlaps(left: RowBlock, right: RowBlock) -> np.ndarray:
    """Count the n-grams that each row of `left` shares with each row of `right`.

    Sparse columns are accumulated pair by pair; the rest use dense matrix multiplication.
    """
    shared_cols = np.array(
        np.intersect1d(
            left.n_grams, right.n_grams, assume_unique=True, return_indices=True
        )[1:]
    )
    counts = np.zeros((left.n_rows, right.n_rows), np.int64)
    is_sparse = (
        left.heights[shared_cols[0]]
        * right.heights[shared_cols[1]]
        * DENSE_CELLS_PER_PAIR
        <= counts.size
    )
    for left_cols, right_cols in _batch_columns(shared_cols[:, is_sparse]):
        paired_cols = np.repeat(right_cols, left.heights[left_cols])
        flat_idx = np.repeat(
            left.marked_rows(left_cols), right.heights[paired_cols]
        ) * right.n_rows + right.marked_rows(paired_cols)
        np.add.at(counts.ravel(), flat_idx, 1)
    for left_cols, right_cols in _batch_columns(shared_cols[:, ~is_sparse]):
        counts += (left.dense(left_cols) @ right.dense(right_cols).T).astype(np.int64)
    return counts


def _split_row_blocks(
    n_grams: np.ndarray, offsets: np.ndarray, start: int, end: int
) -> list[RowBlock]:
    cumulative_weight = (
        offsets[start:end]
        - offsets[start]
        + ROW_OVERHEAD_ENTRIES * np.arange(end - start)
    )
    block_offsets = start + find_run_offsets(cumulative_weight // MAX_BLOCK_ENTRIES)
    return [
        RowBlock(n_grams, offsets, slice(*bounds)) for bounds in pairwise(block_offsets)
    ]


def find_row_components(
    ids: np.ndarray,
    sizes: np.ndarray,
    n_grams: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
    n_left: int = 0,
) -> np.ndarray:
    """Return the smallest ID in each row's connected component. `sizes` are the rows' full n-gram set sizes.

    Rows are connected if their Jaccard similarity reaches `threshold`. If `n_left` is nonzero, the first
    `n_left` rows are compared with the rest; otherwise all pairs are compared. Rows with the same ID start
    out connected, and block pairs whose rows are already all in one component are skipped.
    """
    unique_ids, roots = np.unique(ids, return_inverse=True)
    left_blocks = _split_row_blocks(n_grams, offsets, 0, n_left)
    right_blocks = _split_row_blocks(n_grams, offsets, n_left, len(ids))
    scaled_sizes = sizes * threshold.numerator
    for left, right in (
        product(left_blocks, right_blocks)
        if n_left
        else combinations_with_replacement(right_blocks, 2)
    ):
        left_roots = roots[left.rows]
        right_roots = roots[right.rows]
        if np.ptp(np.append(left_roots, right_roots)):
            scaled_overlaps = count_overlaps(left, right) * (
                threshold.numerator + threshold.denominator
            )
            left_idx, right_idx = np.nonzero(
                scaled_overlaps
                >= scaled_sizes[left.rows, None] + scaled_sizes[right.rows]
            )
            roots = find_local_roots(
                np.arange(len(unique_ids)), left_roots[left_idx], right_roots[right_idx]
            )[roots]
    return unique_ids[roots]
