"""Sparse-dense matrix multiplication for sparse matrices of small integers.

Rows of similar length are padded into rectangular arrays (slabs) for vectorized multiplication in
NumPy. Each array uses the smallest dtype that fits, since it is read in full on every pass.
"""

import numpy as np

Slabs = list[tuple[np.ndarray, np.ndarray, np.ndarray]]
# A subset of matrix cells in CSR layout: row offsets and column indices.
SelectedCells = tuple[np.ndarray, np.ndarray]

_GROWTH_FACTOR = 1.25
_CELLS_PER_STEP = 2**17


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integers to the smallest signed dtype that fits all values."""
    return values.astype(np.min_scalar_type(-1 - int(abs(values).max(initial=0))))


def to_slabs(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Slabs:
    """Convert a sparse matrix from coordinate (COO) format to padded slabs."""
    order = np.argsort(rows, kind="stable")
    columns = downcast_integers(columns[order])
    values = downcast_integers(values[order])
    rows, starts, lengths = np.unique(
        rows[order], return_index=True, return_counts=True
    )
    length_bins = np.ceil(np.log(lengths) / np.log(_GROWTH_FACTOR))
    slabs = []
    for length_bin in np.unique(length_bins):
        in_bin = length_bins == length_bin
        offsets = np.arange(lengths[in_bin].max())
        is_valid = offsets < lengths[in_bin, None]
        indices = starts[in_bin, None] + offsets * is_valid
        slabs.append(
            (
                downcast_integers(rows[in_bin]),
                columns[indices],
                values[indices] * is_valid,
            )
        )
    return slabs


def remap_columns(slabs: Slabs, column_map: np.ndarray) -> Slabs:
    """Return the matrix with each column index ``i`` replaced by ``column_map[i]``."""
    return [(rows, column_map.take(columns), values) for rows, columns, values in slabs]


def add_product(slabs: Slabs, dense: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Add the product of the sparse matrix and ``dense`` to ``out`` in place and return ``out``."""
    for rows, columns, values in slabs:
        factors = values[:, None].astype(dense.dtype)
        chunk_size = max(1, _CELLS_PER_STEP // (columns.shape[1] * dense.shape[1]))
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            sums = (factors[chunk] @ dense.take(columns[chunk], axis=0))[:, 0]
            out[rows[chunk]] = sums + out.take(rows[chunk], axis=0)
    return out


def add_selected_product(
    slabs: Slabs, dense: np.ndarray, selected: SelectedCells, out: np.ndarray
) -> None:
    """Like ``add_product``, but ``out`` is a flat array holding only the ``selected`` cells."""
    row_offsets, selected_columns = selected
    for rows, columns, values in slabs:
        ends = row_offsets[1:].take(rows)
        counts = ends - row_offsets.take(rows)
        active_rows = np.flatnonzero(counts)
        chunk_size = max(1, _CELLS_PER_STEP // (columns.shape[1] * dense.shape[1]))
        for start in range(0, len(active_rows), chunk_size):
            chunk = active_rows[start : start + chunk_size]
            factors = values.take(chunk, axis=0)[:, None].astype(dense.dtype)
            sums = factors @ dense.take(columns.take(chunk, axis=0), axis=0)
            local_rows = np.repeat(np.arange(len(chunk)), counts[chunk])
            indices = (
                np.arange(len(local_rows))
                + (ends[chunk] - counts[chunk].cumsum())[local_rows]
            )
            out[indices] += sums.take(
                local_rows * dense.shape[1] + selected_columns[indices]
            )
