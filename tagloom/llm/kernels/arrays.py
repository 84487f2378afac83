"""Utilities for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2**22
BATCH_ROWS = 2**16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row in double precision. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def string_parts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string array without copying the bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(
    values: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a string or binary array with one element per row, without copying the values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def list_parts(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    *columns: str,
    target_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row that brings ``columns`` to ``target_bytes``.

    A per-row overhead derived from ``max_rows`` limits the row count when texts are very short.
    Unused Arrow memory is released after the last batch so that idle workers do not retain it.
    """
    pending, bytes_left = [], target_bytes
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        offsets = lengths_to_offsets(sizes + 1 + target_bytes // max_rows)
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + bytes_left), len(batch)
            )
            pending.append(batch.slice(start, stop - start))
            bytes_left = bytes_left - (offsets[stop] - offsets[start])
            start = stop
            if bytes_left <= 0:
                yield pa.concat_batches(pending)
                pending, bytes_left = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)
    pa.default_memory_pool().release_unused()
