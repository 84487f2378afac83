"""Vector-approximation files (Weber, Schek and Blott, 1998) for maximum inner product search.

Each dimension of a block of integer vectors is quantized into roughly equal-frequency cells, and a
vector is approximated by its cell indices. The cells give lower and upper bounds on its score. A
higher score means a smaller distance, so the score's upper bound is the distance's lower bound.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_SCORE = np.iinfo(np.int64).min
_QUERIES_PER_SCAN = 256
_INITIAL_READS = 32
_MAX_READS = 256


class Block(NamedTuple):
    """A block of vectors, their cell indices, and the min and max of each cell per dimension."""

    ids: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    vectors: np.ndarray


def to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), n_dims)


def encode_block(ids: np.ndarray, vectors: np.ndarray, bits: int) -> pa.RecordBatch:
    """Encode vectors as one index row, using ``bits`` per cell index and the narrowest dtype."""
    n_cells = 2**bits
    dims = np.arange(vectors.shape[1])
    sorted_values = np.sort(vectors, axis=0).T
    lows = sorted_values[:, np.arange(n_cells) * len(vectors) // n_cells]
    cells = np.stack(
        [np.searchsorted(lows[d], vectors[:, d], "right") - 1 for d in dims], axis=1
    )
    highs = lows.copy()
    np.maximum.at(highs, (dims, cells), vectors)
    cell_bits = np.unpackbits(cells.astype(np.uint8).reshape(-1, 1), 1, bits, "little")
    dtype = np.min_scalar_type(min(lows.min(), ~highs.max())).newbyteorder("<")
    values = [field.astype(dtype) for field in (lows, highs, vectors)]
    fields = ids.astype("<i8"), np.packbits(cell_bits), *values
    return pa.record_batch([[field.tobytes()] for field in fields], list(Block._fields))


def decode_block(row: pa.RecordBatch, n_dims: int, bits: int) -> Block:
    """Decode an index row into a ``Block``."""
    ids, cells, *buffers = (row[name][0].as_buffer() for name in Block._fields)
    ids = np.frombuffer(ids, "<i8")
    dtype = f"<i{len(buffers[-1]) // (len(ids) * n_dims)}"
    lows, highs, vectors = (np.frombuffer(buffer, dtype) for buffer in buffers)
    cell_bits = np.unpackbits(np.frombuffer(cells, np.uint8), count=len(vectors) * bits)
    cells = cell_bits.reshape(-1, n_dims, bits) @ (1 << np.arange(bits, dtype=np.uint8))
    bounds = lows.reshape(n_dims, -1), highs.reshape(n_dims, -1)
    return Block(ids, cells, *bounds, vectors.reshape(-1, n_dims))


class TopKSearch:
    """Tracks the top ``k`` vectors by score for each query, breaking ties by smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.query_ids = query_ids
        self._queries = queries
        self._k = k
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_reads = 0

    def visit(self, block: Block) -> None:
        """Prune a block's vectors by their cell bounds, then score the remaining candidates."""
        dims = np.arange(block.cells.shape[1])
        lows, highs = (
            edges[dims, block.cells].astype(float)
            for edges in (block.lows, block.highs)
        )
        # The tolerance exceeds any rounding error, so the bounds also hold for large values.
        centres = (lows + highs) / 2
        radii = (highs - lows) / 2 + 1e-9 * (abs(lows) + abs(highs))
        for start in range(0, len(self._queries), _QUERIES_PER_SCAN):
            batch_idx = np.arange(
                start, min(start + _QUERIES_PER_SCAN, len(self._queries))
            )
            queries = self._queries[batch_idx].astype(float)
            estimate = queries @ centres.T
            error = abs(queries) @ radii.T
            estimate[self.query_ids[batch_idx, None] == block.ids] = -np.inf
            thresholds = self.scores[batch_idx, -1].astype(float)
            if len(block.ids) >= self._k and thresholds.min() == NO_SCORE:
                kth_lower_bounds = np.partition(estimate - error, -self._k)[:, -self._k]
                thresholds = np.maximum(thresholds, kth_lower_bounds)
            upper_bounds = np.add(estimate, error, out=estimate)
            query_idx, row_idx = np.nonzero(upper_bounds >= thresholds[:, None])
            bounds = upper_bounds[query_idx, row_idx]
            order = np.lexsort((-bounds, query_idx))
            offsets = np.searchsorted(query_idx, np.arange(len(batch_idx) + 1))
            self._read_in_order(
                block, batch_idx, offsets, row_idx[order], bounds[order]
            )

    def _read_in_order(
        self,
        block: Block,
        query_idx: np.ndarray,
        offsets: np.ndarray,
        candidate_rows: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        """Score candidates by descending upper bound until none can reach the query's kth score."""
        cursors = offsets[:-1]
        ends = offsets[1:]
        n_reads = _INITIAL_READS
        bounds = np.append(bounds, -np.inf)
        while (
            active := (cursors < ends) & (bounds[cursors] >= self.scores[query_idx, -1])
        ).any():
            query_idx = query_idx[active]
            cursors = cursors[active]
            ends = ends[active]
            positions = cursors[:, None] + np.arange(n_reads)
            row_idx = candidate_rows.take(positions, mode="clip")
            scores = np.einsum(
                "qd,qrd->qr", self._queries[query_idx], block.vectors[row_idx]
            )
            scores[positions >= ends[:, None]] = NO_SCORE
            scores = np.hstack([self.scores[query_idx], scores])
            ids = np.hstack([self.ids[query_idx], block.ids[row_idx]])
            top_k = np.lexsort((ids, ~scores))[:, : self._k]
            self.scores[query_idx] = np.take_along_axis(scores, top_k, 1)
            self.ids[query_idx] = np.take_along_axis(ids, top_k, 1)
            self.n_reads += row_idx.size
            cursors = np.minimum(cursors + n_reads, ends)
            n_reads = min(2 * n_reads, _MAX_READS)
