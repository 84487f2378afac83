"""Store a document chunk's hashed n-grams as compressed sorted runs and compute backoff scores."""

from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from tagloom.llm.kernels.arrays import (
    lengths_to_offsets,
    positions_in_row,
    row_numbers,
    row_sums,
)
from tagloom.llm.kernels.words import (
    blank_ascii_except,
    hash_vocabulary,
    ngram_hashes,
    split_at_spaces,
)


def pack(values: np.ndarray) -> bytes:
    """Compress unsigned integers by byte plane, omitting all-zero high planes."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    parts = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *parts, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers written by ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Delta-encode ascending keys as the first key followed by the packed deltas."""
    return keys[:1].astype("<u8").tobytes() + pack(np.diff(keys))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode keys written by ``pack_sorted``. Requires at least one key."""
    return np.concatenate(
        [np.frombuffer(packed, "<u8", 1), unpack(packed[8:])]
    ).cumsum()


class Chunk(NamedTuple):
    """A batch of documents stored as word hashes and per-document offsets."""

    word_hashes: np.ndarray
    offsets: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the key of every n-gram and a mask of the words that end one."""
        is_complete = positions_in_row(self.offsets) >= n - 1
        return ngram_hashes(self.word_hashes, self.offsets, n)[is_complete], is_complete


def pack_chunk(texts: pa.Array) -> dict[str, list]:
    """Pack texts into one row, assigning word ids by descending frequency to aid compression."""
    words, offsets = split_at_spaces(
        blank_ascii_except(texts, ascii_lowercase + digits)
    )
    vocab_hashes, word_ids = hash_vocabulary(words)
    frequency_order = np.argsort(-np.bincount(word_ids), kind="stable")
    return {
        "n_words": [len(words)],
        "lengths": [pack(np.diff(offsets))],
        "vocabulary": [pack(vocab_hashes[frequency_order])],
        "words": [pack(np.argsort(frequency_order)[word_ids])],
    }


def unpack_chunk(batch: pa.RecordBatch | pa.Table, row_index: int) -> Chunk:
    """Deserialize a chunk from a row written by ``pack_chunk``."""
    columns = "lengths", "vocabulary", "words"
    lengths, vocab_hashes, word_ids = (
        unpack(batch[name][row_index].as_py()) for name in columns
    )
    return Chunk(vocab_hashes[word_ids.view(np.int64)], lengths_to_offsets(lengths))


def split_into_runs(
    source: int, keys: np.ndarray, counts: np.ndarray, shard_bits: int
) -> pa.Table:
    """Partition ascending keys and their counts by leading key bits, one packed run per shard."""
    shards = (keys >> np.uint64(64 - shard_bits)).view(np.int64)
    boundaries = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    spans = [slice(*bounds) for bounds in pairwise(boundaries)]
    columns = {
        "source": np.full(len(spans), source),
        "shard": shards[boundaries[:-1]],
        "keys": pa.array([pack_sorted(keys[span]) for span in spans], pa.binary()),
        "counts": pa.array([pack(counts[span]) for span in spans], pa.binary()),
    }
    return pa.table(columns)


def merge_runs(runs: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge packed runs into sorted distinct keys and the total count per key."""
    if not runs.num_rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    keys = np.concatenate([unpack_sorted(run.as_py()) for run in runs["keys"]])
    counts = np.concatenate([unpack(run.as_py()) for run in runs["counts"]])
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def look_up_counts(runs: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Look up each run's keys in a sorted table, returning counts in ``found`` (0 if missing)."""
    results = []
    keys = np.append(keys, ~np.uint64(0))
    counts = np.append(counts, np.uint64(0))
    for run in runs["keys"]:
        lookup_keys = unpack_sorted(run.as_py())
        indices = np.searchsorted(keys, lookup_keys)
        results.append(pack(counts[indices] * (keys[indices] == lookup_keys)))
    return runs.select(["source", "shard"]).append_column(
        "found", pa.array(results, pa.binary())
    )


def gather_counts(lookup_results: pa.Table) -> np.ndarray:
    """Concatenate the looked-up counts for all runs of one source, in key order."""
    parts = lookup_results.sort_by("shard")["found"].to_pylist()
    return np.concatenate([np.zeros(0, np.uint64), *map(unpack, parts)])


def _counts_at_words(
    chunk: Chunk, n: int, key_counts: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word. ``key_counts`` must be in key order."""
    keys, is_complete = chunk.ngrams(n)
    key_indices = np.unique(keys, return_inverse=True)[1]
    counts = np.zeros(len(is_complete))
    counts[is_complete] = key_counts[key_indices]
    if leave_one_out:
        pairs = row_numbers(chunk.offsets)[is_complete] * len(key_counts) + key_indices
        _, pair_indices, in_doc_counts = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        counts[is_complete] -= in_doc_counts[pair_indices]
    return counts


def score_chunk(
    chunk: Chunk,
    ngram_counts: Sequence[np.ndarray],
    n_words: int,
    alpha: float,
    leave_one_out: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's total log10 score and word counts by longest matched n-gram order."""
    lengths = np.diff(chunk.offsets)
    context_counts = np.repeat(n_words - lengths * leave_one_out, lengths).astype(float)
    ratios = 1 / (context_counts + 1)
    match_orders = np.zeros(len(context_counts), np.int8)
    for n, counts in enumerate(ngram_counts, 1):
        counts = _counts_at_words(chunk, n, counts, leave_one_out)
        is_match = (counts > 0) & (context_counts >= counts)
        np.divide(counts, context_counts, out=ratios, where=is_match)
        match_orders[is_match] = n
        context_counts = np.roll(counts, 1)
    n_backoffs = (
        np.minimum(positions_in_row(chunk.offsets) + 1, len(ngram_counts))
        - match_orders
    )
    scores = row_sums(np.log10(ratios) + n_backoffs * np.log10(alpha), chunk.offsets)
    by_order = [
        row_sums(match_orders == n, chunk.offsets) for n in range(len(ngram_counts) + 1)
    ]
    return scores, np.stack(by_order, axis=1).astype(np.int64)
