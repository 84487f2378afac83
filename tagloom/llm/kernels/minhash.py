"""Shingling, one-permutation MinHash signatures, and pairwise text overlap."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.llm.kernels.arrays import lengths_to_offsets, positions_in_row, row_numbers
from tagloom.llm.kernels.words import (
    combine_hashes,
    hash_vocabulary,
    ngram_hashes,
    split_at_spaces,
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated 64-bit shingle hashes, and per-text offsets."""
    words, word_offsets = split_at_spaces(pc.ascii_lower(texts))
    vocab_hashes, word_ids = hash_vocabulary(words)
    n_words = np.diff(word_offsets)
    n_incomplete = np.clip(n_words - 1, 0, shingle_size - 1)
    is_complete = positions_in_row(word_offsets) >= np.repeat(n_incomplete, n_words)
    hashes = ngram_hashes(vocab_hashes[word_ids], word_offsets, shingle_size)[
        is_complete
    ]
    offsets = lengths_to_offsets(n_words - n_incomplete)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[offsets < len(hashes)]] = True
    unique_indices = np.flatnonzero(is_first)
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def probe_orders(n_bins: int) -> np.ndarray:
    """Return deterministic pseudorandom permutations of all bins, one column per bin."""
    bins = np.arange(1, n_bins + 1, dtype=np.uint64)
    return np.argsort(combine_hashes(bins[:, None], bins), axis=0)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Compute one signature row per set: the minimum hash in each equal-width bin.

    An empty bin takes the value of the first filled bin in its probe order (optimal densification,
    Shrivastava, 2017), so two sets match in a bin with a probability equal to their Jaccard
    similarity. Signatures of empty sets are not meaningful.
    """
    n_bins, n_sets = len(probes), len(offsets) - 1
    bins = (shingles >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)
    cells = row_numbers(offsets) * n_bins + bins.view(np.int64)
    min_indices = np.flatnonzero(np.diff(cells, prepend=-1))
    signatures = np.zeros(n_sets * n_bins, np.uint64)
    is_filled = np.zeros(n_sets * n_bins, bool)
    signatures[cells[min_indices]], is_filled[cells[min_indices]] = (
        shingles[min_indices],
        True,
    )
    empty_cells = np.flatnonzero(~is_filled & np.repeat(np.diff(offsets) > 0, n_bins))
    empty_bins = empty_cells % n_bins
    for probe in probes:
        probed_cells = empty_cells - empty_bins + probe[empty_bins]
        is_hit = is_filled[probed_cells]
        signatures[empty_cells[is_hit]] = signatures[probed_cells[is_hit]]
        empty_cells = empty_cells[~is_hit]
        empty_bins = empty_bins[~is_hit]
    return signatures.reshape(n_sets, n_bins)


def band_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per signature and band."""
    bands = signatures.reshape(len(signatures), -1, n_bands)
    buckets = np.arange(n_bands, dtype=np.uint64)
    for row in range(bands.shape[1]):
        buckets = combine_hashes(buckets, bands[:, row])
    return buckets.view(np.int64)


def compute_overlap_sizes(
    left: pa.Array, right: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the full shingle sets for each pair of texts."""
    encoded = pa.concat_arrays([left, right]).dictionary_encode()
    shingles, offsets = shingle_sets(encoded.dictionary, shingle_size)
    sets = np.split(shingles, offsets[1:-1])
    left_ids, right_ids = encoded.indices.to_numpy().reshape(2, -1)
    n_shared = [
        len(np.intersect1d(sets[a], sets[b], True)) for a, b in zip(left_ids, right_ids)
    ]
    sizes = np.diff(offsets)
    return np.array(n_shared), sizes[left_ids] + sizes[right_ids] - n_shared
