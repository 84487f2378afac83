"""Vectorized operations on batches of token lists and sparse vectors."""

from collections.abc import Iterable, Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _to_list_array(rows: np.ndarray, values, n_rows: int) -> pa.ListArray:
    offsets = np.searchsorted(rows, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lemmatize_words(
    token_lists: pa.Array, forms: pa.Array, lemmas: pa.Array
) -> pa.Array:
    """Replace each token found in ``forms`` with its first matching lemma."""
    tokens = token_lists.flatten()
    matches = lemmas.take(pc.index_in(tokens, value_set=forms.cast(tokens.type)))
    rows = pc.list_parent_indices(token_lists).to_numpy()
    return _to_list_array(
        rows, pc.coalesce(matches.cast(tokens.type), tokens), len(token_lists)
    )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    encoded = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = b"".join([md5(term, usedforsecurity=False).digest() for term in encoded])
    return np.frombuffer(digests, ">u4")[::4].astype(np.int64) - 2**31


def _extract_terms(
    token_lists: pa.Array, ngram_max: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each term occurrence's row index and dictionary code, plus the term dictionary."""
    rows = pc.list_parent_indices(token_lists).to_numpy()
    tokens = token_lists.flatten().dictionary_encode()
    vocabulary = tokens.dictionary
    codes = tokens.indices.to_numpy().astype(np.int64)
    if ngram_max == 1:
        return rows, codes, vocabulary
    starts = np.flatnonzero(rows[:-1] == rows[1:])
    pairs = pa.array(
        codes[starts] * len(vocabulary) + codes[starts + 1]
    ).dictionary_encode()
    left, right = np.divmod(pairs.dictionary.to_numpy(), len(vocabulary))
    space = pa.scalar(" ", vocabulary.type)
    bigrams = pc.binary_join_element_wise(
        vocabulary.take(left), vocabulary.take(right), space
    )
    codes = np.concatenate([codes, len(vocabulary) + pairs.indices.to_numpy()])
    return (
        np.concatenate([rows, rows[starts]]),
        codes,
        pa.concat_arrays([vocabulary, bigrams]),
    )


def hash_vectorize(token_lists: pa.Array, ngram_max: int, width: int) -> pa.StructArray:
    """Hash each token list into sorted ``buckets``, non-zero signed ``counts`` and an L2 ``norm``.

    Each distinct term is hashed once per batch.
    """
    rows, codes, terms = _extract_terms(token_lists, ngram_max)
    return _build_vectors(rows, _hash_terms(terms)[codes], len(token_lists), width)


def _build_vectors(
    rows: np.ndarray, hashes: np.ndarray, n_rows: int, width: int
) -> pa.StructArray:
    # Group by (row, bucket) with a single sort. The sign is packed into the key's lowest bit.
    keys = np.sort((rows * width + abs(hashes) % width) * 2 + (hashes >= 0))
    starts = np.flatnonzero(np.diff(keys >> 1, prepend=-1))
    counts = np.add.reduceat(2 * (keys & 1) - 1, starts)
    rows, buckets = np.divmod(keys[starts[counts != 0]] >> 1, width)
    counts = counts[counts != 0]
    fields = {
        "buckets": _to_list_array(rows, buckets.astype(np.int32), n_rows),
        "counts": _to_list_array(rows, counts.astype(np.int32), n_rows),
        "norm": pa.array(np.sqrt(np.bincount(rows, counts**2, n_rows))),
    }
    return pa.StructArray.from_arrays(fields.values(), names=list(fields))


def cells(vectors: pa.StructArray) -> list[np.ndarray]:
    """Return the row, bucket and signed count of each non-zero cell, followed by the row norms."""
    buckets, counts, norms = map(vectors.field, ("buckets", "counts", "norm"))
    arrays = pc.list_parent_indices(buckets), buckets.flatten(), counts.flatten(), norms
    return [array.to_numpy() for array in arrays]


def find_bucket_indices(known_buckets: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return each bucket's index in the sorted ``known_buckets``, or -1 if it is missing."""
    if not len(known_buckets):
        return np.full(len(buckets), -1)
    encoded = pa.array(buckets).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    indices = np.searchsorted(known_buckets, distinct).clip(max=len(known_buckets) - 1)
    return np.where(known_buckets[indices] == distinct, indices, -1)[
        encoded.indices.to_numpy()
    ]


def compute_margins(
    vectors: pa.StructArray,
    known_buckets: np.ndarray,
    weights: np.ndarray,
    intercepts: np.ndarray,
) -> pa.ListArray:
    """Compute per-label margins for each vector. ``weights`` has shape (labels, known buckets).

    Each row's products are summed in bucket order, so equal vectors get identical margins.
    """
    rows, buckets, counts, norms = cells(vectors)
    columns = find_bucket_indices(known_buckets, buckets)
    is_known = columns >= 0
    rows = rows[is_known]
    columns = columns[is_known].astype(np.intp)
    values = counts[is_known] / norms[rows]
    margins = np.tile(intercepts, (len(vectors), 1))
    for label_no, label_weights in enumerate(weights):
        margins[:, label_no] += np.bincount(
            rows, values * label_weights[columns], len(vectors)
        )
    return matrix_to_lists(margins)


def nearest_to_zero(
    batches: Iterable[pa.RecordBatch], k: int, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows whose rounded ``margins`` are among the ``k`` closest to 0 for any label.

    Ties are broken by ascending ``id``, nulls first. Only the current candidates and one batch are
    held in memory at a time.
    """
    candidates = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*candidates, batch]).sort_by(
            "id", null_placement="at_start"
        )
        margins = (
            rows["margins"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(rows), -1)
        )
        distances = np.rint(abs(margins) * 10**decimals)
        candidates = [
            rows.take(np.unique(distances.argsort(axis=0, kind="stable")[:k]))
        ]
    yield from candidates


def top_contributing_terms(
    token_lists: pa.Array, ngram_max: int, width: int, lookup: tuple, k: int
) -> pa.ListArray:
    """Return the top ``k`` terms by positive contribution for each token list and predicted label.

    ``lookup`` holds the model arguments of ``compute_margins``. Each entry has the label index
    (``place``), a 1-based rank (``position``), the ``term`` and its ``contribution`` to the margin.
    Ties are broken by ascending term.
    """
    known_buckets, weights, _ = lookup
    rows, codes, terms = _extract_terms(token_lists, ngram_max)
    hashes = _hash_terms(terms)
    ranks = pc.rank(terms, tiebreaker="dense").to_numpy().astype(np.int64)
    vectors = _build_vectors(rows, hashes[codes], len(token_lists), width)
    margins = (
        compute_margins(vectors, *lookup)
        .flatten()
        .to_numpy()
        .reshape(len(token_lists), len(weights))
    )
    norms = vectors.field("norm").to_numpy()
    columns = find_bucket_indices(known_buckets, abs(hashes) % width)
    is_valid = (columns[codes] >= 0) & (norms[rows] > 0)
    rows, codes = rows[is_valid], codes[is_valid]
    sort_keys = rows * (len(terms) + 1) + ranks[codes]
    _, first_indices, counts = np.unique(
        sort_keys, return_index=True, return_counts=True
    )
    rows = rows[first_indices]
    codes = codes[first_indices]
    signs = np.where(hashes < 0, -1, 1)

    entries, labels = np.nonzero((margins > 0)[rows])
    rows, codes = rows[entries], codes[entries]
    contributions = (
        counts[entries] * (signs[codes] * weights[labels, columns[codes]]) / norms[rows]
    )
    positive_indices = np.flatnonzero(contributions > 0)
    groups = rows[positive_indices] * len(weights) + labels[positive_indices]
    order = np.lexsort((-contributions[positive_indices], groups))
    positions = (
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) + 1
    )
    top_indices = positive_indices[order[positions <= k]]
    fields = {
        "place": labels[top_indices].astype(np.int32),
        "position": positions[positions <= k].astype(np.int32),
        "term": terms.take(codes[top_indices]),
        "contribution": contributions[top_indices],
    }
    top_terms = pa.StructArray.from_arrays(fields.values(), names=list(fields))
    return _to_list_array(rows[top_indices], top_terms, len(token_lists))
