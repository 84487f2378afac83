"""Vectorized marginalization over all segmentations of words into vocabulary pieces.

Words are sorted by descending length and processed in lockstep, one byte at a time, so each step is
a few array operations over the words that are still active. Every single byte is a piece, so every
word has at least one segmentation.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.llm.kernels.arrays import positions_in_row, row_sums, string_parts
from tagloom.llm.kernels.words import WordCache, blank_ascii_except, split_at_spaces

# Longer runs of letters are split and scored as separate words, which caps the number of steps.
MAX_WORD_BYTES = 240
_CELLS_PER_STEP = 2**15
_LOG_ZERO = -1e30


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into runs of ASCII letters and non-ASCII characters, with per-text offsets."""
    return split_at_spaces(blank_ascii_except(texts, ascii_lowercase))


def _normalize_words(pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split pretokens into lowercase runs of letters, each prefixed with a space.

    Returns the word bytes, each word's byte offsets, and each pretoken's offsets into the words.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(pretokens), r"[^\pL\pM]+", " ")
    words, word_offsets = split_at_spaces(letters)
    data, offsets = string_parts(pc.binary_join_element_wise(" ", words, ""))
    starts = np.flatnonzero(positions_in_row(offsets) % MAX_WORD_BYTES == 0)
    return (
        data,
        np.append(starts, len(data)),
        np.searchsorted(starts, offsets[word_offsets]),
    )


class Lattice:
    """Segmentation lattice backed by a byte-level trie of the vocabulary."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = sorted(
            {p[:length] for p in self.pieces for length in range(1, len(p) + 1)}
        )
        # State 0 is the dead state, and edge i leads to state i + 1.
        states = {prefix: state for state, prefix in enumerate([*prefixes, b""], 1)}
        self._root = states[b""]
        self._edges = np.array(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_of_state = np.full(len(states) + 1, len(self.pieces))
        self._piece_of_state[[states[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )

    @cached_property
    def _edge_index(self) -> pd.Index:
        return pd.Index(self._edges)

    def _steps(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator:
        """Yield the ids of the pieces ending at each position, as a (piece length, word) matrix."""
        states = np.empty((0, len(starts)), np.int64)
        for pos in range(lengths[0]):
            n_active = np.count_nonzero(lengths > pos)
            prev_states = np.vstack(
                [np.full(n_active, self._root), states[:, :n_active]]
            )
            edges = prev_states * 256 + data[starts[:n_active] + pos]
            states = (
                self._edge_index.get_indexer(edges.ravel()).reshape(edges.shape) + 1
            )
            states = states[: np.flatnonzero(states.any(axis=1))[-1] + 1]
            yield self._piece_of_state[states]

    def _forward(
        self, data: np.ndarray, offsets: np.ndarray, log_probs: np.ndarray
    ) -> Iterator:
        """Run the forward algorithm in batches, yielding each batch's word indices and steps.

        Each step contains the ids of the pieces ending at a position, their normalized
        contributions to the forward probability at that position, and the log forward probability.
        """
        n_models = log_probs.shape[1]
        lengths = np.diff(offsets)
        log_prob_table = np.vstack([log_probs, np.full(n_models, _LOG_ZERO)]).astype(
            np.float32
        )

        def iter_steps(
            word_idx: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            log_alphas = np.zeros((1, len(word_idx), n_models), np.float32)
            for piece_ids in self._steps(data, offsets[word_idx], lengths[word_idx]):
                log_alphas = log_alphas[: len(piece_ids), : piece_ids.shape[1]]
                path_scores = log_alphas + log_prob_table.take(piece_ids, axis=0)
                max_scores = path_scores.max(axis=0)
                weights = np.exp(np.maximum(path_scores - max_scores, -80))
                total = weights.sum(axis=0)
                log_alphas = np.concatenate([[max_scores + np.log(total)], log_alphas])
                yield piece_ids, weights / total, log_alphas[0]

        longest_first = np.argsort(-lengths)
        batch_size = max(1, _CELLS_PER_STEP // n_models)
        for start in range(0, len(lengths), batch_size):
            word_idx = longest_first[start : start + batch_size]
            yield word_idx, iter_steps(word_idx)

    def log_likelihoods(self, pretokens: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Return each pretoken's marginal log likelihood for each column of ``log_probs``."""
        data, offsets, word_offsets = _normalize_words(pretokens)
        word_scores = np.zeros((len(offsets) - 1, log_probs.shape[1]), np.float32)
        for word_idx, steps in self._forward(data, offsets, log_probs):
            batch_scores = word_scores[word_idx]
            for _, _, log_alpha in steps:
                batch_scores[: len(log_alpha)] = log_alpha
            word_scores[word_idx] = batch_scores
        return row_sums(word_scores, word_offsets)

    def expected_counts(
        self, pretokens: pa.Array, counts: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, weighting pretokens by ``counts``."""
        data, offsets, word_offsets = _normalize_words(pretokens)
        counts = np.repeat(counts, np.diff(word_offsets))
        lengths = np.diff(offsets)
        expected = np.zeros(len(self.pieces) + 1)
        for word_idx, steps in self._forward(data, offsets, log_probs[:, None]):
            node_counts = np.zeros((lengths[word_idx[0]] + 1, len(word_idx)))
            node_counts[lengths[word_idx], np.arange(len(word_idx))] = counts[word_idx]
            for end, (piece_ids, weights, _) in reversed(list(enumerate(steps, 1))):
                edge_counts = weights[:, :, 0] * node_counts[end, : piece_ids.shape[1]]
                node_counts[
                    end - len(edge_counts) : end, : piece_ids.shape[1]
                ] += edge_counts[::-1]
                expected += np.bincount(
                    piece_ids.ravel(), edge_counts.ravel(), len(expected)
                )
        return expected[:-1]


class TextScorer:
    """Computes log likelihoods of whole texts under multiple unigram models."""

    def __init__(self, lattice: Lattice, log_probs: np.ndarray) -> None:
        self._lattice = lattice
        self._log_probs = log_probs
        self._n_models = log_probs.shape[1]
        self._memo = WordCache(pa.binary(4 * self._n_models))

    def _score_each(self, words: pa.Array) -> pa.Array:
        scores = self._lattice.log_likelihoods(words, self._log_probs).astype(
            np.float32
        )
        dtype = pa.binary(4 * self._n_models)
        return pa.Array.from_buffers(dtype, len(words), [None, pa.py_buffer(scores)])

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods as a matrix of shape (n_texts, n_models)."""
        words, offsets = pretokenize(texts)
        score_buffer = self._memo.apply(self._score_each, words).buffers()[1] or b""
        scores = np.frombuffer(score_buffer, np.float32, len(words) * self._n_models)
        return row_sums(scores.reshape(-1, self._n_models), offsets)
