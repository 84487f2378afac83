"""Squared hinge loss and gradient for one block of training rows.

Weights are matrices with one column per binary problem. Row 0 is the intercept, and the other
rows correspond to *shared* buckets, which occur in multiple training rows.

A bucket that occurs in only one row is *private*. Its optimal weight has a closed form given that
row's margin violation, so it is absorbed into the row's loss and never sent over the network.
Most bigrams in a modest-sized corpus are private. For margin violation ``r``, a row's dual
coefficient (the magnitude of its loss derivative with respect to the margin) is

* ``2Cr / (1 + 2Cs)`` under the L2 penalty, where ``s`` is the sum of its squared private values;
* ``min(2Cr, 1 / m)`` under the L1 penalty, where ``m`` is its largest absolute private value.
"""

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from tagloom.kernels.sparse import (
    SelectedCells,
    Slabs,
    add_selected_product,
    add_product,
    downcast_integers,
    remap_columns,
    to_slabs,
)
from tagloom.kernels.vectors import cells, find_bucket_indices

NO_FOLD = -1


@dataclass
class BinaryProblems:
    """Binary problems trained in the same pass. Each array has one entry per problem."""

    label_no: np.ndarray
    held_out: np.ndarray
    c: np.ndarray
    l1: bool


def _as_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


@dataclass
class Block:
    """Training rows laid out for repeated multiplication with weight matrices."""

    ids: pa.Array
    folds: np.ndarray
    signs: np.ndarray
    base_margins: np.ndarray | None
    scales: np.ndarray
    by_row: Slabs
    by_column: Slabs
    private: tuple[np.ndarray, np.ndarray, np.ndarray]
    private_squares: np.ndarray
    private_peaks: np.ndarray

    @classmethod
    def build(cls, batch: pa.RecordBatch, shared_buckets: np.ndarray) -> "Block":
        """Build a block from ``id``, ``fold``, ``actual``, ``vector`` and optional ``base_margins``."""
        rows, buckets, counts, norms = cells(batch["vector"])
        scales = (1 / np.maximum(norms, 1)).astype(np.float32)
        columns = find_bucket_indices(shared_buckets, buckets) + 1
        shared_idx = np.flatnonzero(columns)
        private_idx = np.flatnonzero(columns == 0)
        private_idx = private_idx[
            np.lexsort((-abs(counts[private_idx]), rows[private_idx]))
        ]
        private_values = (counts[private_idx] * scales[rows[private_idx]]).astype(
            np.float32
        )
        squared_norms, max_abs_values = np.zeros((2, len(batch)), np.float32)
        np.add.at(squared_norms, rows[private_idx], private_values**2)
        np.maximum.at(max_abs_values, rows[private_idx], abs(private_values))
        has_base_margins = "base_margins" in batch.schema.names
        return cls(
            ids=pa.concat_arrays([batch["id"]]),
            folds=batch["fold"].to_numpy(),
            signs=downcast_integers(2 * _as_matrix(batch["actual"]) - 1),
            base_margins=(
                _as_matrix(batch["base_margins"]).astype(np.float32)
                if has_base_margins
                else None
            ),
            scales=scales[:, None],
            by_row=to_slabs(rows[shared_idx], columns[shared_idx], counts[shared_idx]),
            by_column=to_slabs(
                columns[shared_idx], rows[shared_idx], counts[shared_idx]
            ),
            private=(
                downcast_integers(rows[private_idx]),
                buckets[private_idx],
                private_values,
            ),
            private_squares=squared_norms[:, None],
            private_peaks=max_abs_values[:, None],
        )

    def to_bytes(self) -> bytes:
        """Serialize the block for storage in a binary column."""
        return pickle.dumps(vars(self), pickle.HIGHEST_PROTOCOL)

    @classmethod
    def read_all(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Block"]:
        """Deserialize the ``to_bytes`` values in each batch's ``block`` column."""
        for batch in batches:
            for value in batch["block"]:
                yield cls(**pickle.loads(value.as_buffer()))

    def with_weights_at(self, weight_indices: np.ndarray) -> "Block":
        """Return a copy that looks up each column's weights through ``weight_indices``."""
        return replace(self, by_row=remap_columns(self.by_row, weight_indices))

    def add_loss(
        self,
        weights: np.ndarray,
        problems: BinaryProblems,
        loss: np.ndarray,
        gradient: np.ndarray,
    ) -> None:
        """Add the block's contribution to each problem's ``loss`` and ``gradient`` in place.

        The loss includes the penalty on the private weights.
        """
        self.add_gradient(self.slopes(weights, problems, loss), gradient)

    def slopes(
        self, weights: np.ndarray, problems: BinaryProblems, loss: np.ndarray
    ) -> np.ndarray:
        """Accumulate each problem's ``loss`` and return its gradient with respect to the margins."""
        signs, violations, dual_coefs = self._strain(weights, problems)
        loss += (
            dual_coefs * (violations - dual_coefs / (2 * self._stiffness(problems)))
        ).sum(0, np.float64)
        return -signs * dual_coefs

    def add_gradient(self, margin_grads: np.ndarray, gradient: np.ndarray) -> None:
        """Add the block's contribution to ``gradient``, given the per-row margin gradients."""
        gradient[0] += margin_grads.sum(0, np.float64)
        add_product(self.by_column, margin_grads * self.scales, gradient)

    def add_chosen_gradient(
        self,
        margin_grads: np.ndarray,
        selected_cells: SelectedCells,
        values: np.ndarray,
    ) -> None:
        """Like ``add_gradient``, but accumulate only the selected entries into ``values``."""
        offsets, problem_indices = selected_cells
        values[: offsets[1]] += margin_grads.sum(0, np.float64)[
            problem_indices[: offsets[1]]
        ]
        add_selected_product(
            self.by_column, margin_grads * self.scales, selected_cells, values
        )

    def private_weights(
        self, weights: np.ndarray, problems: BinaryProblems
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(buckets, weights)`` for the non-zero private weights of each problem."""
        signs, violations, dual_coefs = self._strain(weights, problems)
        rows, buckets, values = self.private
        if problems.l1:
            # Only a row's largest private value gets a weight, and only if its dual is clipped.
            max_idx = np.flatnonzero(np.diff(rows, prepend=-1))
            rows = rows[max_idx]
            buckets = buckets[max_idx]
            values = 1 / values[max_idx]
            is_clipped = (dual_coefs > 0) & (
                2 * problems.c * violations * self.private_peaks > 1
            )
            dual_coefs = is_clipped * (violations - dual_coefs / (2 * problems.c))
        for signed_coefs in (signs * dual_coefs).T:
            bucket_weights = signed_coefs[rows] * values
            yield buckets[bucket_weights != 0], bucket_weights[bucket_weights != 0]

    def predictions(self, weights: np.ndarray, problems: BinaryProblems) -> np.ndarray:
        """Return whether the margin, including private weights, is positive per row and problem."""
        signs, violations, dual_coefs = self._strain(weights, problems)
        residuals = np.where(dual_coefs > 0, dual_coefs / (2 * problems.c), violations)
        return signs * (1 - residuals) > 0

    def _stiffness(self, problems: BinaryProblems) -> np.ndarray:
        l2_correction = 0 if problems.l1 else self.private_squares
        return 1 / (1 / (2 * problems.c) + l2_correction)

    def _strain(
        self, weights: np.ndarray, problems: BinaryProblems
    ) -> tuple[np.ndarray, ...]:
        """Return the label sign, margin violation and dual coefficient per row and problem.

        The margin violation excludes the private weights.
        """
        signs = self.signs.take(problems.label_no, axis=1).astype(np.float32)
        margins = (
            add_product(self.by_row, weights, np.zeros_like(signs)) * self.scales
            + weights[0]
        )
        if self.base_margins is not None:
            margins += self.base_margins.take(problems.label_no, axis=1)
        violations = 1 - signs * margins
        dual_coefs = np.maximum(violations, 0) * self._stiffness(problems)
        dual_coefs *= self.folds[:, None] != problems.held_out
        if problems.l1:
            dual_coefs /= np.maximum(dual_coefs * self.private_peaks, 1)
        return signs, violations, dual_coefs


def compute_confusion_counts(
    actual: np.ndarray, predicted: np.ndarray
) -> list[np.ndarray]:
    """Return per-label TP, FP, FN and TN counts, followed by the number of exact-match rows."""
    masks = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return [*(mask.sum(0) for mask in masks), (actual == predicted).all(1).sum()]
