"""Convert solver results to DataFrames of weights and training set predictions."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagloom.functions import flags
from tagloom.kernels.blocks import Block, compute_confusion_counts
from tagloom.kernels.stored import BroadcastMatrices
from tagloom.kernels.vectors import matrix_to_lists
from tagloom.learning.linear_model import FitRecord, LinearModel
from tagloom.learning.problems import Fit, Solution, describe
from tagloom.learning.solver import label_blocks, solve
from tagloom.learning.training_set import TrainingSet
from tagloom.operators.metrics import CONFUSION_COLUMNS
from tagloom.sources.scratch import materialize

_OBJECTIVES_SCHEMA = (
    "fit_no INT, category STRING, penalty STRING, c DOUBLE, objective DOUBLE"
)
_WEIGHTS_SCHEMA = "fit_no INT, label_no INT, bucket_no INT, weight FLOAT"
_PREDICTIONS_SCHEMA = "id BIGINT, fold INT, actual ARRAY<INT>, predicted ARRAY<INT>"
_CONFUSION_COUNTS_SCHEMA = (
    "fit_no BIGINT, held_out BOOLEAN, label_no BIGINT, "
    "tp BIGINT, fp BIGINT, fn BIGINT, tn BIGINT, n_exact BIGINT"
)


class SolutionTables:
    """DataFrames derived from a batch of solutions, where ``fit_no`` is the index in the batch.

    Use as a context manager, and write or collect the DataFrames before it exits.
    """

    def __init__(self, training: TrainingSet, solutions: Sequence[Solution]):
        self._training = training
        self._lot = solutions
        self._problems = [describe(solution.problems) for solution in solutions]
        vectors = cloudpickle.dumps(
            [[p.weights for p in solution.problems] for solution in solutions]
        )
        self._weights = BroadcastMatrices(
            training.spark.sparkContext.broadcast(vectors)
        )

    def __enter__(self) -> "SolutionTables":
        return self

    def __exit__(self, *_) -> None:
        self._weights.vectors.destroy()

    def objectives(self) -> DataFrame:
        """Return the final ``objective`` and hyperparameters for each non-constant label."""
        rows = [
            {
                "fit_no": fit_no,
                "category": label,
                "penalty": solution.fit.settings.penalty,
                "c": float(solution.fit.settings.c),
                "objective": problem.objective,
            }
            for fit_no, solution in enumerate(self._lot)
            for label, problem in zip(self._training.labels, solution.problems)
        ]
        df = self._training.spark.createDataFrame(
            pa.Table.from_pylist(rows), _OBJECTIVES_SCHEMA
        )
        return df.dropna(subset="objective")

    def weights(self) -> DataFrame:
        """Return non-zero weights (fit_no, category, bucket_no, weight), excluding intercepts."""
        training = self._training
        matrices = self._weights
        problems = self._problems
        shared_buckets = training.buckets
        n_labels = len(problems[0].label_no)

        def build_batch(
            fit_no: int, problem_index: int, buckets, values
        ) -> pa.RecordBatch:
            label_no = problems[fit_no].label_no[problem_index]
            key_columns = [
                np.full(len(buckets), key, np.int32) for key in (fit_no, label_no)
            ]
            names = ["fit_no", "label_no", "bucket_no", "weight"]
            return pa.record_batch([*key_columns, buckets, values], names=names)

        def extract_private_weights(block: Block) -> Iterator[pa.RecordBatch]:
            for fit_no, matrix in enumerate(matrices.value):
                for problem_index, sparse_weights in enumerate(
                    block.private_weights(matrix, problems[fit_no])
                ):
                    yield build_batch(fit_no, problem_index, *sparse_weights)

        def extract_shared_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for problem_id in (
                problem_id
                for batch in batches
                for problem_id in batch["id"].to_pylist()
            ):
                fit_no, problem_index = divmod(problem_id, n_labels)
                values = matrices.value[fit_no][1:, problem_index]
                yield build_batch(
                    fit_no,
                    problem_index,
                    shared_buckets[values != 0],
                    values[values != 0],
                )

        n_problems = len(problems) * n_labels
        n_tasks = min(n_problems, training.partitions)
        problem_ids_df = training.spark.range(n_problems, numPartitions=n_tasks)
        weights_df = problem_ids_df.mapInArrow(
            extract_shared_weights, _WEIGHTS_SCHEMA
        ).union(training.map_blocks(extract_private_weights, _WEIGHTS_SCHEMA))
        category = flags.label_at(training.labels, col("label_no")).alias("category")
        return weights_df.select(
            "fit_no", category, "bucket_no", col("weight").cast("double")
        )

    def held_out_predictions(self) -> DataFrame:
        """Return each fit's predictions for its held-out fold."""
        matrices, problems = self._weights, self._problems

        def predict_held_out(block: Block) -> Iterator[pa.RecordBatch]:
            for matrix, fit in zip(matrices.value, problems):
                rows = np.flatnonzero(block.folds == fit.held_out[0])
                label_arrays = [
                    block.signs[rows] > 0,
                    block.predictions(matrix, fit)[rows],
                ]
                label_arrays = [
                    matrix_to_lists(array.astype(np.int32)) for array in label_arrays
                ]
                columns = [block.ids.take(rows), block.folds[rows], *label_arrays]
                yield pa.record_batch(
                    columns, names=["id", "fold", "actual", "predicted"]
                )

        return self._training.map_blocks(predict_held_out, _PREDICTIONS_SCHEMA)

    def confusion_counts(self) -> DataFrame:
        """Like ``metrics.compute_confusion_counts``, but grouped by ``fit_no`` and ``held_out``.

        Counts are pre-aggregated per block to avoid a very large rows x fits x labels table. Every
        fit has both a training and a held-out split, with zero counts if a split is empty.
        """
        training = self._training
        matrices = self._weights
        problems = self._problems
        names = ["fit_no", "held_out", "label_no", *CONFUSION_COLUMNS, "n_exact"]

        def compute_block_counts(block: Block) -> Iterator[pa.RecordBatch]:
            for fit_no, (matrix, fit) in enumerate(zip(matrices.value, problems)):
                predicted = block.predictions(matrix, fit)
                for held_out in (False, True):
                    mask = (block.folds == fit.held_out[0]) == held_out
                    counts = compute_confusion_counts(
                        block.signs[mask] > 0, predicted[mask]
                    )
                    yield pa.record_batch(
                        list(
                            np.broadcast_arrays(fit_no, held_out, fit.label_no, *counts)
                        ),
                        names,
                    )

        keys = product(range(len(problems)), (False, True), range(len(training.labels)))
        zero_rows = [dict.fromkeys(names, 0) | dict(zip(names, key)) for key in keys]
        category = flags.label_at(training.labels, col("label_no")).alias("category")
        return (
            training.map_blocks(compute_block_counts, _CONFUSION_COUNTS_SCHEMA)
            .union(
                training.spark.createDataFrame(
                    pa.Table.from_pylist(zero_rows), _CONFUSION_COUNTS_SCHEMA
                )
            )
            .groupBy("fit_no", "held_out", category)
            .agg(*[F.sum(name).alias(name) for name in names[3:]])
        )


def _merge_label_blocks(
    training: TrainingSet, solutions: Iterable[Solution]
) -> LinearModel:
    """Merge label blocks into a model, materializing each block's weights before fetching more."""
    weight_dfs = []
    intercepts = []
    summaries = []
    may_gather = True
    for solution in solutions:
        n_rows, positive_rates = training.label_shares(solution.fit.held_out)
        with SolutionTables(training, [solution]) as tables:
            weight_dfs.append(materialize(tables.weights().drop("fit_no")))
        for problem in solution.problems:
            intercepts.append(problem.intercept)
            may_gather &= not problem.is_stored
            summary = {
                "label": training.labels[problem.label_no],
                "n_set": round(positive_rates[problem.label_no] * n_rows),
                "objective": problem.objective,
                "passes": problem.iterations,
                "converged": bool(problem.converged),
            }
            summaries.append(summary)
    record = FitRecord(n_rows, training.n_used_buckets, summaries)
    weights_df = reduce(DataFrame.union, weight_dfs)
    return LinearModel(
        training.labels, intercepts, weights_df, record=record, may_gather=may_gather
    )


def to_model(training: TrainingSet, solution: Solution) -> LinearModel:
    """Convert a solution to a model that no longer depends on the training set."""
    return _merge_label_blocks(training, [solution])


def fit_in_blocks(training: TrainingSet, fit: Fit) -> LinearModel:
    """Train a model with any number of labels, solving them in blocks that fit in memory."""
    batches = (
        batch
        for block in label_blocks(training)
        for batch in solve(training, [fit], block)
    )
    return _merge_label_blocks(training, (solution for (solution,) in batches))
