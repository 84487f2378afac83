"""Platt scaling: convert margins to probabilities with one sigmoid per label (Platt, 1999).

The labelled rows are scored once and counted by margin. Each Newton step then runs a single
aggregation over those counts for all labels, collecting six sums per label to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cosh, count, exp, greatest, lit, log1p, rint

from tagloom.functions.literals import array_of
from tagloom.learning.classifier import TextModel
from tagloom.operators.answers import MARGIN_DECIMALS, label_margins
from tagloom.operators.evaluation import labelled_margins, shared_labels
from tagloom.sources import scratch

MAX_STEPS = 100
# A curve has converged once a full step would reduce its loss by less than this fraction.
_TOLERANCE = 1e-11


def _rounded_margin() -> Column:
    return rint(col("margin") * 10**MARGIN_DECIMALS) / 10**MARGIN_DECIMALS


def _lookup_by_label_index(values: Sequence[float]) -> Column:
    return array_of(map(float, values), "double")[col("place")]


def _log_odds(curves: np.ndarray) -> Column:
    return _lookup_by_label_index(
        curves[:, 0]
    ) * _rounded_margin() + _lookup_by_label_index(curves[:, 1])


def _aggregate_per_label(
    df: DataFrame, n_labels: int, *agg_exprs: Column
) -> np.ndarray:
    result = np.zeros((n_labels, len(agg_exprs)))
    for label_index, *values in df.groupBy("place").agg(*agg_exprs).collect():
        result[label_index] = values
    return result.T


def _loss_and_step(
    counts_df: DataFrame, curves: np.ndarray, is_flat: np.ndarray
) -> list[np.ndarray]:
    """Return each curve's loss, Newton step and squared decrement (twice the expected decrease)."""
    z, margin, n_rows, targets = map(col, ("z", "margin", "n_rows", "targets"))
    loss = n_rows * (greatest(z, lit(0.0)) + log1p(exp(-F.abs(z)))) - targets * z
    error = n_rows / (1 + exp(-z)) - targets
    curvature = n_rows / (2 + 2 * cosh(z))
    terms = (
        loss,
        error * margin,
        error,
        curvature * margin * margin,
        curvature * margin,
        curvature,
    )
    scored_df = counts_df.withColumn("z", _log_odds(curves))
    loss, *sums = _aggregate_per_label(scored_df, len(curves), *map(F.sum, terms))
    gradient = np.stack(sums[:2], axis=1)
    hessian = np.stack([sums[2], sums[3], sums[3], sums[4]], axis=1).reshape(-1, 2, 2)
    hessian[is_flat, 0, :] = hessian[is_flat, :, 0] = 0
    step = -np.einsum("lij,lj->li", np.linalg.pinv(hessian), gradient)
    return [loss, step, -(step * gradient).sum(axis=1)]


def _minimise(
    counts_df: DataFrame, curves: np.ndarray, is_flat: np.ndarray
) -> np.ndarray:
    """Fit the curves by Newton's method, halving any step that does not reduce its label's loss."""
    loss, step, decrement = _loss_and_step(counts_df, curves, is_flat)
    for _ in range(MAX_STEPS):
        if (decrement <= _TOLERANCE * loss).all():
            return curves + step
        trial = curves + step
        trial_result = _loss_and_step(counts_df, trial, is_flat)
        improved = trial_result[0] < loss
        step = step / 2
        decrement = decrement / 2
        for current, new in zip(
            (curves, loss, step, decrement), (trial, *trial_result)
        ):
            current[improved] = new[improved]
    raise ArithmeticError(f"the probability curves did not settle in {MAX_STEPS} steps")


def calibrate_model(model: TextModel, df: DataFrame) -> TextModel:
    """Return a copy of the model, calibrated for each label it shares with a wide table.

    Targets are Laplace-smoothed to just below 1 for positives and just above 0 for negatives, so a
    perfectly separable label still gets finite parameters. Constant margins give a flat curve.
    """
    labels = shared_labels(df, model)
    n_positive = col("n_set")
    n_rows = col("n_rows")
    with scratch.scope(df.sparkSession, "calibration"):
        grouped = labelled_margins(df, model).groupBy(
            "place", _rounded_margin().alias("margin")
        )
        counts_df = grouped.agg(
            F.sum("actual").alias("n_set"), count("*").alias("n_rows")
        )
        counts_df = scratch.materialize(counts_df)
        agg_exprs = (
            F.sum(n_positive),
            F.sum(n_rows - n_positive),
            F.max("margin") - F.min("margin"),
        )
        positives, negatives, margin_range = _aggregate_per_label(
            counts_df, len(labels), *agg_exprs
        )
        pos_target = _lookup_by_label_index((positives + 1) / (positives + 2))
        neg_target = _lookup_by_label_index(1 / (negatives + 2))
        counts_df = counts_df.withColumn(
            "targets", n_positive * pos_target + (n_rows - n_positive) * neg_target
        )
        initial_curves = np.stack(
            [np.zeros(len(labels)), np.log((positives + 1) / (negatives + 1))], axis=1
        )
        curves = dict(
            zip(
                labels, _minimise(counts_df, initial_curves, margin_range == 0).tolist()
            )
        )
    return TextModel(
        model.featurizer, model.linear, model.settings, model.search_results, curves
    )


def predict_probabilities(requests_df: DataFrame, model: TextModel) -> DataFrame:
    """Return a ``probability`` per request and calibrated label. These need not sum to 1."""
    if model.curves is None:
        raise ValueError("the model has not been calibrated")
    log_odds = _log_odds(np.reshape(list(model.curves.values()), (-1, 2)))
    margins_df = label_margins(requests_df, model, list(model.curves))
    return margins_df.select(
        "id", "category", (1 / (1 + exp(-log_odds))).alias("probability")
    )
