"""Evaluation metrics for multi-label predictions.

Scored rows hold two flag arrays, ``actual`` and ``predicted``. ``compute_confusion_counts`` reduces
them to one row per label in a single aggregation, and every metric is derived from those counts.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tagloom.functions import flags
from tagloom.functions.ratios import ratio_or_zero

# A scorer builds an aggregate over the output of ``compute_confusion_counts``. Higher is better.
Scorer = Callable[[], Column]

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def compute_confusion_counts(
    predictions: DataFrame,
    labels: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` per group and ``category``.

    ``n_exact`` counts the rows with every label correct, and is the same for all labels in a group.
    ``weight`` names a frequency weight column: the number of rows that each row represents.
    """
    row_weight = col("_copies")
    y_true = col("truth")
    y_pred = col("predicted")[col("label_no")]
    weighted_df = predictions.withColumns(
        {
            "_copies": col(weight) if weight else lit(1),
            "_exact": (col("actual") == col("predicted")).cast("int"),
        }
    )
    exploded_df = weighted_df.select(
        "*", posexplode("actual").alias("label_no", "truth")
    )
    counts = exploded_df.groupBy(*by, "label_no").agg(
        F.sum(row_weight * y_true * y_pred).alias("tp"),
        F.sum(row_weight * (1 - y_true) * y_pred).alias("fp"),
        F.sum(row_weight * y_true * (1 - y_pred)).alias("fn"),
        F.sum(row_weight * (1 - y_true) * (1 - y_pred)).alias("tn"),
        F.sum(row_weight * col("_exact")).alias("n_exact"),
    )
    category = flags.label_at(labels, col("label_no")).alias("category")
    return counts.select(*by, category, *CONFUSION_COLUMNS, "n_exact")


def _class_scores(tp_column: str, fp_column: str, fn_column: str) -> dict[str, Column]:
    tp = col(tp_column)
    n_predicted = tp + col(fp_column)
    support = tp + col(fn_column)
    return {
        "precision": try_divide(tp, n_predicted),
        "recall": try_divide(tp, support),
        "f1": try_divide(2 * tp, n_predicted + support),
    }


def label_scores() -> dict[str, Column]:
    """Return precision, recall and F1 for a row of confusion counts, null where undefined."""
    return _class_scores("tp", "fp", "fn")


def _support() -> Column:
    return col("tp") + col("fn")


def _total_count() -> Column:
    return _support() + col("fp") + col("tn")


def n_rows() -> Column:
    """Return the number of scored rows."""
    return zeroifnull(F.max(_total_count()))


def total_support() -> Column:
    """Return the number of actual positives across all labels."""
    return zeroifnull(F.sum(_support()))


def subset_accuracy() -> Column:
    """Return the fraction of rows with every label predicted correctly."""
    return ratio_or_zero(F.max("n_exact"), n_rows())


def subset_accuracy_or_null() -> Column:
    """Return ``subset_accuracy``, but with null instead of 0 when there are no rows."""
    return try_divide(F.max("n_exact"), n_rows())


def _support_weighted_mean(metric: str) -> Column:
    return ratio_or_zero(F.sum(_support() * label_scores()[metric]), total_support())


def weighted_precision() -> Column:
    """Return the support-weighted mean of per-label precision. Undefined values count as 0."""
    return _support_weighted_mean("precision")


def weighted_recall() -> Column:
    """Return the support-weighted mean of per-label recall."""
    return _support_weighted_mean("recall")


def weighted_f1() -> Column:
    """Return the support-weighted mean of per-label F1."""
    return _support_weighted_mean("f1")


def macro_f1() -> Column:
    """Return the unweighted mean of per-label F1, so rare labels count as much as common ones."""
    return ratio_or_zero(F.sum(label_scores()["f1"]), count("*"))


def label_accuracy() -> Column:
    """Return the fraction of individual label predictions that are correct."""
    return ratio_or_zero(F.sum(col("tp") + col("tn")), F.sum(_total_count()))


STANDARD_SCORERS: Mapping[str, Scorer] = {
    "accuracy": subset_accuracy,
    "precision": weighted_precision,
    "recall": weighted_recall,
    "f1": weighted_f1,
}


def scores(
    counts: DataFrame, scorers: Mapping[str, Scorer], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate confusion counts into one row per group, with one column per scorer."""
    return counts.groupBy(*by).agg(
        *[scorer().alias(name) for name, scorer in scorers.items()]
    )


def compute_standard_metrics(
    predictions: DataFrame,
    labels: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_rows`` and the standard metrics per group. Accuracy is null for empty input."""
    scorers = {
        "n_rows": n_rows,
        **STANDARD_SCORERS,
        "accuracy": subset_accuracy_or_null,
    }
    return scores(
        compute_confusion_counts(predictions, labels, by, weight), scorers, by
    )


def _build_report_row(
    name: str, metrics: Mapping[str, Column], support: Column
) -> Column:
    metric_columns = [
        value.cast("double").alias(metric) for metric, value in metrics.items()
    ]
    return struct(lit(name).alias("class"), *metric_columns, support.alias("support"))


def _class_mean(metric: str, weight_fn: Callable[[Column], Column]) -> Column:
    class_rows = [col("classes")[0], col("classes")[1]]
    weighted_scores = [zeroifnull(row[metric] * weight_fn(row)) for row in class_rows]
    weights = [
        when(row[metric].isNull(), 0).otherwise(weight_fn(row)) for row in class_rows
    ]
    return try_divide(weighted_scores[0] + weighted_scores[1], weights[0] + weights[1])


def build_classification_report(counts: DataFrame) -> DataFrame:
    """Build a per-label report of both classes, their macro and weighted averages, and accuracy.

    A class that neither occurs nor is predicted is omitted. Undefined scores are null and are
    excluded from the averages along with their weights. Accuracy is reported in the ``f1`` column.
    """
    class_rows = array(
        _build_report_row("0", _class_scores("tn", "fn", "fp"), col("tn") + col("fp")),
        _build_report_row("1", label_scores(), _support()),
    )
    metric_names = list(label_scores())
    macro = {name: _class_mean(name, lambda row: lit(1)) for name in metric_names}
    weighted = {
        name: _class_mean(name, lambda row: row["support"]) for name in metric_names
    }
    accuracy = dict.fromkeys(metric_names, lit(None))
    accuracy["f1"] = try_divide(col("tp") + col("tn"), _total_count())
    summary_rows = array(
        _build_report_row("macro", macro, _total_count()),
        _build_report_row("weighted", weighted, _total_count()),
        _build_report_row("accuracy", accuracy, _total_count()),
    )
    return (
        counts.withColumn("classes", class_rows)
        .select("category", inline(concat("classes", summary_rows)))
        .filter(col("f1").isNotNull())
    )
