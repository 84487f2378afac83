"""Metrics from human reviews of served predictions (``actual`` and ``predicted`` flag arrays)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    to_date,
    transform,
    try_divide,
    when,
    zip_with,
)

from tagloom.functions import flags
from tagloom.operators import metrics
from tagloom.operators.labelled import fill_missing_labels
from tagloom.operators.prepare import deduplicate_with_counts


def _is_valid_review(n_labels: int) -> Column:
    actual = col("actual")
    predicted = col("predicted")
    return flags.is_complete(actual, n_labels) & flags.is_complete(predicted, n_labels)


def filter_valid_reviews(reviews_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Keep reviews where both flag arrays contain a 0 or 1 for every label."""
    return reviews_df.filter(_is_valid_review(len(labels)))


def compute_review_confusion_counts(
    reviews_df: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Compute confusion counts over the valid reviews."""
    return metrics.compute_confusion_counts(
        filter_valid_reviews(reviews_df, labels), labels
    )


def count_exact_matches(reviews_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return one row with the valid, skipped and exact-match review counts, plus accuracy."""
    is_valid = col("used")
    return (
        reviews_df.withColumn("used", _is_valid_review(len(labels)))
        .agg(
            count_if(is_valid).alias("n_rows"),
            count_if(~is_valid).alias("n_skipped"),
            count_if(is_valid & (col("actual") == col("predicted"))).alias("n_exact"),
        )
        .withColumn("accuracy", try_divide("n_exact", "n_rows"))
    )


def count_label_confusions(reviews_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count co-occurring false positive (``shown``) and false negative (``missed``) labels.

    ``share`` is the count divided by the total false negatives for the ``missed`` label.
    """
    errors = zip_with(
        "predicted", "actual", lambda predicted, actual: predicted - actual
    )
    false_negatives_df = (
        filter_valid_reviews(reviews_df, labels)
        .select(errors.alias("errors"))
        .withColumn("surplus", transform("errors", lambda e: greatest(e, lit(0))))
        .select("surplus", posexplode("errors").alias("missed", "error"))
        .filter(col("error") < 0)
    )
    return (
        false_negatives_df.groupBy("missed")
        .agg(
            count("*").alias("n_missed"),
            flags.sum_per_label("surplus", len(labels)).alias("counts"),
        )
        .select("missed", "n_missed", posexplode("counts").alias("shown", "count"))
        .filter(col("count") > 0)
        .select(
            *[
                flags.label_at(labels, col(name)).alias(name)
                for name in ("missed", "shown")
            ],
            "count",
            (col("count") / col("n_missed")).alias("share"),
        )
    )


def _deduplicate_reviews(reviews_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Deduplicate valid reviews with counts so frequently reviewed ids do not skew joins."""
    return deduplicate_with_counts(
        filter_valid_reviews(reviews_df, labels).select("id", "actual", "predicted")
    )


def compute_daily_metrics(
    reviews_df: DataFrame, requests_df: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Compute the standard metrics by request date. Unmatched reviews have a null ``day``."""
    request_dates_df = requests_df.select(
        "id", to_date("received_at").alias("day")
    ).distinct()
    joined_df = _deduplicate_reviews(reviews_df, labels).join(
        request_dates_df, "id", "left"
    )
    return metrics.compute_standard_metrics(joined_df, labels, ["day"], weight="copies")


def join_request_messages(
    reviews_df: DataFrame, requests_df: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Inner-join distinct valid reviews, with their ``copies`` count, to the request ``message``."""
    return _deduplicate_reviews(reviews_df, labels).join(
        requests_df.select("id", "message").distinct(), "id"
    )


def compare_predictions(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count how often the ``old`` and ``new`` flag arrays match ``actual`` for each label.

    Rows are weighted by ``copies``.
    """
    index = col("label_no")
    old_correct = col("old")[index] == col("truth")
    new_correct = col("new")[index] == col("truth")
    outcomes = {
        "both_right": old_correct & new_correct,
        "only_old_right": old_correct & ~new_correct,
        "only_new_right": ~old_correct & new_correct,
        "both_wrong": ~old_correct & ~new_correct,
    }
    counts_df = (
        df.select("*", posexplode("actual").alias("label_no", "truth"))
        .groupBy(index)
        .agg(
            *[
                F.sum(when(cond, col("copies"))).alias(name)
                for name, cond in outcomes.items()
            ]
        )
        .select(flags.label_at(labels, index).alias("category"), *outcomes)
    )
    return fill_missing_labels(counts_df, labels)
