"""Score requests with a model and format the predictions for downstream consumers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, posexplode_outer, rint

from tagloom.functions import flags
from tagloom.functions.text import display_name
from tagloom.kernels.vectors import nearest_to_zero
from tagloom.learning.classifier import TextModel
from tagloom.operators.skew import top_per_group
from tagloom.schema import N_LABELS

# Compare margins at this precision so results do not depend on floating-point summation order.
MARGIN_DECIMALS = 6


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request, with ``id``, ``message`` and any additional ``columns``.

    Rows with the same id are exact duplicates, so ``distinct`` is sufficient. It deduplicates
    map-side before the shuffle and, unlike selecting one row per id, needs no sort.
    """
    return requests.select("id", "message", *columns).distinct()


def answer(rows: DataFrame, model: TextModel) -> DataFrame:
    """Add predictions as ``flags`` (a digit per label) and ``positive`` (predicted label names)."""
    predicted = col("predicted")
    return model.transform(rows).select(
        *rows.columns,
        flags.to_digits(predicted).alias("flags"),
        flags.positive_label_names(predicted, model.labels).alias("positive"),
    )


def label_margins(
    rows: DataFrame, model: TextModel, labels: Sequence[str] | None = None
) -> DataFrame:
    """Score rows and explode them into one row per label.

    Adds ``place`` (the label index), ``category``, ``margin`` and ``prediction``. ``labels``
    selects and orders a subset of the model's labels.
    """
    labels = model.labels if labels is None else labels
    margins = flags.align_to_labels("margins", model.labels, labels)
    return _explode_margins(
        model.transform(rows).select(*rows.columns, margins.alias("margins")), labels
    )


def _explode_margins(scored_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Explode ``margins`` into one row per label.

    ``posexplode_outer`` prevents Spark from inferring a non-empty array filter, which would score
    every row a second time.
    """
    return (
        scored_df.select("*", posexplode_outer("margins").alias("place", "margin"))
        .drop("margins")
        .filter(col("place").isNotNull())
        .withColumn("category", flags.label_at(labels, col("place")))
        .withColumn("prediction", (col("margin") > 0).cast("int"))
    )


def predicted_labels(requests: DataFrame, model: TextModel) -> DataFrame:
    """Return one row per ``id`` and predicted label, with the label number and display name."""
    labels_df = model.linear.label_table().withColumn(
        "display_name", display_name(col("category"))
    )
    return (
        label_margins(requests, model)
        .filter(col("prediction") == 1)
        .join(broadcast(labels_df), "category")
        .select("id", "category", "label_no", "display_name")
    )


def select_most_uncertain(
    requests: DataFrame,
    reviews: DataFrame,
    model: TextModel,
    k: int = 10,
    n_labels: int = N_LABELS,
) -> DataFrame:
    """Return the ``k`` unreviewed texts per label with margins closest to 0 (uncertainty sampling).

    These are the most informative texts to review. A text shared by several requests is scored and
    listed once, under its smallest id. It counts as reviewed if any of those requests has a review
    with a 0 or 1 for each of the ``n_labels`` labels.
    """
    reviewed_ids = (
        reviews.filter(flags.is_complete(col("actual"), n_labels))
        .select("id")
        .distinct()
    )
    unreviewed_texts = (
        requests.join(reviewed_ids.withColumn("review", lit(True)), "id", "left")
        .groupBy("message")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("n_requests"),
            count("review").alias("n_reviewed"),
        )
        .filter(col("n_reviewed") == 0)
    )
    scaled_abs_margin = rint(F.abs("margin") * 10**MARGIN_DECIMALS)
    scored_df = model.transform(unreviewed_texts).select("id", "n_requests", "margins")
    # Ranking sorts all rows in a task, so first drop texts that cannot be in any label's top k.
    prefilter = partial(nearest_to_zero, k=k, decimals=MARGIN_DECIMALS)
    margins = _explode_margins(
        scored_df.mapInArrow(prefilter, scored_df.schema), model.labels
    )
    review_queue = top_per_group(margins, ["category"], [scaled_abs_margin, "id"], k)
    return review_queue.select("category", "position", "id", "n_requests", "margin")


def model_summary(requests: DataFrame, model: TextModel) -> DataFrame:
    """Return each label's intercept, weight count, weight L1 norm and positive prediction count."""
    weight_stats = model.linear.coefficients.groupBy("category").agg(
        count("*").alias("n_weights"), F.sum(F.abs("weight")).alias("weight_sum")
    )
    prediction_counts = label_margins(requests, model).groupBy("category")
    prediction_counts = prediction_counts.agg(F.sum("prediction").alias("n_predicted"))
    labels_df = model.linear.label_table()
    return (
        labels_df.join(weight_stats, "category", "left")
        .join(prediction_counts, "category", "left")
        .fillna(0)
    )
