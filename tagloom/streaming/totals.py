"""Streaming aggregations that overwrite a small table of running totals after each micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagloom import schema
from tagloom.operators import metrics, profile
from tagloom.operators.labelled import fill_missing_labels
from tagloom.operators.reviews import compute_review_confusion_counts
from tagloom.sources.upsert_table import UpsertTable
from tagloom.streaming import runtime
from tagloom.streaming.runtime import StreamOptions


def _publish_totals(
    totals_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    target: str,
    name: str,
    options: StreamOptions,
) -> StreamingQuery:
    # One partition is enough: state has one row per bin or label, and input tasks pre-aggregate.
    options = replace(options, state_partitions=1)
    table = UpsertTable(totals_df.sparkSession, target, retain=options.retain)
    handler = runtime.make_idempotent_handler(
        table, lambda df, batch_id: table.replace(transform(df), batch_id)
    )
    return runtime.for_each_batch(totals_df, "complete", handler, name, options)


def profile_messages(
    spark: SparkSession,
    source: str,
    target: str,
    options: StreamOptions,
    labels: Sequence[str] = schema.LABELS,
) -> StreamingQuery:
    """Maintain running counts of wide-format messages by label and length in ``target``."""
    counts_df = profile.count_labels_by_length(
        runtime.read_parquet_stream(
            spark, source, schema.build_wide_schema(labels), options
        )
    )
    return _publish_totals(
        counts_df,
        lambda df: profile.build_label_length_grid(df, labels),
        target,
        "profile",
        options,
    )


def score_reviews(
    spark: SparkSession,
    source: str,
    target: str,
    options: StreamOptions,
    labels: Sequence[str] = schema.LABELS,
) -> StreamingQuery:
    """Maintain per-label confusion counts and scores for incoming reviews in ``target``."""

    def add_label_scores(df: DataFrame) -> DataFrame:
        return fill_missing_labels(df.drop("n_exact"), labels).withColumns(
            metrics.label_scores()
        )

    counts_df = compute_review_confusion_counts(
        runtime.read_parquet_stream(spark, source, schema.REVIEWS_SCHEMA, options),
        labels,
    )
    return _publish_totals(
        counts_df, add_label_scores, target, "review-scores", options
    )
