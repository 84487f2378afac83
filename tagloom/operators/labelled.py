"""Reshape labels between wide format, flag arrays and long format (one row per label)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit, posexplode

from tagloom.functions import flags
from tagloom.functions.literals import array_of
from tagloom.schema import (
    LABEL_METADATA,
    MESSAGE_COLUMNS,
    get_label_columns,
    get_tagged_label_columns,
    quoted,
)


def to_label_array(df: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Select a wide table's message columns and combine its labels into the array ``actual``."""
    labels = get_label_columns(df) if labels is None else labels
    message_columns = df.columns[: len(MESSAGE_COLUMNS)]
    if get_tagged_label_columns(df):
        message_columns = MESSAGE_COLUMNS
        missing = {"original", "genre"}.difference(df.columns)
        df = df.withColumns(dict.fromkeys(missing, lit(None).cast("string")))
    return df.select(
        *map(quoted, message_columns), flags.from_columns(labels).alias("actual")
    )


def digits_to_label_columns(digits_column: str, labels: Sequence[str]) -> list[Column]:
    """Split a digit string column into one column per label, tagged with label metadata."""
    return [
        expr(f"CAST(substring({digits_column}, {position}, 1) AS INT)").alias(
            label, metadata=LABEL_METADATA
        )
        for position, label in enumerate(labels, 1)
    ]


def fill_missing_labels(counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add a zero row for each missing label. ``counts`` should have few rows per ``category``."""
    category = explode(array_of(labels)).alias("category")
    all_labels = counts.sparkSession.range(1, numPartitions=1).select(category)
    return all_labels.join(broadcast(counts), "category", "left").fillna(0)


def explode_labels(df: DataFrame) -> DataFrame:
    """Unpivot a wide table to one row per distinct id, message, genre and positive label."""
    labels = get_label_columns(df)
    category = flags.label_at(labels, col("label_no")).alias("category")
    return (
        to_label_array(df)
        .groupBy("id", "message", "genre")
        .agg(flags.sum_per_label("actual", len(labels)).alias("counts"))
        .select("*", posexplode("counts").alias("label_no", "count"))
        .filter(col("count") > 0)
        .select(category, "id", "message", "genre")
    )
