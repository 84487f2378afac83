"""Data preparation with a stream-stream join of messages and their labels."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tagloom import schema
from tagloom.functions.literals import array_of
from tagloom.operators import prepare
from tagloom.operators.labelled import digits_to_label_columns
from tagloom.operators.skew import find_hot_keys
from tagloom.sources import files
from tagloom.streaming import runtime
from tagloom.streaming.runtime import StreamOptions

HOT_ID_SHARDS = 64
MIN_HOT_ID_ROWS = 1000


def _get_id_shard_count(
    spark: SparkSession, categories: str, options: StreamOptions, hot_ids: Sequence[int]
) -> Column:
    """Return the number of join state shards per id, fixed in the checkpoint on the first run."""
    path = files.join(options.checkpoint, "hot-ids.json")
    if not files.exists(spark, path):
        existing_df = runtime.read_existing_files(spark, categories)
        detected_ids = []
        if existing_df is not None:
            detected_ids = find_hot_keys(existing_df, "id", MIN_HOT_ID_ROWS)[
                "id"
            ].to_pylist()
        files.create_json_atomically(
            spark,
            path,
            {"ids": sorted({*hot_ids, *detected_ids}), "shards": HOT_ID_SHARDS},
        )
    shard_config = files.read_json(spark, path)
    is_hot = array_contains(array_of(shard_config["ids"], "bigint"), col("id"))
    return when(is_hot, shard_config["shards"]).otherwise(1)


def prepare_arrivals(
    spark: SparkSession,
    messages: str,
    categories: str,
    target: str,
    options: StreamOptions,
    labels: Sequence[str] = schema.LABELS,
    hot_ids: Sequence[int] = (),
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append clean, joined rows to ``target`` and quarantine invalid labels in a sibling folder.

    Both streams are first partitioned and deduplicated by content, so the join state holds only
    distinct messages and label rows, and the join emits no duplicates. To mitigate skew,
    ``hot_ids`` and any hot keys detected in existing files on the first run are salted: their label
    rows are spread across shards, each with a copy of the message. Other messages are stored once.
    """
    raw_labels_df = runtime.read_parquet_stream(
        spark, categories, schema.CATEGORIES_SCHEMA, options
    )
    messages_df = (
        prepare.clean_messages(
            runtime.read_parquet_stream(
                spark, messages, schema.MESSAGES_SCHEMA, options
            )
        )
        .dropna(subset="id")
        .withColumn(
            "digest", unhex(sha2(to_json(struct(*schema.MESSAGE_COLUMNS)), 256))
        )
    )
    labels_df = prepare.decode_label_rows(raw_labels_df, len(labels)).dropna(
        subset="id"
    )
    n_shards = _get_id_shard_count(spark, categories, options, hot_ids)
    all_shards = explode(sequence(lit(0), n_shards - 1))
    deduped_messages_df = runtime.deduplicate_stream(
        messages_df, ["digest"]
    ).withColumn("shard", all_shards)
    deduped_labels_df = runtime.deduplicate_stream(labels_df, ["id", "flags"])
    deduped_labels_df = deduped_labels_df.withColumn(
        "shard", pmod(F.hash("flags"), n_shards)
    )
    joined_df = deduped_messages_df.join(deduped_labels_df, ["id", "shard"])
    clean_df = joined_df.select(
        *schema.MESSAGE_COLUMNS, *digits_to_label_columns("flags", labels)
    )
    invalid_df = prepare.find_invalid_rows(raw_labels_df, len(labels))
    return (
        runtime.start_parquet_sink(clean_df, target, "clean", options),
        runtime.start_parquet_sink(
            invalid_df,
            files.get_sibling_path(target, "quarantine"),
            "quarantine",
            options,
        ),
    )
