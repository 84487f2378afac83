"""Shared streaming utilities: file sources, deduplication, sinks and query lifecycle."""

import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tagloom.schema import check_required_columns
from tagloom.session import overridden
from tagloom.sources import files, scratch
from tagloom.sources.tables import write_table
from tagloom.sources.upsert_table import UpsertTable

# State never expires, so store it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress reports costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    ``checkpoint`` is a durable directory permanently tied to the stream's target. If ``follow``
    is false, the query stops after processing the available data. ``state_partitions`` is fixed
    on the first run and defaults to the session's shuffle partition count. If ``retain`` is set,
    a running query deletes the table or model versions it wrote more than that many batches ago.
    """

    checkpoint: str
    files_per_batch: int = 1000
    follow: bool = False
    state_partitions: int | None = None
    retain: int | None = None


def read_existing_files(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """Read the Parquet files currently in a directory, or return None if there are none."""
    return (
        spark.read.parquet(source_dir)
        if files.count_glob_matches(spark, source_dir, "*.parquet")
        else None
    )


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: str, options: StreamOptions
) -> DataFrame:
    """Stream Parquet files from a directory, regardless of their modification time.

    Fails before the stream starts if the existing files are missing a required column.
    """
    if (existing_df := read_existing_files(spark, source_dir)) is not None:
        check_required_columns(
            existing_df.columns, StructType.fromDDL(schema).names, source_dir
        )
    return (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=options.files_per_batch, maxFileAge="36500d")
        .parquet(source_dir)
    )


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive. State holds only the keys.

    Spark shuffles all rows with the same key to one task, so each Arrow batch is deduplicated
    locally before the shuffle.
    """
    keys = list(keys)

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_at", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].combine_chunks())

    return df.mapInArrow(deduplicate_arrow_batches, df.schema).dropDuplicates(keys)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, name: str, options: StreamOptions
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", files.join(options.checkpoint, name))
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_SETTINGS.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with _START_LOCK, overridden(spark, settings):
        return (writer if options.follow else writer.trigger(availableNow=True)).start()


def start_parquet_sink(
    df: DataFrame, target: str, name: str, options: StreamOptions
) -> StreamingQuery:
    """Append a stream to a Parquet table. Spark's file sink commits each batch exactly once."""
    writer = df.writeStream.format("parquet").option("path", target)
    return _start_query(df.sparkSession, writer, name, options)


def for_each_batch(
    df: DataFrame,
    output_mode: str,
    handler: Callable[[DataFrame, int], None],
    name: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. A restart may replay the last batch.

    Any scratch data the handler writes is deleted when the batch ends.
    """

    def handle_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(batch_df.sparkSession, "batch"):
            handler(batch_df, batch_id)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(
        handle_in_scratch_scope
    )
    return _start_query(df.sparkSession, writer, name, options)


def write_batch(batch_df: DataFrame, target: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition, which is overwritten on replay."""
    write_table(batch_df, files.join(target, f"batch={batch_id}"))


def drain_batch(batch_df: DataFrame) -> None:
    """Write a micro-batch to the noop sink, since state only advances if the batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()


def make_idempotent_handler(
    table: UpsertTable, write_fn: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Return a handler that calls ``write_fn`` unless the table already contains the batch."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            drain_batch(batch_df)
        else:
            write_fn(batch_df, batch_id)

    return handle_batch


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
