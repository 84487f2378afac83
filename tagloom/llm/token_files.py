"""Read and write a corpus as binary files of Simple-8b encoded tokens, sorted by document id.

A corpus directory contains one ``.s8b`` file per document id range and a Parquet table, ``index``,
with one row per file segment (see ``kernels.simple8b``). Each task attempt writes a uniquely named
file. Spark commits the index last, and it references only files from successful attempts. A
directory with an index is therefore complete, and orphan files from lost executors are never read.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64, zeroifnull

from tagloom.llm.common import settle, broadcast_token_encoder, select_doc_texts
from tagloom.llm.kernels.arrays import rebatch_by_size, build_string_array
from tagloom.llm.kernels.simple8b import encode_segment, parse_segment
from tagloom.session import get_shuffle_partitions
from tagloom.sources import files, scratch

INDEX_SCHEMA = (
    "shard int, file string, byte_offset long, n_bytes long, "
    "first_doc_id long, last_doc_id long, start long, n_tokens long"
)


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    return re.sub("^s3[an]:", "s3:", files.get_qualified_uri(spark, path))


def _with_global_offsets(segments: DataFrame) -> DataFrame:
    """Make ``start`` a global token offset. The window and broadcast use only one row per shard."""
    window = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shards = shards.select(
        "shard", zeroifnull(F.sum("n_tokens").over(window)).alias("before")
    )
    joined = segments.join(broadcast(shards), "shard")
    return joined.withColumn("start", col("before") + col("start")).drop("before")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    escape_bits: int = 15,
    specials_as_text: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each document, append ``end_id``, and write the tokens to a new directory ``path``.

    Texts are range-partitioned by id in one shuffle, using the session's shuffle partition count.
    Empty text produces only ``end_id``. Duplicate rows are kept. Null ids sort first, and rows with
    the same id are ordered by a hash of their text. ``escape_bits`` should cover about 95% of the
    token ids. With ``specials_as_text``, special token names in the input are encoded as plain
    text, so a document cannot inject special tokens.
    """
    spark = docs.sparkSession
    if not 1 <= escape_bits <= 32:
        raise ValueError("escape_bits must be from 1 to 32")
    if files.count_glob_matches(spark, path, "*"):
        raise FileExistsError(f"{path} is not empty")
    encoder = broadcast_token_encoder(spark, tokenizer_path, specials_as_text)
    files.make_folder(spark, path)
    uri = _to_arrow_uri(spark, path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = rebatch_by_size(batches, "text")
        if (first_batch := next(batches, None)) is None:
            return
        task, (fs, directory), token_offset = (
            TaskContext.get(),
            FileSystem.from_uri(uri),
            0,
        )
        file_name = f"tokens-{task.partitionId():07d}-{task.taskAttemptId()}.s8b"
        with fs.open_output_stream(f"{directory}/{file_name}") as file:
            for batch in chain([first_batch], batches):
                ids, offsets = encoder.value.encode(batch["text"], end_id)
                doc_ids = batch["doc_id"]
                doc_ids_np = doc_ids.fill_null(0).to_numpy()
                segment = encode_segment(
                    ids, offsets, doc_ids_np, doc_ids.null_count, escape_bits
                )
                entry = {
                    "shard": pa.array([task.partitionId()], pa.int32()),
                    "file": [file_name],
                    "byte_offset": [file.tell()],
                    "n_bytes": [len(segment)],
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                    "start": [token_offset],
                    "n_tokens": [len(ids)],
                }
                file.write(segment)
                token_offset += len(ids)
                yield pa.record_batch(entry)

    sort_keys = col("doc_id"), xxhash64("text")
    texts = select_doc_texts(docs, id_col, text_col)
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with scratch.scope(spark, "token-files"):
        segments = settle(sorted_texts.mapInArrow(write_shard, INDEX_SCHEMA))
        _with_global_offsets(segments).write.parquet(files.join(path, "index"))


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read a corpus directory, returning ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds the tokens as little-endian
    unsigned 32-bit integers. ``id_range`` is an inclusive range of document ids; when given, only
    the segments and blocks containing those documents are read and decoded.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(files.join(path, "index"))
    uri = _to_arrow_uri(spark, path)
    if id_range:
        within_upper_bound = coalesce(col("first_doc_id") <= id_range[1], lit(True))
        index = index.filter(within_upper_bound & (col("last_doc_id") >= id_range[0]))

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{directory}/{entry['file']}") as file:
                segment = parse_segment(
                    file.read_at(entry["n_bytes"], entry["byte_offset"])
                )
            start = 0
            stop = len(segment.doc_ids)
            n_nulls = segment.n_without_id
            if id_range:
                start = n_nulls + np.searchsorted(
                    segment.doc_ids[n_nulls:], id_range[0], "left"
                )
                stop = n_nulls + np.searchsorted(
                    segment.doc_ids[n_nulls:], id_range[1], "right"
                )
            offsets = segment.doc_offsets[start : max(start, stop) + 1]
            ids = segment.ids(offsets[0], offsets[-1])
            is_null = np.arange(start, stop) < n_nulls
            columns = {
                "doc_id": pa.array(segment.doc_ids[start:stop], mask=is_null),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": build_string_array(ids, offsets - offsets[0], pa.binary()),
            }
            yield pa.record_batch(columns)

    partitioned = index.repartition(
        get_shuffle_partitions(spark), "file", "byte_offset"
    )
    return partitioned.mapInArrow(
        read_segments, "doc_id long, start long, n_tokens long, ids binary"
    )
