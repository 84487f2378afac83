"""Shared operator utilities for selecting input, broadcasting kernels and materializing stages."""

import os
import pickle
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.llm.kernels.arrays import BATCH_BYTES
from tagloom.llm.kernels.token_ids import TokenEncoder
from tagloom.session import overridden
from tagloom.sources.scratch import materialize

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_doc_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(docs[text_col], lit(""))
    return docs.select(docs[id_col].cast("long").alias("doc_id"), text.alias("text"))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark can read it without starting Python workers."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(table, schema)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to the kernel batch size for the rest of the session.

    Spark's default batch size uses about 200 MB of off-heap memory per task with no benefit.
    """
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def settle(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` to scratch storage and immediately clean up upstream shuffle files."""
    settings = {_CLEANUP_SETTING: "true", _BATCH_SETTING: str(BATCH_BYTES)}
    with overridden(rows.sparkSession, settings):
        return materialize(rows, folder)


class _PickledByValue:
    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_kernel(spark: SparkSession, kernel: object) -> Broadcast:
    """Broadcast a kernel object so that each Python worker reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(kernel))


def broadcast_token_encoder(
    spark: SparkSession, tokenizer_path: str, plain_specials: bool
) -> Broadcast:
    """Load a tokenizer from a JSON file and broadcast it, so executors do not need the file."""
    return broadcast_kernel(
        spark, TokenEncoder(Path(tokenizer_path).read_text("utf-8"), plain_specials)
    )
