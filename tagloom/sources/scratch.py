"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is written there survives the loss of any executor. Each folder has a fresh random name
and is removed by the run that made it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tagloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    path = files.join(_root(spark), f"tagloom-{purpose}-{uuid.uuid4().hex}")
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder that is deleted when the context exits."""
    path = create_temp_folder(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scope(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Set a default ``materialize`` folder for a job or batch, and delete it on exit."""
    with temporary_folder(spark, purpose) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage.

    Uses ``folder`` if given, falling back to the enclosing ``scope``, then a new temporary folder.
    """
    spark = df.sparkSession
    folder = folder or _scope_folder.get() or create_temp_folder(spark, "table")
    path = files.join(folder, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
