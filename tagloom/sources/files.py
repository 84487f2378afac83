"""File system operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they accept any path that Spark accepts.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([folder.rstrip("/"), *names])


def get_sibling_path(path: str, suffix: str) -> str:
    """Return a suffixed sibling of ``path``, such as ``clean_quarantine`` for ``clean``."""
    return f"{path.rstrip('/')}_{suffix}"


def get_hidden_sibling_path(path: str, suffix: str) -> str:
    """Return a dot-prefixed sibling of ``path`` that readers of the parent folder ignore."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}.{suffix}"


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    (fs, src_path), (_, dst_path) = get_fs_and_path(spark, source), get_fs_and_path(
        spark, target
    )
    fs.mkdirs(fs.makeQualified(dst_path).getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {source} to {target}")


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def draft_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a new staging folder and delete it when the context exits."""
    if exists(spark, path):
        raise FileExistsError(f"{path} is already there")
    make_folder(spark, path)
    try:
        yield path
    finally:
        remove_owned_folder(spark, path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with the scheme and authority Spark would use."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace(":///", ":/")
        .rstrip("/")
    )


def is_inside(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{get_qualified_uri(spark, path)}/".startswith(
        f"{get_qualified_uri(spark, folder)}/"
    )


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in a folder whose names match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return 0
    return len(
        fs.listStatus(hadoop_path, _get_hadoop_class(spark, "GlobFilter")(pattern))
    )


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def try_read_json(spark: SparkSession, path: str) -> dict | None:
    """Like ``read_json``, but return None if the file is missing or unreadable (e.g. mid-write)."""
    try:
        return read_json(spark, path) if exists(spark, path) else None
    except (Py4JJavaError, json.JSONDecodeError):
        return None


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file in place."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def create_json_atomically(spark: SparkSession, path: str, content: dict) -> None:
    """Create a small JSON file via a rename, so readers never see a partial write."""
    write_json(spark, f"{path}.draft", content)
    move(spark, f"{path}.draft", path)
