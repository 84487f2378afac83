"""Exchange values between tasks through shared scratch storage, passing only their file paths."""

import pickle
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

import numpy as np
from pyarrow import fs
from pyspark import Broadcast


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, rest = path.partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/") if separator else path
    return fs.FileSystem.from_uri(f"s3:/{rest}" if scheme == "s3a" else path)


class ClassRefPickler(pickle.Pickler):
    """Pickles ``classes`` by index, as tasks cannot import them and pickling by value is slow."""

    def __init__(self, stream: BinaryIO, classes: Sequence[type]):
        super().__init__(stream, pickle.HIGHEST_PROTOCOL)
        self._numbers = {id(cls): index for index, cls in enumerate(classes)}

    def persistent_id(self, value: object) -> int | None:
        return self._numbers.get(id(value))


class ClassRefUnpickler(pickle.Unpickler):
    """Unpickles data written by a ``ClassRefPickler`` with the same ``classes``."""

    def __init__(self, stream: BinaryIO, classes: Sequence[type]):
        super().__init__(stream)
        self._classes = classes

    def persistent_load(self, index: int) -> type:
        return self._classes[index]


def save(value: object, folder: str, classes: Sequence[type] = ()) -> str:
    """Pickle a value and return its path, which is unique so task retries never overwrite data."""
    path = f"{folder}/{uuid.uuid4().hex}"
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_output_stream(fs_path) as stream:
        ClassRefPickler(stream, classes).dump(value)
    return path


def load(path: str, classes: Sequence[type] = ()):
    """Load a value written by ``save``."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as stream:
        return ClassRefUnpickler(stream, classes).load()


def delete_file(path: str) -> None:
    """Delete a file written by ``save``."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.delete_file(fs_path)


@dataclass(frozen=True)
class StoredVector:
    """A vector that NumPy loads lazily. Without a ``path``, it is ``first`` followed by zeros."""

    size: int
    first: float
    path: str | None = None

    @classmethod
    def of(cls, vector: np.ndarray, folder: str) -> "StoredVector":
        """Save a vector, using a sparse representation if it is mostly zeros."""
        is_sparse = 4 * np.count_nonzero(vector) < len(vector)
        indices = np.flatnonzero(vector) if is_sparse else slice(None)
        return cls(
            len(vector), float(vector[0]), save((indices, vector[indices]), folder)
        )

    def __array__(self, dtype=None, copy=None) -> np.ndarray:
        indices, values = load(self.path) if self.path else (0, np.float32(self.first))
        vector = np.zeros(self.size, dtype or values.dtype)
        vector[indices] = values
        return vector


@dataclass(frozen=True)
class ShardedVector:
    """Like ``StoredVector``, but split into (indices, values) shards written by separate tasks."""

    size: int
    first: float
    paths: Sequence[str]

    def __array__(self, dtype=None, copy=None) -> np.ndarray:
        vector = np.zeros(self.size, dtype or np.float32)
        vector[0] = self.first
        for indices, values in map(load, self.paths):
            vector[indices] = values
        return vector


@dataclass
class BroadcastMatrices:
    """A broadcast of pickled vector lists, which tasks stack into matrices on first access."""

    vectors: Broadcast

    @cached_property
    def value(self) -> list[np.ndarray]:
        """One matrix per list, with the vectors as columns."""
        return [
            np.stack(columns, axis=1) for columns in pickle.loads(self.vectors.value)
        ]


@dataclass
class StoredLookup:
    """File-backed alternative to a broadcast model. Each row is an intercept, then the weights."""

    known: np.ndarray
    rows: list[StoredVector]

    @cached_property
    def value(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``known`` buckets, the weight matrix (labels by buckets), and the intercepts."""
        weights = np.empty((len(self.rows), len(self.known)))
        for label_weights, row in zip(weights, self.rows):
            label_weights[:] = np.asarray(row)[1:]
        return self.known, weights, np.array([row.first for row in self.rows])

    def destroy(self) -> None:
        """Delete the files backing the rows."""
        for row in self.rows:
            if row.path:
                delete_file(row.path)
