"""Multi-label linear model over hashed feature vectors."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrow_udf,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    struct,
    transform,
    zeroifnull,
)

from tagloom.functions.hashing import DEFAULT_WIDTH
from tagloom.functions.literals import array_of
from tagloom.kernels.stored import StoredLookup, StoredVector
from tagloom.kernels.vectors import compute_margins, find_bucket_indices
from tagloom.operators.features import explode_vector
from tagloom.operators.row_keys import ROW_KEY, join_by_row_key
from tagloom.operators.skew import salted_join
from tagloom.sources import scratch

# Enough for 40 labels that use every bucket at the default width (320 MiB).
MAX_BROADCAST_WEIGHTS = 40 * DEFAULT_WIDTH
# Above this count, weights go through scratch storage instead of being collected to the driver.
MAX_GATHERED_WEIGHTS = 2**20
# Every scored row holds one margin per label, so models with more labels are rejected.
MAX_LABELS = 10_000
INTERCEPT_BUCKET = -1


@dataclass(frozen=True)
class FitRecord:
    """Training summary: the number of rows and used buckets, plus one entry per label.

    Each entry has ``label``, ``n_set``, ``objective``, ``passes`` and ``converged``. A constant
    label has no objective, takes zero passes and is reported as converged.
    """

    n_rows: int
    n_buckets: int
    labels: list[dict]


class LinearModel(Model):
    """Scores the ``vector`` column, adding the ``margins`` and ``predicted`` array columns.

    The model stores its own label list, and ``coefficients`` (category, bucket_no, weight) is keyed
    by label name, so a label without weights cannot misalign other predictions. If ``may_gather``
    is false, weights are distributed through scratch storage even for small models.
    """

    def __init__(
        self,
        labels: Sequence[str],
        intercepts: Sequence[float],
        coefficients: DataFrame,
        *,
        label_numbers: Sequence[int] | None = None,
        broadcast_limit: int = MAX_BROADCAST_WEIGHTS,
        record: FitRecord | None = None,
        may_gather: bool = True,
    ):
        super().__init__()
        self.record = record
        self.labels = list(labels)
        self.intercepts = [float(intercept) for intercept in intercepts]
        self.label_numbers = list(label_numbers or range(len(labels)))
        self.coefficients = coefficients.filter(
            array_contains(array_of(labels), col("category")) & (col("weight") != 0)
        )
        self._broadcast_limit = broadcast_limit
        self._may_gather = may_gather

    @classmethod
    def from_tables(
        cls,
        coefficients: DataFrame,
        intercepts: DataFrame,
        record: FitRecord | None = None,
    ) -> "LinearModel":
        """Build a model for the labels listed in ``intercepts`` (category, label_no, intercept)."""
        rows = intercepts.orderBy("label_no").take(MAX_LABELS + 1)
        if len(rows) > MAX_LABELS:
            raise ValueError(f"a model can have at most {MAX_LABELS} labels")
        return cls(
            [row.category for row in rows],
            [row.intercept for row in rows],
            coefficients,
            label_numbers=[row.label_no for row in rows],
            record=record,
        )

    def label_table(self) -> DataFrame:
        """Return a DataFrame of label names, numbers and intercepts."""
        columns = {
            "category": pa.array(self.labels, pa.string()),
            "label_no": pa.array(self.label_numbers, pa.int32()),
            "intercept": pa.array(self.intercepts, pa.float64()),
        }
        return self.coefficients.sparkSession.createDataFrame(
            pa.table(columns)
        ).coalesce(1)

    def placed_weights(self) -> DataFrame:
        """Return the weights keyed by index into ``labels`` (``place``) instead of label name."""
        label_index = (array_position(array_of(self.labels), col("category")) - 1).cast(
            "int"
        )
        return self.coefficients.select(
            label_index.alias("place"), "bucket_no", "weight"
        )

    def stored_rows(
        self, buckets: np.ndarray, dtype: type, folder: str
    ) -> list[StoredVector]:
        """Write each label's intercept and weights for the sorted ``buckets`` from executors."""
        intercepts = self.intercepts
        size = 1 + len(buckets)

        def write_label_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            row = np.zeros(size, dtype)
            for batch in batches:
                label_index = batch["place"][0].as_py()
                columns = (
                    find_bucket_indices(buckets, batch["bucket_no"].to_numpy()) + 1
                )
                row[columns[columns > 0]] = batch["weight"].to_numpy()[columns > 0]
            row[0] = intercepts[label_index]
            yield pa.record_batch(
                {"place": [label_index], "path": [StoredVector.of(row, folder).path]}
            )

        by_label = self.placed_weights().dropna(subset="bucket_no").groupBy("place")
        paths = dict(
            by_label.applyInArrow(
                write_label_weights, "place BIGINT, path STRING"
            ).collect()
        )
        return [
            StoredVector(size, intercept, paths.get(i))
            for i, intercept in enumerate(intercepts)
        ]

    def weights_and_intercepts(self) -> DataFrame:
        """Union the coefficients with the intercepts, stored as ``INTERCEPT_BUCKET`` weights."""
        intercepts_df = self.label_table().select(
            "category", lit(INTERCEPT_BUCKET), "intercept"
        )
        return self.coefficients.select("category", "bucket_no", "weight").union(
            intercepts_df
        )

    def plus(self, other: "LinearModel") -> "LinearModel":
        """Return a model whose margins are the sum of both models' margins."""
        if other.labels != self.labels:
            raise ValueError("only models with the same label list can be added")
        weights_df = (
            self.coefficients.unionByName(other.coefficients)
            .groupBy("category", "bucket_no")
            .agg(F.sum("weight").alias("weight"))
        )
        return self._changed(np.add(self.intercepts, other.intercepts), weights_df)

    def with_thresholds(self, thresholds: Mapping[str, float]) -> "LinearModel":
        """Return a model with each label's decision threshold subtracted from its intercept."""
        intercepts = np.subtract(
            self.intercepts, [thresholds.get(name, 0) for name in self.labels]
        )
        return self._changed(intercepts, self.coefficients)

    def preload(self) -> None:
        """Broadcast the weights eagerly instead of on first use."""
        _ = self.lookup

    def release(self) -> None:
        """Free the broadcast weights. Results of earlier ``transform`` calls become unusable."""
        lookup = vars(self).pop("lookup", None)
        if lookup is not None:
            lookup.destroy()

    def _changed(
        self, intercepts: Sequence[float], coefficients: DataFrame
    ) -> "LinearModel":
        return LinearModel(
            self.labels,
            intercepts,
            coefficients,
            label_numbers=self.label_numbers,
            broadcast_limit=self._broadcast_limit,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lookup = self.lookup
        if lookup is None:
            scored_df = self._margins_by_join(dataset)
        else:
            scored_df = dataset.withColumn("margins", _margins_by_lookup(lookup))
        predicted = transform("margins", lambda margin: (margin > 0).cast("int"))
        return scored_df.withColumn("predicted", predicted)

    @cached_property
    def lookup(self) -> Broadcast | StoredLookup | None:
        """The weight matrix (labels by used buckets) shared with tasks, or None if too large."""
        n_weights, max_bucket = self.coefficients.agg(
            count("*"), F.max("bucket_no")
        ).first()
        if (
            n_weights
            and len(self.labels) * min(n_weights, max_bucket + 1)
            > self._broadcast_limit
        ):
            return None
        if n_weights > (MAX_GATHERED_WEIGHTS if self._may_gather else 0):
            used_buckets = (
                self.coefficients.select("bucket_no").dropna().distinct().toArrow()
            )
            known_buckets = np.sort(used_buckets["bucket_no"].to_numpy())
            folder = scratch.create_temp_folder(
                self.coefficients.sparkSession, "weights"
            )
            return StoredLookup(
                known_buckets, self.stored_rows(known_buckets, np.float64, folder)
            )
        label_indices, buckets, values = (
            c.to_numpy() for c in self.placed_weights().toArrow().columns
        )
        known_buckets, columns = np.unique(buckets, return_inverse=True)
        weights = np.zeros((len(self.labels), len(known_buckets)))
        weights[label_indices, columns] = values
        sc = self.coefficients.sparkSession.sparkContext
        return sc.broadcast((known_buckets, weights, np.array(self.intercepts)))

    def _margins_by_join(self, vectors_df: DataFrame) -> DataFrame:
        def compute_dot_products(keyed_df: DataFrame) -> DataFrame:
            return (
                salted_join(
                    explode_vector(keyed_df, ROW_KEY),
                    self.placed_weights(),
                    "bucket_no",
                )
                .groupBy(ROW_KEY, "place")
                .agg(F.sum(col("value") * col("weight")).alias("total"))
                .groupBy(ROW_KEY)
                .agg(
                    map_from_entries(collect_list(struct("place", "total"))).alias(
                        "_sums"
                    )
                )
            )

        margins = transform(
            array_of(self.intercepts, "double"),
            lambda intercept, label_index: intercept
            + zeroifnull(col("_sums")[label_index]),
        )
        return (
            join_by_row_key(vectors_df, compute_dot_products)
            .withColumn("margins", margins)
            .drop("_sums")
        )


def _margins_by_lookup(lookup: Broadcast | StoredLookup) -> Column:
    @arrow_udf("array<double>")
    def linear_margins(vectors: pa.Array) -> pa.Array:
        return compute_margins(vectors, *lookup.value)

    return linear_margins("vector")
