"""Training data cached on the executors, and the distributed passes over it."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from tagloom.kernels.blocks import Block, BinaryProblems
from tagloom.kernels.gradients import (
    SUMS,
    Points,
    add_up,
    evaluate,
    settle_worker,
    to_batch,
)
from tagloom.kernels.stored import ShardedVector, save
from tagloom.kernels.vectors import find_bucket_indices
from tagloom.learning.problems import Summary
from tagloom.operators.features import collect_distinct_buckets, explode_vector
from tagloom.operators.profile import count_labels
from tagloom.session import run_concurrently, overridden
from tagloom.sources import scratch

# Limits on the number of non-zero feature values per task.
MIN_CELLS_PER_TASK = 500_000
MAX_CELLS_PER_TASK = 100_000_000
MIN_CELLS_PER_GRADIENT_VALUE = 4
# Limits on data collected to the driver: gradient values per pass, and used buckets.
MAX_COLLECTED_CELLS = 2**25
MAX_BUCKET_SUMS = 2**25
SUM_FAN_IN = 16
# Every pass sends all blocks to Python. Small batches avoid large buffer allocations.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "12m"}


class TrainingSet:
    """Labelled vectors, packed into cached blocks that can be reused across fits.

    The rows stay on the executors. Data collected to the driver is bounded by the feature width
    and the numbers of labels and folds: one bit per bucket and counts per label. Only fits that
    optimize on the driver also collect statistics, one row per weight. Create instances with the
    ``training_set`` context manager.

    Fits store large vectors in the scratch ``folder``, which has the same lifetime as this object.
    ``n_gathered`` counts the gradient values collected to the driver across all passes, and
    ``allowance`` is the fraction of the solver's limits on those values that the fits may use.
    """

    def __init__(
        self,
        examples: DataFrame,
        labels: Sequence[str],
        partitions: int | None,
        folder: str,
        allowance: float = 1.0,
    ):
        self.spark = examples.sparkSession
        self.folder = folder
        self.labels = list(labels)
        self.has_base_margins = "base_margins" in examples.columns
        self.examples = examples
        fold_counts_df = count_labels(examples, len(labels), "fold")
        self._folds, self._sums = run_concurrently(
            self.spark,
            [fold_counts_df.collect, lambda: _compute_bucket_sums(examples, folder)],
        )
        self._summaries = {}
        self._stored_summaries = {}
        self._lock = threading.RLock()
        self.n_gathered, self.allowance = 0, allowance
        sizes_df = self._sums.agg(
            count_distinct("bucket_no"), zeroifnull(F.sum("n_rows"))
        )
        self.n_used_buckets, self.n_cells = sizes_df.first()
        if self.n_used_buckets > MAX_BUCKET_SUMS:
            raise ValueError(
                f"{self.n_used_buckets} used buckets are too many; use a smaller width"
            )
        self.buckets = collect_distinct_buckets(_aggregate_shared_buckets(self._sums))
        self.partitions = partitions or self._partitions_for(self.n_cells)
        self._shared = self.spark.sparkContext.broadcast(self.buckets)
        self.blocks = _pack_blocks(
            examples.repartition(self.partitions), self._shared
        ).persist()

    @property
    def n_columns(self) -> int:
        """Length of a weight vector: the intercept plus the buckets used by multiple rows."""
        return 1 + len(self.buckets)

    def label_shares(self, held_out: int) -> tuple[int, np.ndarray]:
        """Return the row count and each label's relative frequency, excluding the held-out fold."""
        folds = [fold for fold in self._folds if fold.fold != held_out]
        n_rows = sum(fold.n_rows for fold in folds)
        counts = sum(
            (np.array(fold.counts) for fold in folds), np.zeros(len(self.labels))
        )
        return n_rows, counts / max(n_rows, 1)

    def summary(self, held_out: int) -> Summary:
        """Return cached summary statistics, excluding the held-out fold."""
        with self._lock:
            if held_out not in self._summaries:
                self._summaries[held_out] = self._summarize(held_out)
            return self._summaries[held_out]

    def stored_summary(self, held_out: int) -> Summary:
        """Like ``summary``, but tasks write and read the vectors in scratch storage."""
        with self._lock:
            if held_out not in self._stored_summaries:
                self._stored_summaries[held_out] = self._summarize_in_tasks(held_out)
        return self._stored_summaries[held_out]

    def map_blocks(
        self, func: Callable[[Block], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block and return its output as a DataFrame."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in Block.read_all(batches):
                yield from func(block)

        return self.blocks.mapInArrow(map_partition, schema)

    def loss_and_gradient(
        self, points: Points, problems: BinaryProblems
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each problem's loss and the gradient values requested by ``points`` in one pass.

        Each task sums over its own blocks. The partial sums are tree-aggregated with a fan-in of
        ``SUM_FAN_IN`` until they are small enough to collect.
        """
        sizes, payload = (len(problems.c), points.n_wanted), vars(points)
        cls = type(points)
        broadcast = self.spark.sparkContext.broadcast(payload)

        def evaluate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            settle_worker()
            yield to_batch(
                *evaluate(Block.read_all(batches), cls(**broadcast.value), problems)
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield to_batch(*add_up(batches, *sizes))

        partials_df = self.blocks.mapInArrow(evaluate_partition, SUMS)
        n_partials = self.partitions
        while n_partials > 1 and n_partials * points.n_wanted > MAX_COLLECTED_CELLS:
            n_partials = math.ceil(n_partials / SUM_FAN_IN)
            partials_df = partials_df.repartitionById(n_partials, spark_partition_id())
            partials_df = partials_df.mapInArrow(merge_partials, SUMS)
        with self._lock:
            self.n_gathered += n_partials * points.n_wanted
        try:
            loss, gradient = add_up(partials_df.toArrow().to_batches(), *sizes)
        finally:
            broadcast.destroy()
        return loss, gradient.astype(np.float32)

    def release(self) -> None:
        """Unpersist the cached blocks and destroy the bucket broadcast."""
        self.blocks.unpersist()
        self._shared.destroy()

    def _partitions_for(self, n_cells: int) -> int:
        """Choose a partition count, aiming for at most about one partition per core.

        Every task returns a gradient, so a few large tasks are preferred. A task's input should
        also be larger than its gradient, or gradient transfer dominates each pass.
        """
        n_cores = self.spark.sparkContext.defaultParallelism
        min_cells = max(
            MIN_CELLS_PER_TASK, MIN_CELLS_PER_GRADIENT_VALUE * self.n_columns
        )
        target_partitions = min(n_cores, n_cells // min_cells)
        return max(2, target_partitions, math.ceil(n_cells / MAX_CELLS_PER_TASK))

    def _column_scales(self, held_out: int, divisor: int) -> DataFrame:
        """Compute ``mean``, ``spread`` and ``squares`` per shared bucket, excluding one fold."""
        is_held_out = col("fold").eqNullSafe(held_out)
        total, squares = (
            F.sum(when(is_held_out, 0.0).otherwise(col(name)))
            for name in ("sum", "squares")
        )
        return _aggregate_shared_buckets(
            self._sums,
            (total / divisor).cast("float").alias("mean"),
            greatest(squares - total * total / divisor, lit(0.0))
            .cast("float")
            .alias("spread"),
            squares.alias("squares"),
        )

    def _summarize_in_tasks(self, held_out: int) -> Summary:
        n_rows, label_freqs = self.label_shares(held_out)
        buckets_bc = self._shared
        folder = self.folder
        divisor = max(n_rows, 1)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                buckets, *stats, squares = map(
                    np.asarray, pa.concat_batches(batches).columns
                )
                columns = (find_bucket_indices(buckets_bc.value, buckets) + 1).astype(
                    np.int32
                )
                paths = [[save((columns, values), folder)] for values in stats]
                yield pa.record_batch(
                    [*paths, [squares.sum()]], ["means", "spreads", "squares"]
                )

        stats_df = self._column_scales(held_out, divisor).coalesce(self.partitions)
        shards = stats_df.mapInArrow(
            write_shards, "means STRING, spreads STRING, squares DOUBLE"
        ).collect()
        return Summary(
            n_rows,
            label_freqs,
            means=ShardedVector(self.n_columns, 0, [shard.means for shard in shards]),
            spreads=ShardedVector(
                self.n_columns, n_rows, [shard.spreads for shard in shards]
            ),
            private_share=max(1 - sum(shard.squares for shard in shards) / divisor, 0),
        )

    def _summarize(self, held_out: int) -> Summary:
        n_rows, label_freqs = self.label_shares(held_out)
        divisor = max(n_rows, 1)
        stats = self._column_scales(held_out, divisor).toArrow().sort_by("bucket_no")
        _, means, spreads, squares = map(np.asarray, stats.columns)
        return Summary(
            n_rows,
            label_freqs,
            means=np.append(0, means).astype(np.float32),
            spreads=np.append(n_rows, spreads).astype(np.float32),
            private_share=max(1 - float(squares.sum()) / divisor, 0),
        )


def _compute_bucket_sums(examples: DataFrame, folder: str) -> DataFrame:
    value = col("value")
    sums_df = (
        explode_vector(examples, "fold")
        .groupBy("bucket_no", "fold")
        .agg(
            count("*").alias("n_rows"),
            F.sum(value).alias("sum"),
            F.sum(value * value).alias("squares"),
        )
    )
    return scratch.materialize(sums_df, folder)


def _aggregate_shared_buckets(sums_df: DataFrame, *aggs: Column) -> DataFrame:
    """Compute ``aggs`` across folds for each bucket used by more than one row."""
    buckets_df = sums_df.groupBy("bucket_no").agg(F.sum("n_rows").alias("uses"), *aggs)
    return buckets_df.filter(col("uses") > 1).drop("uses")


def _pack_blocks(examples: DataFrame, buckets_bc: Broadcast) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"block": [Block.build(batch, buckets_bc.value).to_bytes()]}
            )

    return examples.mapInArrow(pack, "block BINARY")


@contextmanager
def training_set(
    examples: DataFrame,
    labels: Sequence[str],
    partitions: int | None = None,
    allowance: float = 1.0,
) -> Iterator[TrainingSet]:
    """Yield a ``TrainingSet`` built from a ``vector`` column and the label indicators ``actual``.

    The ``id`` and ``fold`` columns are preserved if present. Given a ``base_margins`` array column,
    fits learn a correction to those margins. The vectors are first materialized to shared scratch
    storage, so blocks can be rebuilt after executor loss without repeating text preprocessing.
    """
    input_cols = examples.columns
    selected_df = examples.select(
        (col("id") if "id" in input_cols else lit(None)).cast("bigint").alias("id"),
        (col("fold") if "fold" in input_cols else lit(0)).cast("int").alias("fold"),
        "vector",
        "actual",
        *(["base_margins"] if "base_margins" in input_cols else []),
    )
    spark = examples.sparkSession
    settings = {
        key: spark.conf.get(key, value) for key, value in _BATCH_SETTINGS.items()
    }
    with overridden(spark, settings), scratch.temporary_folder(
        spark, "vectors"
    ) as folder:
        vectors_df = scratch.materialize(selected_df, folder)
        dataset = TrainingSet(vectors_df, labels, partitions, folder, allowance)
        try:
            yield dataset
        finally:
            dataset.release()
