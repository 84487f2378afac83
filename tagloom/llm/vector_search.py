"""Exact top-k inner product search over a vector-approximation index.

Queries are hash-partitioned into groups and index blocks into stripes. Each task searches one
stripe for one query group, a block at a time (see ``kernels.approximations``). Neither side is
broadcast. A task holds a bounded number of queries and emits at most ``k`` rows per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
)

from tagloom.llm.common import settle
from tagloom.llm.kernels.approximations import (
    NO_SCORE,
    TopKSearch,
    encode_block,
    to_matrix,
    decode_block,
)
from tagloom.operators.skew import top_per_group

VALUES_PER_BLOCK = 2**18
QUERY_VALUES_PER_TASK = 2**22
BLOCKS_PER_TASK = 256
MAX_ROWS_PER_BLOCK = 4096

_BLOCK_SCHEMA = "ids binary, cells binary, lows binary, highs binary, vectors binary"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = df[vector_col].cast("array<long>").alias("vector")
    vectors = df.select(df[id_col].cast("long").alias("id"), vector)
    return vectors.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension (at least 1) and maximum L2 norm."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    stats = vectors.agg(count("*"), F.max(size("vector")), F.max(squared_norm))
    n_rows, n_dims, max_squared_norm = stats.first()
    return n_rows, n_dims or 1, math.sqrt(max_squared_norm or 0)


def _resize_vectors(vectors: DataFrame, n_dims: int) -> DataFrame:
    padding = array_repeat(lit(0).cast("long"), n_dims - size("vector"))
    resized = when(size("vector") == n_dims, col("vector")).otherwise(
        F.slice(concat("vector", padding), 1, n_dims)
    )
    return vectors.withColumn("vector", resized)


@dataclass(frozen=True)
class VectorIndex:
    """Materialized blocks of vectors and their approximations."""

    blocks: DataFrame
    n_dims: int
    bits: int
    max_norm: float

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "vector",
    ) -> DataFrame:
        """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Ranks start at 1 and ties go to the smaller id. Vectors with the query's own id are
        excluded. Queries with a null id, vector or component are dropped. Identical queries are
        deduplicated, and different queries with the same id share one ranking. Raises
        ``ValueError`` if scores could overflow 64 bits.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = settle(_filter_valid_vectors(queries, id_col, vector_col).distinct())
        n_queries, _, max_norm = _compute_vector_stats(queries)
        if max_norm * self.max_norm >= 2**63 * (1 - 1e-9):
            raise ValueError("the inner products do not fit into 64 bits")
        n_dims, bits = self.n_dims, self.bits

        def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_batches, search = [], None
            for batch in batches:
                n_query_rows = len(batch) - batch["id"].null_count
                if n_query_rows:
                    query_batches.append(batch.slice(0, n_query_rows))
                for row_idx in range(n_query_rows, len(batch) if query_batches else 0):
                    if search is None:
                        query_table = pa.Table.from_batches(query_batches)
                        search = TopKSearch(
                            query_table["id"].to_numpy(),
                            to_matrix(query_table["vector"], n_dims),
                            k,
                        )
                    search.visit(decode_block(batch.slice(row_idx, 1), n_dims, bits))
            if search:
                hits = {
                    "query_id": np.repeat(search.query_ids, k),
                    "vec_id": search.ids.ravel(),
                    "score": search.scores.ravel(),
                }
                yield pa.record_batch(hits).filter(
                    pc.not_equal(hits["score"], NO_SCORE)
                )

        tiles = self._tiles(
            _resize_vectors(queries, n_dims), n_queries * (n_dims + 2 * k)
        )
        hits = tiles.mapInArrow(search_tile, "query_id long, vec_id long, score long")
        top_hits = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
        return top_hits.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    def _tiles(self, queries: DataFrame, n_query_values: int) -> DataFrame:
        """Build one partition per (query group, stripe) pair, with queries sorted before blocks."""
        min_splits = math.ceil(
            math.sqrt(queries.sparkSession.sparkContext.defaultParallelism)
        )
        n_groups = max(min_splits, math.ceil(n_query_values / QUERY_VALUES_PER_TASK))
        n_stripes = max(min_splits, math.ceil(self.blocks.count() / BLOCKS_PER_TASK))
        first_tile = pmod(F.hash("id", "vector"), lit(n_groups)) * n_stripes
        stripe = pmod(F.hash("block_no"), lit(n_stripes))
        group_tiles = sequence(first_tile, first_tile + n_stripes - 1)
        stripe_tiles = sequence(stripe, lit(n_groups * n_stripes - 1), lit(n_stripes))
        combined = queries.withColumn("tile", explode(group_tiles)).unionByName(
            self.blocks.withColumn("tile", explode(stripe_tiles)),
            allowMissingColumns=True,
        )
        return combined.repartitionById(
            n_groups * n_stripes, "tile"
        ).sortWithinPartitions("block_no")


def build_index(
    vectors: DataFrame,
    bits: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> VectorIndex:
    """Index integer vectors with ``2**bits`` cells per dimension, without a shuffle.

    Cell boundaries are computed per block, so no sampling is needed. Rows with a null id, vector
    or component are dropped. Shorter vectors are zero-padded. Duplicate rows are kept.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8")
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    _, n_dims, max_norm = _compute_vector_stats(valid_vectors)
    rows_per_block = min(
        MAX_ROWS_PER_BLOCK, max(16 * 2**bits, VALUES_PER_BLOCK // n_dims)
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_block):
                rows = batch.slice(start, rows_per_block)
                yield encode_block(
                    rows["id"].to_numpy(), to_matrix(rows["vector"], n_dims), bits
                )

    blocks = _resize_vectors(valid_vectors, n_dims).mapInArrow(
        encode_blocks, _BLOCK_SCHEMA
    )
    numbered_blocks = blocks.withColumn("block_no", monotonically_increasing_id())
    return VectorIndex(settle(numbered_blocks), n_dims, bits, max_norm)
