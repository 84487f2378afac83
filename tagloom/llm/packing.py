"""Best-fit packing of tokenized documents into training sequences (Ding et al., 2024).

Pieces of equal length are interchangeable, so best-fit decreasing runs on the length histogram,
whose size depends on the sequence length rather than the corpus size. Each piece is then assigned
a planned slot based on its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tagloom.llm.common import (
    settle,
    create_small_table,
    broadcast_token_encoder,
    select_doc_texts,
)
from tagloom.llm.kernels.arrays import (
    lengths_to_offsets,
    positions_in_row,
    row_numbers,
    rebatch_by_size,
    build_string_array,
)
from tagloom.session import get_shuffle_partitions

SEQUENCE_LENGTH = 2048
MAX_BROADCAST_RUNS = 1_000_000
MIN_RANK_SHARDS = 4096

_RUN_SCHEMA = (
    "length long, _first_rank long, _n_pieces long, "
    "_first_sequence long, _per_sequence long, _first_offset long"
)


class SlotRun(NamedTuple):
    """Slots in consecutive sequences for equal-length pieces with consecutive ranks."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same layout form one group. The plan size is bounded: each length adds at
    most three groups, and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths.
    """
    plan, n_sequences = [], 0
    groups: list[tuple[int, int, int]] = (
        []
    )  # free space, first sequence, number of sequences
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := n_pieces - rank:
            best_fit = bisect_left(groups, (length,))
            if best_fit < len(groups):
                free, first_seq, size = groups.pop(best_fit)
            else:
                free = capacity
                first_seq = n_sequences
                size = -(-remaining // (capacity // length))
                n_sequences += size
            per_seq = min(free // length, remaining)
            n_used = min(size, remaining // per_seq)
            plan.append(
                SlotRun(
                    length, rank, n_used * per_seq, first_seq, per_seq, capacity - free
                )
            )
            rank += n_used * per_seq
            insort(groups, (free - per_seq * length, first_seq, n_used))
            if n_used < size:
                insort(groups, (free, first_seq + n_used, size - n_used))
    return plan


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    plain_specials: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split only those that exceed ``capacity``.

    The result has ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian uint32). Every piece after a document's first has
    ``capacity`` tokens. An empty text yields only ``end_id``. Duplicate rows and null ids are
    processed normally. With ``plain_specials``, special token strings are encoded as plain text.
    """
    encoder = broadcast_token_encoder(docs.sparkSession, tokenizer_path, plain_specials)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            ids, offsets = encoder.value.encode(batch["text"], end_id)
            n_extra_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
            piece_offsets = lengths_to_offsets(n_extra_pieces + 1)
            doc_idx = row_numbers(piece_offsets)
            piece_idx = positions_in_row(piece_offsets)
            lengths = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
            boundaries = lengths_to_offsets(lengths)
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": boundaries[:-1] - offsets[doc_idx],
                "length": lengths,
                "ids": build_string_array(ids, boundaries, pa.binary()),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_doc_texts(docs, id_col, text_col).mapInArrow(
        tokenize_and_split, schema
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add ``_rank``, each piece's 0-based rank among pieces of the same length.

    Each length is sharded in proportion to its frequency, so full-length pieces do not skew a
    single task. There are at most ``capacity + n_shards`` shards to count and broadcast.
    """
    spark = pieces.sparkSession
    total = sum(histogram.values())
    n_shards = max(MIN_RANK_SHARDS, 4 * get_shuffle_partitions(spark))
    shard_counts = [
        (length, -(-count * n_shards // total)) for length, count in histogram.items()
    ]
    shard_counts = create_small_table(
        spark, shard_counts, "length long, _n_shards long"
    )
    sharded = pieces.join(broadcast(shard_counts), "length")
    sharded = sharded.withColumn("_shard", pmod("_hash", "_n_shards"))
    shard_offsets, running_counts = [], Counter()
    for length, shard, count in sorted(
        sharded.groupBy("length", "_shard").count().collect()
    ):
        shard_offsets.append((length, shard, running_counts[length]))
        running_counts[length] += count
    shard_offsets = create_small_table(
        spark, shard_offsets, "length long, _shard long, _before long"
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "_shard").orderBy("_hash")
    )
    return (
        sharded.withColumn("_number", row_number)
        .join(broadcast(shard_offsets), ["length", "_shard"])
        .withColumn("_rank", col("_before") + col("_number") - 1)
    )


def assign_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Existing columns with those two names are overwritten and all others are preserved. Every row,
    including duplicates, gets its own slot. Pieces of equal length are ranked by row hash.
    Sequences are numbered from 0 and filled contiguously from offset 0.
    """
    payload = pieces.drop("sequence_id", "offset")
    rows = payload.select(
        struct("*").alias("_row"),
        col("length").cast("long"),
        xxhash64("*").alias("_hash"),
    )
    rows = settle(rows)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = plan_slots(histogram, capacity)
    runs = create_small_table(pieces.sparkSession, plan, _RUN_SCHEMA)
    runs = broadcast(runs) if len(plan) <= MAX_BROADCAST_RUNS else runs
    slots = (
        _rank_within_length(rows, histogram)
        .join(runs, "length")
        .withColumn("_slot", col("_rank") - col("_first_rank"))
        .filter((col("_slot") >= 0) & (col("_slot") < col("_n_pieces")))
    )
    return slots.selectExpr(
        "_row.*",
        "_first_sequence + _slot DIV _per_sequence AS sequence_id",
        "_first_offset + _slot % _per_sequence * length AS offset",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and each piece's doc id and offset."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
