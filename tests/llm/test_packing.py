"""Check that histogram-based packing matches best-fit decreasing and packs each token once."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tagloom.llm import queries
from tagloom.llm.common import get_tokenizer_path
from tagloom.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces,
    plan_slots,
)
from tagloom.llm.queries import BYTE_TOKENIZER
from tagloom.session import overridden
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.support import make_dataframe


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        if candidates := [level for level in fill_levels if level + length <= capacity]:
            fill_levels[fill_levels.index(max(candidates))] += length
        else:
            fill_levels.append(length)
    return sorted(fill_levels)


def get_contiguous_fill_levels(slots) -> list[int]:
    """Assert that (sequence, offset, length) slots are contiguous and return sorted fill levels."""
    fill_levels = defaultdict(int)
    for sequence, offset, length in sorted(slots):
        assert offset == fill_levels[sequence]
        fill_levels[sequence] += length
    assert sorted(fill_levels) == list(range(len(fill_levels)))
    return sorted(fill_levels.values())


def reference_pieces(ids: list[int], capacity: int) -> list[tuple[int, int, bytes]]:
    starts = sorted({0, *range(len(ids) - capacity, 0, -capacity)})
    parts = np.split(np.array(ids, "<u4"), starts[1:])
    return [(piece, starts[piece], part.tobytes()) for piece, part in enumerate(parts)]


@given(st.lists(st.integers(1, 24), max_size=120))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    plan = plan_slots(Counter(lengths), 24)
    slots = [
        (run.first_sequence + sequence, run.first_offset + pos * run.length, run.length)
        for run in plan
        for sequence, pos in (
            divmod(slot, run.per_sequence) for slot in range(run.n_pieces)
        )
    ]
    assert get_contiguous_fill_levels(slots) == reference_best_fit(lengths, 24)


def test_plan_stays_small_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    plan = plan_slots(dict(enumerate(counts, 1)), 2048)
    assert sum(run.n_pieces for run in plan) == sum(counts) and len(plan) < 10_000


def test_edge_case_rows_are_split_only_over_capacity_and_assembled_losslessly(
    spark, library_ids
):
    rows = make_edge_case_rows() + [(100 + n, " a" * n) for n in (62, 63, 64, 127, 128)]
    pieces_df = split_into_pieces(
        create_documents_df(spark, rows),
        get_tokenizer_path(BYTE_TOKENIZER),
        0,
        capacity=64,
    )
    assigned_df = assign_pieces(pieces_df, capacity=64)
    actual = assigned_df.collect()
    assert Counter(
        (row.doc_id, row.piece, row.start, row.ids) for row in actual
    ) == Counter(
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in reference_pieces([*library_ids(BYTE_TOKENIZER, text), 0], 64)
    )
    fill_levels = get_contiguous_fill_levels(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fill_levels == reference_best_fit([len(row.ids) // 4 for row in actual], 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(assigned_df).collect()
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == fill_levels
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in actual
    )


def test_skewed_length_is_ranked_across_partitions_and_columns_are_preserved(spark):
    length = when(col("id") % 2 == 0, 16).otherwise(col("id") % 15 + 1)
    conflicting_columns = dict.fromkeys(
        ["_rank", "_row", "_hash", "count", "offset"], lit("mine")
    )
    pieces_df = spark.range(20_000).withColumns(
        {"length": length, **conflicting_columns}
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = (
            assign_pieces(pieces_df, 16)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert (
        max(
            get_contiguous_fill_levels(
                zip(actual.sequence_id, actual.offset, actual.length)
            )
        )
        == 16
    )
    assert (
        sorted(actual.id) == list(range(20_000)) and (actual["_rank"] == "mine").all()
    )
    assert actual.task.value_counts().max() < 3500


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    pieces_df = split_into_pieces(
        create_documents_df(spark, []), get_tokenizer_path(BYTE_TOKENIZER), 0
    )
    assert assign_pieces(pieces_df).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        assign_pieces(
            make_dataframe(spark, [(0,), (9,), (None,), (8,)], "length int"), 8
        )


def test_packed_pieces_query_matches_library_token_ids(spark, small_data, library_ids):
    actual = queries.packed_pieces(spark, small_data).collect()
    assert sorted(row[:5] for row in actual) == sorted(
        (row.doc_id, piece, start, len(ids) // 4, zlib.crc32(ids))
        for row in pd.read_parquet(f"{small_data}/documents.parquet").itertuples()
        for piece, start, ids in reference_pieces(
            [*library_ids(BYTE_TOKENIZER, row.text), 0], 2048
        )
    )
    fill_levels = get_contiguous_fill_levels(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fill_levels == reference_best_fit([row.length for row in actual], 2048)
