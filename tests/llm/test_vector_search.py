"""Check that top-k search matches brute force while reading few exact vectors."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tagloom.llm import vector_search
from tagloom.llm.kernels.approximations import TopKSearch, decode_block
from tagloom.llm.vector_search import build_index, quantize
from tests.support import get_executed_plan, make_dataframe


def table(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["id", "score", "rank", "query_id", "tile"], lit("clash")
    )
    return make_dataframe(spark, rows, "vec_id long, vector array<long>").withColumns(
        conflicting_columns
    )


def brute_force_top_k(rows, queries, k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, v))), i) for i, v in rows if i != query_id
        ]
        neighbors += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize("bits, spread", [(1, 2), (3, 40), (8, 2**29)])
def test_search_matches_brute_force_with_ties_and_heavily_duplicated_vector(
    spark, monkeypatch, bits, spread
):
    monkeypatch.setattr(vector_search, "MAX_ROWS_PER_BLOCK", 37)
    rng = np.random.default_rng(bits)
    vectors = rng.integers(-spread, spread, (900, 7))
    vectors[::3] = spread
    rows = list(zip(rng.permutation(900).tolist(), vectors.tolist()))
    result_df = build_index(table(spark, rows), bits).top_k(
        table(spark, rows[:60]), k=20
    )
    assert sorted(result_df.collect()) == brute_force_top_k(rows, rows[:60], 20)
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Broadcast", "Cartesian")
    )


def test_score_bounds_prune_most_exact_vector_reads(spark):
    vectors = np.floor(8 * np.random.default_rng(0).normal(size=(4000, 64))).astype(int)
    index = build_index(table(spark, list(enumerate(vectors.tolist()))).coalesce(1))
    search = TopKSearch(np.arange(50), vectors[:50], 10)
    (batch,) = index.blocks.toArrow().to_batches()
    search.visit(decode_block(batch, index.n_dims, index.bits))
    scores = vectors[:50] @ vectors.T
    np.fill_diagonal(scores, -(10**9))
    assert (search.ids == np.argsort(-scores, kind="stable")[:, :10]).all()
    assert search.n_reads < 0.05 * scores.size


def test_search_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, [3]),
        (2, []),
        (3, [-1, -1]),
        (3, [-1, -1]),
        (-20, [0, 0]),
    ]
    vectors_df = table(spark, [*valid_rows, (4, None), (5, [1, None]), (None, [9, 9])])
    result_df = build_index(vectors_df).top_k(
        vectors_df.union(table(spark, [(9, [1, 1, 7])])), k=20
    )
    queries = [*dict(valid_rows).items(), (9, [1, 1, 7])]
    assert sorted(result_df.collect()) == brute_force_top_k(valid_rows, queries, 20)


def test_handles_empty_inputs_and_rejects_64_bit_score_overflow(spark):
    empty_df = table(spark, [])
    overflow_df = table(spark, [(1, [2**32]), (2, [2**32])])
    assert build_index(empty_df).top_k(overflow_df, 3).collect() == []
    index = build_index(overflow_df)
    assert index.top_k(empty_df, 3).collect() == []
    with pytest.raises(ValueError, match="64 bits"):
        index.top_k(overflow_df, 3)


def test_quantizes_only_finite_vectors(spark):
    vectors = [[0.5, -0.01, 0.0], [1.0, math.nan], [-math.inf], [None], None, []]
    quantized_df = make_dataframe(spark, zip(vectors), "x array<float>").select(
        quantize(col("x"), 64)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [32, -1, 0],
        None,
        None,
        None,
        None,
        [],
    ]
