"""Check the relational Stupid Backoff implementation against the recursive definition."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.kernels.ngrams import (
    split_into_runs,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)
from tagloom.llm.stupid_backoff import StupidBackoff
from tests.llm.corpus import (
    WORDS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_ngram_counts(words: tuple, order: int) -> Counter:
    spans = (
        (end - n, end)
        for end in range(1, len(words) + 1)
        for n in range(min(end, order) + 1)
    )
    return Counter(words[start:end] for start, end in spans)


def reference_scores(rows, order: int, corpus=None) -> list[tuple]:
    counts, scores = Counter(), []
    for _, text in rows if corpus is None else corpus:
        counts.update(reference_ngram_counts(tokenize_words(text), order))
    for doc_id, text in rows:
        words = tokenize_words(text)
        log_score = 0.0
        words_by_order = [0] * (order + 1)
        held_out = reference_ngram_counts(words, order) if corpus is None else Counter()
        for end in range(1, len(words) + 1):
            ngram = words[max(end - order, 0) : end]
            while ngram and counts[ngram] == held_out[ngram]:
                ngram, log_score = ngram[1:], log_score + math.log10(0.4)
            ngram_count, context_count = (
                counts[key] - held_out[key] for key in (ngram, ngram[:-1])
            )
            log_score += math.log10(
                ngram_count / context_count if ngram else 1 / (context_count + 1)
            )
            words_by_order[len(ngram)] += 1
        scores.append((doc_id, len(words), words_by_order, log_score))
    return scores


def assert_scores(actual, expected) -> None:
    actual = [
        (r.doc_id, r.n_words, r.words_by_order, r.log10_score) for r in actual.collect()
    ]
    actual, expected = (
        sorted(rows, key=lambda r: (str(r[:3]), r[3])) for rows in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values
    keys = sorted({*values, 5})
    assert unpack_sorted(pack_sorted(np.array(keys, np.uint64))).tolist() == keys


def test_keys_are_sharded_by_leading_bits():
    runs = split_into_runs(
        5, np.array([0, 1, 2**64 - 1], np.uint64), np.array([1, 2, 10**9]), 3
    )
    actual = [
        (run["shard"], unpack(run["counts"]).tolist()) for run in runs.to_pylist()
    ]
    assert actual == [(0, [1, 2]), (7, [10**9])]


def test_score_matches_hand_computed_result(spark):
    model = StupidBackoff()
    corpus = [(1, "the cat sat"), (2, "The cat ran, the dog sat")]
    counts = model.count(create_documents_df(spark, corpus))
    assert sorted(row["count"] for row in counts.rows(2).collect()) == [
        1,
        1,
        1,
        1,
        1,
        2,
    ]
    (row,) = model.score(
        create_documents_df(spark, [(3, "the cat sat dog sat on")]), counts
    ).collect()
    factors = [3 / 9, 2 / 3, 1 / 2, 0.4**2 * 1 / 9, 0.4 * 1 / 1, 0.4**3 * 1 / 10]
    assert row.log10_score == pytest.approx(math.log10(math.prod(factors)))
    assert row.perplexity == pytest.approx(math.prod(factors) ** (-1 / 6))
    assert row.words_by_order == [1, 2, 2, 1]


def test_scores_large_table_against_small_corpus_over_multiple_hops(spark):
    model = StupidBackoff(order=2, chunk_bytes=500, words_per_node=40, bits_per_hop=2)
    rows = [(n, generate_text(n, n, WORDS[:20])) for n in range(60)]
    result_df = model.score(
        create_documents_df(spark, rows),
        model.count(create_documents_df(spark, rows[10:25])),
    )
    assert_scores(result_df, reference_scores(rows, 2, rows[10:25]))


@pytest.mark.parametrize("bits_per_hop", [2, 9])
def test_leave_one_out_scores_match_reference_for_edge_cases_across_chunks_and_hops(
    spark, bits_per_hop
):
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(n, n, WORDS[:6])) for n in range(60)
    ]
    model = StupidBackoff(
        4, chunk_bytes=1500, words_per_node=3000, bits_per_hop=bits_per_hop
    )
    result_df = model.score(create_documents_df(spark, rows))
    assert_scores(result_df, reference_scores(rows, 4))
    assert result_df.where(
        "n_words = 0 AND (perplexity IS NOT NULL OR log10_score != 0)"
    ).isEmpty()


def test_handles_empty_input_and_empty_corpus(spark):
    model = StupidBackoff(order=1)
    rows = [(1, "all alone")]
    assert model.score(create_documents_df(spark, [])).collect() == []
    result_df = model.score(
        create_documents_df(spark, rows), model.count(create_documents_df(spark, []))
    )
    assert_scores(result_df, reference_scores(rows, 1, []))


def test_backoff_query_scores_every_document(spark, small_data):
    documents = pd.read_parquet(f"{small_data}/documents.parquet")
    rows = list(zip(documents.doc_id.tolist(), documents.text))
    assert_scores(queries.backoff_scores(spark, small_data), reference_scores(rows, 3))
