"""Tests for approximation error bounds and for balanced, deterministic splits."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tagloom.plans import overview, text
from tagloom.schema import LABELS
from tests import by_hand


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_length_quantiles_are_within_error_bounds(spark, data_dir):
    messages_pdf = pd.read_parquet(f"{data_dir}/stored_messages.parquet")
    lengths = np.array(
        [len(by_hand.words(message)) for message in messages_pdf.message]
    )
    rows = overview.length_quantiles(spark, data_dir).collect()
    assert {row.category for row in rows} == {
        label for label in LABELS if messages_pdf[label].any()
    }
    for row in rows:
        label_lengths = lengths[messages_pdf[row.category] == 1]
        assert (row.n_rows, row.max_words) == (len(label_lengths), label_lengths.max())
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in label_lengths
            assert (
                (label_lengths < value).mean()
                <= quantile + 0.005
                <= (label_lengths <= value).mean() + 0.01
            )


def test_distinct_term_estimates_are_within_error_bounds(spark, data_dir):
    messages_pdf = pd.read_parquet(f"{data_dir}/stored_messages.parquet").assign(
        **{"(all)": 1}
    )
    lexicon = by_hand.Lexicon.read(data_dir)
    terms = messages_pdf.message.map(
        lambda message: by_hand.extract_terms(message, lexicon)
    )
    rows = text.distinct_terms_estimate(spark, data_dir).collect()
    assert sorted(row.category for row in rows) == sorted([*LABELS, "(all)"])
    for row in rows:
        label_terms = terms[messages_pdf[row.category] == 1]
        distinct_terms = set().union(*label_terms)
        assert row.n_rows == len(label_terms)
        assert row.all_terms == pytest.approx(len(distinct_terms), rel=0.05)
        assert row.single_terms == pytest.approx(
            sum(" " not in t for t in distinct_terms), rel=0.05
        )


def test_frequent_term_estimates_are_within_error_bounds(spark, data_dir):
    lexicon = by_hand.Lexicon.read(data_dir)
    messages = (
        pd.read_parquet(f"{data_dir}/incoming.parquet").drop_duplicates("id").message
    )
    counts = Counter(
        term for message in messages for term in by_hand.extract_terms(message, lexicon)
    )
    total = counts.total()
    rows = text.frequent_terms_estimate(spark, data_dir).collect()
    assert {row.term for row in rows} >= {
        term for term, n in counts.items() if n >= 0.001 * total
    }
    for row in rows:
        assert row.total == total
        assert counts[row.term] >= 0.0009 * total
        assert abs(row.estimate - counts[row.term]) <= 0.0001 * total


def assert_about_one_fifth_selected(is_selected: pd.Series) -> None:
    assert abs(is_selected.sum() - len(is_selected) / 5) <= 2 * math.sqrt(
        len(is_selected)
    )
