"""Tests for language identification: forward algorithm vs. brute force, and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tagloom.llm import queries
from tagloom.llm.common import get_tokenizer_path
from tagloom.llm.kernels.lattice import Lattice, TextScorer
from tagloom.llm.language_id import fit_languages
from tagloom.llm.sentence_pieces import read_vocabulary
from tests.llm.corpus import (
    WORDS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, get_executed_plan, make_dataframe

LATTICE = Lattice(
    piece.encode() for piece in [" a", "ab", "ba", "aba", " ab", "é", "bé", "aaaa"]
)
LOG_PROBS = np.log(
    np.random.default_rng(0).dirichlet(np.ones(len(LATTICE.pieces)), 3).T
)
EXAMPLES = "text string, lang string, doc_id long"
OTHER_WORDS = ["улица", "город", "вода", "дом"]


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefixes = [
        (n, piece) for n, piece in enumerate(LATTICE.pieces) if word.startswith(piece)
    ]
    segmentations = [
        [n, *rest]
        for n, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]
    return segmentations if word else [[]]


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("abéü", min_size=1, max_size=7), min_size=1, max_size=4))
def test_likelihoods_and_expected_counts_sum_over_all_segmentations(words):
    log_likelihoods = LATTICE.log_likelihoods(pa.array(words), LOG_PROBS)
    expected = np.zeros(len(LOG_PROBS))
    for count, (word, word_log_likelihoods) in enumerate(
        zip(words, log_likelihoods), 1
    ):
        segmentations = enumerate_segmentations(f" {word}".encode())
        probs = np.exp(
            [LOG_PROBS[segmentation].sum(axis=0) for segmentation in segmentations]
        )
        assert word_log_likelihoods == pytest.approx(
            np.log(probs.sum(axis=0)), rel=1e-5
        )
        for segmentation, posterior in zip(
            segmentations, probs[:, 0] / probs[:, 0].sum()
        ):
            np.add.at(expected, segmentation, count * posterior)
    counts = LATTICE.expected_counts(
        pa.array(words), np.arange(len(words)) + 1, LOG_PROBS[:, 0]
    )
    assert counts == pytest.approx(expected, abs=1e-3)


def test_scoring_ignores_non_letters_and_does_not_truncate():
    texts = ["ab bé", "1. AB—BÉ!", "", "b" * 100_000, "b" * 100_001]
    scores = TextScorer(LATTICE, LOG_PROBS).log_likelihoods(pa.array(texts))
    assert scores[0] == pytest.approx(scores[1]) and not scores[2].any()
    assert scores[4] - scores[3] == pytest.approx(
        LOG_PROBS[LATTICE.pieces.index(b"b")], abs=0.2
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [(generate_text(30, n), "xa") for n in range(40)]
    examples += [(generate_text(30, n, OTHER_WORDS), "xb") for n in range(40)]
    examples += [
        (None, "xc"),
        ("unlabelled", None),
        ("unknown", "und"),
        ("", "xa"),
        ("", "xb"),
    ]
    train_df = make_dataframe(spark, examples, EXAMPLES).withColumn(
        "count", lit("clash")
    )
    pieces = read_vocabulary(get_tokenizer_path(queries.PIECE_MODEL)).ids
    return fit_languages(train_df, pieces, docs_per_language=20)


def test_predicts_every_edge_case_row_without_shuffle(spark, model):
    rows = make_edge_case_rows()
    predictions_df = model.predict(create_documents_df(spark, make_edge_case_rows()))
    assert model.languages == ["xa", "xb"]
    assert np.exp(model.log_probs).sum(axis=0) == pytest.approx(1, abs=1e-3)
    predictions = predictions_df.collect()
    assert Counter(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == Counter((doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_prediction_uses_full_text_of_long_documents(spark, model):
    rows = [
        (1, f"{generate_text(5000, 1)} {generate_text(40_000, 1, OTHER_WORDS)}"),
        (2, WORDS[3]),
    ]
    predictions = sorted(model.predict(create_documents_df(spark, rows)).collect())
    assert [row.lang_pred for row in predictions] == ["xb", "xa"]
    assert all(math.isclose(row.score, 1, abs_tol=0.01) for row in predictions)


def test_unseen_script_gets_known_language_with_near_zero_score(spark, model):
    (row,) = model.predict(
        create_documents_df(spark, [(1, "東京は今日も晴れています")])
    ).collect()
    assert row.lang_pred in model.languages and row.score < 0.01


def test_predicts_undetermined_without_training_data(spark, model):
    empty_model = fit_languages(make_dataframe(spark, [], EXAMPLES), ["a"])
    assert to_multiset(
        empty_model.predict(create_documents_df(spark, [(1, "words")]))
    ) == {(1, "und", 0.0): 1}
    assert model.predict(create_documents_df(spark, [])).collect() == []


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs_pdf = pd.read_parquet(f"{medium_data}/documents.parquet")
    result_pdf = docs_pdf.merge(
        queries.predicted_languages(spark, medium_data).toPandas()
    )
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert len(result_pdf) == len(docs_pdf) and 0.15 < result_pdf.held_out.mean() < 0.25
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.95
    docs_pdf.loc[result_pdf.held_out, "lang"] = "wrong"
    docs_pdf.to_parquet(tmp_path / "documents.parquet")
    rerun_pdf = docs_pdf.merge(
        queries.predicted_languages(spark, str(tmp_path)).toPandas()
    )
    assert rerun_pdf.lang_pred.equals(result_pdf.lang_pred)
