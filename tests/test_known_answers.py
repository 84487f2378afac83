"""Tests against hand-computed or published results. All texts are synthetic."""

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tagloom import schema
from tagloom.learning import calibration
from tagloom.learning.classifier import TextModel
from tagloom.learning.linear_model import LinearModel
from tagloom.operators import annotators, answers, audit, drift, explain, metrics
from tagloom.operators import reviews as review_measures
from tagloom.operators.features import TextFeaturizer
from tagloom.sources.csv import parse_records
from tests import by_hand
from tests.awkward import pack_labels
from tests.support import make_dataframe

LABELS = ["a", "b", "c"]
VERDICTS = "100:100 110:100 010:110 000:000 101:100 110:010".split()


def collect_sorted_rows(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=str)


@pytest.fixture(scope="module")
def reviews(spark):
    label_pairs = [
        [list(map(int, flags)) for flags in verdict.split(":")] for verdict in VERDICTS
    ]
    invalid_rows = [
        (7, None, [1, 0, 0]),
        (7, [1, 0], [1, 0, 0]),
        (7, [2, 0, 0], [1, 0, 0]),
    ]
    return make_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(label_pairs, 1)] + invalid_rows,
        schema.REVIEWS_SCHEMA,
    )


@pytest.fixture(scope="module")
def requests(spark):
    texts = ["rain", "rain", "wind", "", "rain wind", "sun", "wind wind sun", "rain"]
    rows = [
        (n, text, None, None, datetime(2025, 1, 1 + n // 4))
        for n, text in enumerate(texts, 1)
    ]
    return make_dataframe(spark, rows, schema.REQUESTS_SCHEMA)


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    """Build a model where "rain" has weight 2 for ``a``, and "wind" has 1 for ``a`` and 3 for ``b``."""
    weights = [
        (label, bucket, sign * weight)
        for label, word, weight in [
            ("a", "rain", 2),
            ("a", "wind", 1),
            ("b", "wind", 3),
        ]
        for bucket, sign in by_hand.vector(word, by_hand.Lexicon()).items()
    ]
    linear = LinearModel(
        LABELS,
        [-1.5, -1, -1],
        make_dataframe(spark, weights, schema.COEFFICIENTS_SCHEMA),
    )
    return TextModel(TextFeaturizer(ngram_max=1), linear)


@pytest.fixture(scope="module")
def stored(spark):
    rows = "rain:n:100 rain:n:000 wind:n:110 wind:r:010 :r:000".split()
    rows = [
        (n, text, None, genre, *map(int, flags))
        for n, (text, genre, flags) in enumerate(row.split(":") for row in rows)
    ]
    return make_dataframe(spark, rows, schema.build_wide_schema(LABELS))


def test_confusion_counts_and_standard_metrics(reviews):
    counts_df = review_measures.compute_review_confusion_counts(reviews, LABELS)
    expected = [("a", 3, 1, 1, 1), ("b", 2, 0, 1, 3), ("c", 0, 0, 1, 5)]
    assert collect_sorted_rows(counts_df.drop("n_exact")) == expected
    scores_df = metrics.scores(counts_df, metrics.STANDARD_SCORERS)
    assert collect_sorted_rows(scores_df) == [approx((1 / 3, 0.75, 0.625, 0.675))]
    assert collect_sorted_rows(
        review_measures.count_exact_matches(reviews, LABELS)
    ) == [approx((6, 3, 2, 1 / 3))]


def test_classification_report_for_never_predicted_label(reviews):
    report_df = metrics.build_classification_report(
        review_measures.compute_review_confusion_counts(reviews, LABELS)
    )
    assert collect_sorted_rows(report_df.where("category = 'c'").drop("category")) == [
        approx(("0", 5 / 6, 1, 10 / 11, 5)),
        ("1", None, 0, 0, 1),
        approx(("accuracy", None, None, 5 / 6, 6)),
        approx(("macro", 5 / 6, 1 / 2, 5 / 11, 6)),
        approx(("weighted", 5 / 6, 5 / 6, 25 / 33, 6)),
    ]


def test_daily_metrics_and_label_confusions(spark, reviews, requests):
    daily_df = review_measures.compute_daily_metrics(reviews, requests, LABELS)
    assert collect_sorted_rows(daily_df, "day", "n_rows", "recall") == [
        (date(2025, 1, 1), 3, 3 / 4),
        (date(2025, 1, 2), 3, 2 / 4),
    ]
    extended_reviews_df = reviews.union(
        make_dataframe(spark, [(9, [1, 0, 0], [0, 1, 1])], schema.REVIEWS_SCHEMA)
    )
    confusions_df = review_measures.count_label_confusions(extended_reviews_df, LABELS)
    assert collect_sorted_rows(confusions_df) == [
        ("a", "b", 1, 0.5),
        ("a", "c", 1, 0.5),
    ]


def test_top_contributing_terms_and_top_weighted_buckets(requests, stored, model):
    terms_df = explain.decisive_terms(requests.where("id IN (4, 5, 7)"), model)
    assert collect_sorted_rows(terms_df) == [
        (5, "a", 1, "rain", approx(2 / math.sqrt(2))),
        (5, "a", 2, "wind", approx(1 / math.sqrt(2))),
        (5, "b", 1, "wind", approx(3 / math.sqrt(2))),
        (7, "b", 1, "wind", approx(6 / math.sqrt(5))),
    ]
    top_buckets_df = explain.get_top_weighted_buckets(
        model.linear.coefficients, stored, model.featurizer, k=1
    )
    assert collect_sorted_rows(top_buckets_df, "category", "term", "effect") == [
        ("a", "rain", 2),
        ("b", "wind", 3),
    ]


def test_daily_label_drift_against_stored_messages(requests, stored, model):
    drift_df = (
        drift.compute_label_drift(requests, stored, model)
        .where("day = '2025-01-01'")
        .drop("day")
    )
    assert collect_sorted_rows(drift_df) == [
        approx(("a", 3, 2, 2 / 3, 2 / 5, 5 / 3)),
        approx(("b", 3, 1, 1 / 3, 2 / 5, 5 / 6)),
        ("c", 3, 0, 0, 0, None),
    ]


def test_unseen_lemma_rate(requests, stored, model):
    rates = (
        drift.compute_unseen_lemma_rate(requests, stored, model.featurizer)
        .orderBy("day")
        .collect()
    )
    assert [row[-1] for row in rates] == [0, approx(2 / 6), 0]


def test_review_queue_excludes_texts_reviewed_under_any_id(reviews, requests, model):
    queue_df = answers.select_most_uncertain(requests, reviews, model, n_labels=3)
    assert collect_sorted_rows(queue_df, "category", "id") == [
        ("a", 7),
        ("b", 7),
        ("c", 7),
    ]


def test_parses_raw_csv_records(spark):
    records = [
        '1,"a,""b""",NA',
        "x,a",
        "2,a,b,c,d",
        '3,a"b',
        "",
        "id,message,original,genre",
    ]
    parsed_df = parse_records(
        make_dataframe(spark, enumerate(records), schema.CSV_RECORDS_SCHEMA)
    )
    assert collect_sorted_rows(
        parsed_df, "record_id", "status", "id", "message", "original"
    ) == [
        (0, "ok", 1, 'a,"b"', None),
        (1, "bad_id", None, None, None),
        (2, "too_many_fields", None, None, None),
        (3, "bad_quoting", None, None, None),
    ]


def test_input_batch_audits(spark):
    message_rows = [(1, "x"), (1, "x"), (2, "y"), (None, "z")]
    messages_df = make_dataframe(
        spark, [(*row, None, None) for row in message_rows], schema.MESSAGES_SCHEMA
    )
    label_rows = [
        (1, "a-1;b-0"),
        (1, "a-2;b-0"),
        (1, "b-0;a-0"),
        (1, "a-1"),
        (3, "a-0;b-1"),
    ]
    labels_df = make_dataframe(spark, label_rows, schema.CATEGORIES_SCHEMA)
    assert collect_sorted_rows(
        audit.reconcile_row_counts(messages_df, labels_df, 2)
    ) == [(4, 5, 2, 1, 8, 2, 2, 4, 2, 1)]
    assert collect_sorted_rows(audit.find_label_conflicts(labels_df, 2)) == [
        (1, 0, 2, 1)
    ]
    duplicates_df = audit.find_duplicate_rows(messages_df, labels_df, 2)
    assert collect_sorted_rows(duplicates_df, "flags", "copies", "n_spellings") == [
        ("00", 2, 1),
        ("10", 4, 2),
    ]
    expected_unmatched = [
        ("message_categories", 3, 1),
        ("messages", 2, 1),
        ("messages", None, 1),
    ]
    assert (
        collect_sorted_rows(audit.find_unmatched_ids(messages_df, labels_df))
        == expected_unmatched
    )
    assert collect_sorted_rows(
        audit.count_label_name_matches(messages_df, labels_df, 2)
    ) == [(0, "a", 2, 1), (1, "b", 2, 1)]
    expected_mismatches = [(0, "b", "a", 1, 1, True), (1, "a", "b", 1, 1, True)]
    assert (
        collect_sorted_rows(audit.find_label_name_mismatches(messages_df, labels_df, 2))
        == expected_mismatches
    )
    expected_digit_counts = [
        (0, 0, 0, 2),
        (0, 1, 1, 1),
        (0, 2, 1, 1),
        (1, 0, 0, 3),
        (1, 1, 1, 1),
    ]
    assert (
        collect_sorted_rows(audit.count_label_digits(labels_df, 2))
        == expected_digit_counts
    )
    assert collect_sorted_rows(audit.find_invalid_strings(labels_df, 2)) == [
        (1, "a-1", "item_count", 1, None, 1)
    ]


def make_annotations(spark, votes):
    rows = [
        (message_id, annotator, datetime(2025, 1, day), pack_labels(flags))
        for message_id, annotator, day, flags in votes
    ]
    return make_dataframe(spark, rows, schema.ANNOTATIONS_SCHEMA)


def test_label_agreement_matches_krippendorff_two_observer_example(spark):
    # "Computing Krippendorff's Alpha-Reliability" (2011), example A, gives 0.095.
    observer_ratings = "0100000010", "1110010000"
    votes = [
        (n, annotator, 2, flag)
        for annotator, row in enumerate(observer_ratings)
        for n, flag in enumerate(row)
    ]
    ignored_votes = [
        *votes[:3],
        (2, 0, 1, "1"),
        (2, 0, 3, "x"),
        (2, None, 2, "1"),
        (77, 0, 2, "1"),
    ]
    [row] = annotators.label_agreement(
        make_annotations(spark, votes + ignored_votes), 1
    ).collect()
    assert row == (0, 10, 4, approx(0.095, abs=5e-4), approx(1 - 0.4 / 0.42))

    unanimous_votes = [(99, annotator, 2, "1") for annotator in range(1000)]
    [row] = annotators.label_agreement(
        make_annotations(spark, votes + unanimous_votes), 1
    ).collect()
    assert row.alpha > 0.7 and row.kappa == approx(1 - (4 / 11) / (2 * 4 / 11 * 7 / 11))


def test_scores_annotators_against_leave_one_out_majority(spark):
    votes = [
        (1, 1, 1, "10"),
        (1, 2, 1, "10"),
        (1, 3, 2, "01"),
        (1, 3, 1, "10"),
        (2, 4, 1, "11"),
    ]
    scores_df = annotators.annotator_scores(
        make_annotations(spark, [*votes, (2, 1, 1, "00")]), 2
    )
    assert collect_sorted_rows(scores_df) == [
        (1, 2, 1, 0, 0, 1, 1),
        (2, 1, 1, 0, 0, 1, 1),
        (3, 1, 1, 1, 1, 0, 0),
        (4, 1, 0, 0, 0, 0, None),
    ]


def test_calibration_with_separable_constant_and_missing_margins(
    requests, stored, model
):
    probabilities_df = calibration.predict_probabilities(
        requests, calibration.calibrate_model(model, stored)
    )
    rows = collect_sorted_rows(
        probabilities_df.where("id IN (1, 3) AND category != 'a'")
    )
    assert [row[2] for row in rows] == approx([1 / 5, 1 / 7, 3 / 4, 1 / 7])
    default_probabilities_df = calibration.predict_probabilities(
        requests, calibration.calibrate_model(model, stored.limit(0))
    )
    assert collect_sorted_rows(
        default_probabilities_df.select("probability").distinct()
    ) == [(0.5,)]
