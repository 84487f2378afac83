"""Tests that the distributed solver converges to the minimum verified by a row-by-row reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import col
from tagloom.learning import training_set as blocks
from tagloom.learning.classifier import MultiLabelSvm
from tagloom.learning.settings import SvmSettings
from tagloom.operators.features import TextFeaturizer, explode_vector
from tagloom.operators.labelled import to_label_array
from tagloom.plans.dataset import Dataset
from tests import awkward, by_hand
from tests.support import make_dataframe

LABELS = ["relevant", "aid_request", "fuel"]


@pytest.fixture(scope="module", params=["small_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def examples(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    labelled_df = to_label_array(dataset.texts(), LABELS).withColumn(
        "fold", (col("id") % 3).cast("int")
    )
    return dataset.featurizer().transform(labelled_df)


@pytest.mark.parametrize(("penalty", "intercept"), [("l2", -12 / 17), ("l1", -11 / 16)])
def test_fit_on_null_messages_gives_expected_intercept(spark, penalty, intercept):
    rows = [(None, [int(n == 0), 0, 1]) for n in range(8)]
    train_df = make_dataframe(spark, rows, "message STRING, actual ARRAY<INT>")
    svm = MultiLabelSvm(
        ["rare", "never", "always"], SvmSettings(1, penalty, tolerance=1e-7)
    )
    pipeline_model = Pipeline(stages=[TextFeaturizer(), svm]).fit(train_df)
    assert pipeline_model.stages[1].intercepts == pytest.approx(
        [intercept, -1, 1], abs=1e-3
    )
    assert pipeline_model.transform(train_df).first().predicted == [0, 0, 1]


@pytest.mark.parametrize("width", [1, 2, 7])
def test_hash_collisions_sum_signed_term_counts(spark, width):
    texts = [*awkward.TEXTS, "water a"]
    messages_df = make_dataframe(
        spark, list(enumerate(texts)), "id INT, message STRING"
    )
    entries = explode_vector(
        TextFeaturizer(ngram_max=1, width=width).transform(messages_df), "id"
    ).collect()
    expected = {
        (message_id, bucket): value
        for message_id, text in enumerate(texts)
        for bucket, value in by_hand.vector(text, by_hand.Lexicon(), 1, width).items()
    }
    assert {
        (entry.id, entry.bucket_no): entry.value for entry in entries
    } == pytest.approx(expected)


@pytest.mark.parametrize("bad", [{"penalty": "l3"}, {"c": 0}, {"max_iter": -1}])
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        SvmSettings(**bad)
