"""Tests that large fits keep weights on the executors and match the results of small fits."""

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod
from tagloom.learning import linear_model
from tagloom.learning.training_set import training_set
from tagloom.operators import answers
from tagloom.operators.features import explode_vector
from tagloom.operators.labelled import to_label_array
from tagloom.plans.dataset import Dataset
from tagloom.schema import MESSAGE_COLUMNS
from tests.support import assert_same_table

LABELS = ["relevant", "aid_request", "fuel", "sea_ice"]


@pytest.fixture(scope="module")
def examples(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    labelled_df = to_label_array(dataset.texts(), LABELS).withColumn(
        "fold", pmod("id", lit(3))
    )
    return dataset.featurizer().transform(labelled_df)


@pytest.fixture(scope="module")
def training(examples):
    with training_set(examples, LABELS) as train_set:
        yield train_set


@pytest.fixture
def gathered(spark, monkeypatch) -> list[int]:
    """Record the row count of each DataFrame subsequently collected with ``toArrow``."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        row_counts.append(len(table))
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return row_counts


def test_collected_row_count_does_not_grow_with_folds(examples, gathered):
    with training_set(examples, LABELS) as train_set:
        summary = train_set.summary(1)
    assert max(gathered) <= train_set.n_used_buckets
    bucket_sums_df = (
        explode_vector(examples.filter("fold != 1")).groupBy("bucket_no").sum("value")
    )
    bucket_sums = dict(bucket_sums_df.collect())
    expected_means = [
        bucket_sums.get(bucket, 0) / summary.n_rows for bucket in train_set.buckets
    ]
    np.testing.assert_allclose(summary.means, [0, *expected_means], atol=1e-6)


def test_partition_count_is_capped_by_data_size_for_wide_gradients(spark, monkeypatch):
    monkeypatch.setattr("tagloom.learning.training_set.MIN_CELLS_PER_TASK", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 16)
    examples_df = spark.range(1300).selectExpr(
        "struct(array(int(id % 100)) AS buckets, array(1) AS counts, 1D AS norm) AS vector",
        "array(int(id % 2)) AS actual",
    )
    with training_set(examples_df, ["odd"]) as train_set:
        assert (train_set.n_columns, train_set.partitions) == (101, 3)


def test_large_model_scores_without_collecting_weights(
    spark, awkward_data, gathered, monkeypatch
):
    dataset = Dataset(spark, awkward_data)
    expected = answers.label_margins(dataset.requests(), dataset.model()).toArrow()
    monkeypatch.setattr(linear_model, "MAX_GATHERED_WEIGHTS", 0)
    model = dataset.model()
    gathered.clear()
    model.linear.preload()
    assert gathered == [
        model.linear.coefficients.select("bucket_no").distinct().count()
    ]
    assert_same_table(
        answers.label_margins(dataset.requests(), model).toArrow(), expected
    )
    paths = [row.path for row in model.linear.lookup.rows if row.path]
    model.linear.release()
    assert paths and not any(map(os.path.exists, paths))
