"""Tests for saving and loading models."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error, split

from tagloom import schema
from tagloom.functions.text import unicode_words
from tagloom.learning.classifier import TextModel
from tagloom.learning.linear_model import LinearModel
from tagloom.learning.settings import SvmSettings
from tagloom.operators.answers import label_margins
from tagloom.operators.features import TextFeaturizer
from tagloom.plans.dataset import Dataset
from tagloom.sources.models import ModelError, load_model, save_model
from tests.support import to_multiset, make_dataframe


def make_tiny_model(spark, tokenizer) -> TextModel:
    weights_df = make_dataframe(
        spark, [("a", n, n + 0.5) for n in range(5)], schema.COEFFICIENTS_SCHEMA
    )
    featurizer = TextFeaturizer(
        tokenizer=tokenizer, ngram_max=1, width=5, text_column="text"
    )
    return TextModel(
        featurizer,
        LinearModel(["b", "a"], [1, -0.25], weights_df),
        SvmSettings(3, "l1"),
    )


def test_loaded_model_can_be_saved_to_same_path(spark, awkward_data, tmp_path):
    dataset = Dataset(spark, awkward_data)
    model_path = str(tmp_path)
    save_model(make_tiny_model(spark, unicode_words), model_path)
    save_model(dataset.model(), model_path)
    assert save_model(load_model(spark, model_path), model_path) == 3
    loaded_model = load_model(spark, model_path)
    assert to_multiset(loaded_model.linear.label_table()) == to_multiset(
        dataset.table("intercepts")
    )
    requests_df = dataset.requests()
    assert to_multiset(label_margins(requests_df, loaded_model)) == to_multiset(
        label_margins(requests_df, dataset.model())
    )


def test_round_trip_preserves_text_settings(spark, awkward_data, tmp_path):
    documents_df = Dataset(spark, awkward_data).table("documents")
    model = make_tiny_model(spark, unicode_words)
    save_model(model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    assert loaded_model.settings == model.settings
    assert to_multiset(label_margins(documents_df, loaded_model)) == to_multiset(
        label_margins(documents_df, model)
    )


def test_custom_tokenizer_must_be_passed_on_load(spark, tmp_path):
    def split_on_commas(text):
        return split(text, ",")

    save_model(make_tiny_model(spark, split_on_commas), str(tmp_path))
    with pytest.raises(ModelError, match="tokenizer"):
        load_model(spark, str(tmp_path))
    df = make_dataframe(spark, [(None,)], "text STRING")
    assert load_model(spark, str(tmp_path), split_on_commas).transform(
        df
    ).first().predicted == [1, 0]


def test_failed_save_preserves_previous_model(spark, tmp_path):
    model = make_tiny_model(spark, unicode_words)
    save_model(model, str(tmp_path))
    failing_df = spark.range(1).select(raise_error("stopped").cast("int"))
    with pytest.raises(Exception, match="stopped"):
        save_model(
            TextModel(model.featurizer, model.linear, search_results=failing_df),
            str(tmp_path),
        )
    assert load_model(spark, str(tmp_path)).settings == model.settings


def test_rejects_missing_and_incomplete_models(spark, awkward_data, tmp_path):
    with pytest.raises(ModelError, match="no complete model"):
        load_model(spark, f"{tmp_path}/nowhere")
    shutil.copy(f"{awkward_data}/coefficients.parquet", tmp_path)
    with pytest.raises(ModelError, match="lacks intercepts, nouns"):
        load_model(spark, str(tmp_path))
    save_model(make_tiny_model(spark, unicode_words), str(tmp_path))
    next(tmp_path.glob("version-*/coefficients.parquet/part-*")).write_bytes(b"")
    with pytest.raises(ModelError, match="coefficients is not as saved"):
        load_model(spark, str(tmp_path))


@pytest.mark.parametrize("table", ["coefficients", "intercepts", "noun_exceptions"])
def test_rejects_unversioned_model_with_missing_column(
    spark, awkward_data, tmp_path, table
):
    model_dir = shutil.copytree(awkward_data, tmp_path / "model")
    incomplete_table = pq.read_table(f"{awkward_data}/{table}.parquet").remove_column(2)
    pq.write_table(incomplete_table, model_dir / f"{table}.parquet")
    with pytest.raises(ModelError, match="lacks the columns"):
        load_model(spark, str(model_dir))
