"""Tests for query plan properties that affect performance on large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lpad,
    nullif,
    repeat,
    rint,
    spark_partition_id,
    split,
    when,
)

from tagloom.learning.classifier import TextModel
from tagloom.learning.linear_model import LinearModel
from tagloom.operators import answers, explain, prepare
from tagloom.operators.features import TextFeaturizer
from tagloom.operators.lemmas import Lexicon
from tagloom.operators.skew import find_hot_keys, salted_join, top_per_group
from tagloom.plans import overview, preparation, quality, scoring, text
from tagloom.plans.dataset import Dataset
from tagloom.session import overridden
from tests.support import assert_same_table, to_multiset, get_executed_plan

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_dataframe(spark, n_rows: int):
    join_key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id"))
    return spark.range(n_rows, numPartitions=16).select(
        join_key.alias("id"), col("id").alias("n")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "columns", [["id", "n"], ["id"]], ids=["distinct rows", "copies"]
)
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, how, columns):
    skewed_df = make_skewed_dataframe(spark, 6000).select(columns)
    right_df = spark.range(4000).select(
        (col("id") % 3000).alias("id"), col("id").alias("m")
    )
    with overridden(spark, NO_BROADCAST_CONF):
        joined_df = salted_join(skewed_df, right_df, "id", how, min_rows=100)
        assert to_multiset(joined_df) == to_multiset(
            skewed_df.join(right_df, "id", how)
        )
        key_partition_counts = to_multiset(joined_df.select("id", spark_partition_id()))
    hot_key_counts = [n for (key, _), n in key_partition_counts.items() if key == 0]
    assert max(hot_key_counts) < 0.6 * sum(hot_key_counts)


def test_hundreds_of_hot_keys_are_all_salted(spark):
    join_key = when(col("id") < 30_000, col("id") % 300).otherwise(col("id"))
    skewed_df = spark.range(33_000).select(join_key.alias("id"))
    right_df = spark.range(32_000)
    with overridden(spark, {"spark.sql.shuffle.partitions": "500"}):
        hot_keys = find_hot_keys(skewed_df, "id", min_rows=1).to_pydict()
        joined_df = salted_join(skewed_df, right_df, "id", min_rows=1)
    assert dict(zip(*hot_keys.values())) == dict.fromkeys(range(300), 4)
    assert to_multiset(joined_df) == to_multiset(skewed_df.join(right_df, "id"))


def test_id_with_many_distinct_label_sets_triggers_skew_join(spark):
    categories_col = array_join(split(lpad(F.bin("n"), 20, "0"), ""), ";").alias(
        "categories"
    )
    categories_df = make_skewed_dataframe(spark, 100_000).select("id", categories_col)
    text_columns = dict.fromkeys(
        ["message", "original", "genre"], col("id").cast("string")
    )
    messages_df = spark.range(20_000).withColumns(text_columns)
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with overridden(spark, NO_BROADCAST_CONF | small_partition_conf):
        clean_df = prepare.build_clean_table(
            messages_df, categories_df, [f"label{n}" for n in range(20)]
        )
        assert "skew=true" in get_executed_plan(clean_df)


def test_falls_back_to_joins_above_broadcast_limit(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    model = dataset.model()
    requests_df = dataset.table("incoming").select("id", "message")
    lexicon = model.featurizer.lexicon
    linear = model.linear
    oversized_model = TextModel(
        TextFeaturizer(Lexicon(lexicon.nouns, lexicon.exceptions, broadcast_limit=3)),
        LinearModel(
            linear.labels, linear.intercepts, linear.coefficients, broadcast_limit=3
        ),
    )
    join_margins_df = answers.label_margins(requests_df, oversized_model)
    assert "ArrowEvalPython" not in get_executed_plan(join_margins_df)
    assert_same_table(
        join_margins_df.toArrow(), answers.label_margins(requests_df, model).toArrow()
    )
    explanation_dfs = [
        explain.decisive_terms(dataset.requests(), text_model)
        for text_model in (oversized_model, model)
    ]
    assert_same_table(*(df.toArrow() for df in explanation_dfs))


@pytest.mark.parametrize(
    "query",
    [
        text.text_lemmatize,
        text.ngram_terms,
        text.hashed_features,
        text.hash_collisions,
        text.label_top_terms,
        text.distinct_terms_estimate,
        scoring.batch_predict,
        scoring.named_predictions,
        scoring.prediction_terms,
        scoring.model_top_terms,
        scoring.daily_label_drift,
        quality.model_comparison,
        quality.label_auc,
        quality.threshold_sweep,
        quality.worst_errors,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_single_arrow_udf_evaluation(spark, awkward_data, query):
    plan = get_executed_plan(query(spark, awkward_data))
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("step", [answers.answer, explain.decisive_terms])
def test_scoring_and_explaining_avoid_shuffles_and_joins(spark, awkward_data, step):
    dataset = Dataset(spark, awkward_data)
    assert not re.search(
        "Exchange|Join",
        get_executed_plan(step(dataset.table("incoming"), dataset.model())),
    )


def test_overview_avoids_python_udfs_and_scans_each_input_once(spark, awkward_data):
    plan = get_executed_plan(overview.raw_to_profile(spark, awkward_data))
    assert plan.count("FileScan") == 2
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (preparation.unmatched_ids, "id:bigint"),
        (overview.length_histogram, "message:string"),
        (text.text_tokenize, "id:bigint,message:string"),
    ],
)
def test_scans_prune_unused_columns(spark, awkward_data, query, columns):
    plan = get_executed_plan(query(spark, awkward_data))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {columns}


@pytest.mark.parametrize("query", [text.label_top_terms, quality.worst_errors])
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_data, query):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(query(spark, awkward_data))
    )


def test_review_queue_ranks_only_top_candidates(spark, awkward_data, monkeypatch):
    model = Dataset(spark, awkward_data).model()
    ranking_inputs = []
    message_col = concat_ws(
        " ", repeat(lit("water "), (col("id") % 5).cast("int")), "id"
    )
    requests_df = spark.range(3000).withColumns(
        {"id": nullif("id", lit(77)), "message": message_col}
    )
    reviews_df = spark.createDataFrame([], "id BIGINT, actual ARRAY<INT>")
    monkeypatch.setattr(
        answers,
        "top_per_group",
        lambda df, *args: ranking_inputs.append(df) or top_per_group(df, *args),
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        queue_rows = to_multiset(
            answers.select_most_uncertain(requests_df, reviews_df, model, k=2).drop(
                "n_requests"
            )
        )
    order_by = [rint(F.abs("margin") * 10**answers.MARGIN_DECIMALS), "id"]
    expected_df = top_per_group(
        answers.label_margins(requests_df, model), ["category"], order_by, 2
    )
    assert queue_rows == to_multiset(
        expected_df.select("category", "position", "id", "margin")
    )
    assert ranking_inputs[0].select("id").distinct().count() <= 8 * 2 * len(
        model.labels
    )
