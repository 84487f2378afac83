"""Drift monitoring for incoming requests, relative to the model's training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode_outer,
    lit,
    posexplode,
    posexplode_outer,
    to_date,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tagloom.functions import flags
from tagloom.learning.classifier import TextModel
from tagloom.operators.evaluation import shared_labels
from tagloom.operators.features import TextFeaturizer
from tagloom.operators.labelled import to_label_array
from tagloom.operators.profile import count_labels


def _received_date() -> Column:
    return to_date("received_at").alias("day")


def compute_label_drift(
    requests: DataFrame, baseline: DataFrame, model: TextModel
) -> DataFrame:
    """Compare each label's daily predicted share of requests with its share of the baseline."""
    labels = shared_labels(baseline, model)
    label_index = col("place")
    shares = transform("counts", lambda count: try_divide(count, "n_rows"))
    baseline_shares = (
        count_labels(to_label_array(baseline, labels), len(labels))
        .select(shares)
        .scalar()
    )
    predicted = flags.align_to_labels("predicted", model.labels, labels)
    return (
        model.transform(requests)
        .select(_received_date(), predicted.alias("predicted"))
        .groupBy("day")
        .agg(
            F.count("*").alias("n_requests"),
            flags.sum_per_label("predicted", len(labels)).alias("counts"),
        )
        .select("day", "n_requests", posexplode("counts").alias("place", "n_predicted"))
        .select(
            "day",
            flags.label_at(labels, label_index).alias("category"),
            "n_requests",
            "n_predicted",
            (col("n_predicted") / col("n_requests")).alias("share"),
            baseline_shares[label_index].alias("stored_share"),
        )
        .withColumn("ratio", try_divide("share", "stored_share"))
    )


def compute_unseen_lemma_rate(
    requests: DataFrame, baseline: DataFrame, featurizer: TextFeaturizer
) -> DataFrame:
    """Compute the daily out-of-vocabulary rate of request lemmas against the baseline messages."""
    vocabulary = (
        featurizer.add_lemmas(baseline)
        .select(explode_outer("lemmas").alias("lemma"))
        .distinct()
    )
    daily_counts = (
        featurizer.add_lemmas(requests)
        .select(_received_date(), posexplode_outer("lemmas").alias("place", "lemma"))
        .groupBy("day", "lemma")
        .agg(
            F.count("lemma").alias("uses"),
            count_if(zeroifnull("place") == 0).alias("opens"),
        )
    )
    is_unseen = col("lemma").isNotNull() & col("known").isNull()
    return (
        daily_counts.join(vocabulary.withColumn("known", lit(True)), "lemma", "left")
        .groupBy("day")
        .agg(
            F.sum("opens").alias("n_requests"),
            F.sum("uses").alias("n_words"),
            F.sum(when(is_unseen, col("uses")).otherwise(0)).alias("n_unseen"),
            count_if(is_unseen).alias("n_unseen_lemmas"),
        )
        .withColumn("unseen_share", try_divide("n_unseen", "n_words"))
    )
