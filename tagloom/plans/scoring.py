"""Queries that score requests with the stored model, explain predictions and monitor drift."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.score import classify_requests, estimate_probabilities
from tagloom.operators import answers, drift, explain
from tagloom.operators.prepare import find_unlabelled_messages
from tagloom.plans.dataset import Dataset
from tagloom.sources.models import load_model, save_model


def classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every request, write the predictions with label names, and read them back."""
    dataset = Dataset(spark, data_dir)
    return classify_requests(
        spark, data_dir, dataset.path("incoming"), dataset.output("answers")
    )


def label_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each request's label probabilities from the stored model's calibrated margins."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.path("stored_messages"), data_dir, dataset.path("incoming")
    return estimate_probabilities(
        spark, *input_paths, dataset.output("model"), dataset.output("chances")
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored model as one artifact, reload it, and summarize it and its predictions."""
    dataset = Dataset(spark, data_dir)
    model_path = dataset.output("model")
    save_model(dataset.model(), model_path)
    return answers.model_summary(dataset.requests(), load_model(spark, model_path))


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin and prediction for every request and label."""
    dataset = Dataset(spark, data_dir)
    margins_df = answers.label_margins(dataset.requests(), dataset.model())
    return margins_df.select("id", "category", "margin", "prediction")


def named_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's predicted labels with their display names."""
    dataset = Dataset(spark, data_dir)
    return answers.predicted_labels(dataset.requests(), dataset.model())


def classify_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels for raw messages that have no valid labels."""
    dataset = Dataset(spark, data_dir)
    return answers.answer(
        find_unlabelled_messages(*dataset.raw_tables()), dataset.model()
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten unreviewed requests with the most uncertain predictions per label."""
    dataset = Dataset(spark, data_dir)
    return answers.select_most_uncertain(
        dataset.requests(), dataset.table("reviews"), dataset.model()
    )


def prediction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing terms for each request and predicted label."""
    dataset = Dataset(spark, data_dir)
    return explain.decisive_terms(dataset.requests(), dataset.model())


def model_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's top ten hash buckets by absolute weight, with their most frequent terms."""
    dataset = Dataset(spark, data_dir)
    return explain.get_top_weighted_buckets(
        dataset.table("coefficients"), dataset.texts(), dataset.featurizer()
    )


def daily_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's predicted label distribution with the stored label distribution."""
    dataset = Dataset(spark, data_dir)
    stored_df = dataset.table("stored_messages")
    return drift.compute_label_drift(
        dataset.requests("received_at"), stored_df, dataset.model()
    )


def unseen_lemma_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily out-of-vocabulary rate of incoming lemmas against the stored messages."""
    dataset = Dataset(spark, data_dir)
    return drift.compute_unseen_lemma_rate(
        dataset.requests("received_at"), dataset.texts(), dataset.featurizer()
    )
