"""Queries that evaluate served predictions against reviews and the stored model against labels."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.score import evaluate_model
from tagloom.jobs.train import calibrate_model
from tagloom.operators import evaluation, metrics, reviews
from tagloom.operators.labelled import fill_missing_labels
from tagloom.plans.dataset import Dataset
from tagloom.schema import LABELS


def _compute_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.compute_review_confusion_counts(
        Dataset(spark, data_dir).table("reviews"), LABELS
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives per label in the reviews."""
    return fill_missing_labels(
        _compute_review_counts(spark, data_dir).drop("n_exact"), LABELS
    )


def subset_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of reviewed predictions with every label correct."""
    return reviews.count_exact_matches(
        Dataset(spark, data_dir).table("reviews"), LABELS
    )


def weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support-weighted precision, recall and F1 for reviewed predictions."""
    scorers = {**metrics.STANDARD_SCORERS, "support": metrics.total_support}
    return metrics.scores(_compute_review_counts(spark, data_dir), scorers).drop(
        "accuracy"
    )


def label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classification report for reviewed predictions."""
    return metrics.build_classification_report(_compute_review_counts(spark, data_dir))


def label_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels wrongly predicted in place of each missed label in the reviews."""
    return reviews.count_label_confusions(
        Dataset(spark, data_dir).table("reviews"), LABELS
    )


def daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard metrics per day for reviewed predictions."""
    dataset = Dataset(spark, data_dir)
    return reviews.compute_daily_metrics(
        dataset.table("reviews"), dataset.table("incoming"), LABELS
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model with served predictions per label, using reviews as ground truth."""
    dataset = Dataset(spark, data_dir)
    reviews_df = dataset.table("reviews")
    requests_df = dataset.table("incoming")
    return evaluation.compare_with_served(
        reviews_df, requests_df, dataset.model(), LABELS
    )


def evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored model's classification report on the stored messages, and read it back."""
    dataset = Dataset(spark, data_dir)
    return evaluate_model(
        spark, data_dir, dataset.path("stored_messages"), dataset.output("report")
    )


def slice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's metrics by genre and by message length bin."""
    dataset = Dataset(spark, data_dir)
    return evaluation.slice_scores(dataset.texts(), dataset.model())


def label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's ROC AUC for each label."""
    dataset = Dataset(spark, data_dir)
    return evaluation.label_auc(dataset.texts(), dataset.model())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each label's errors at decision thresholds from -1 to 1."""
    dataset = Dataset(spark, data_dir)
    return evaluation.threshold_sweep(dataset.texts(), dataset.model())


def tuned_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored model with tuned thresholds and report the gain on held-out messages."""
    dataset = Dataset(spark, data_dir)
    return calibrate_model(
        spark, dataset.path("stored_messages"), data_dir, dataset.output("model")
    )


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's ten most confident misclassifications per label."""
    dataset = Dataset(spark, data_dir)
    return evaluation.worst_errors(dataset.texts(), dataset.model())
