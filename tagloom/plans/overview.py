"""Profiling queries for the labelled messages."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagloom.jobs.profile import export_by_label, profile_table
from tagloom.operators import prepare, profile
from tagloom.plans.dataset import Dataset
from tagloom.schema import LABELS, get_label_columns


def _read_stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("stored_messages")


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three summary tables and union them, with each table's name in ``summary``."""
    dataset = Dataset(spark, data_dir)
    summaries = profile_table(
        spark, dataset.path("stored_messages"), dataset.output("profile")
    )
    summary_dfs = [
        df.withColumn("summary", lit(name)) for name, df in summaries.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs
    ).select(
        "summary",
        "position",
        "category",
        "word_count_bin",
        "count",
        "total_count",
        "percentage",
    )


def raw_to_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's message length distribution from the raw batch in a single plan."""
    clean_df = prepare.build_clean_table(*Dataset(spark, data_dir).raw_tables(), LABELS)
    return profile.compute_label_length_distribution(
        profile.count_labels_by_length(clean_df), LABELS
    )


def label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and share for each label."""
    return profile.compute_label_totals(_read_stored_messages(spark, data_dir))


def varying_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trainable labels: those with both positive and negative examples."""
    return profile.find_non_constant_labels(_read_stored_messages(spark, data_dir))


def top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent labels."""
    df = _read_stored_messages(spark, data_dir)
    return profile.get_top_labels(profile.count_table_labels(df), get_label_columns(df))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and share for each length bin."""
    return profile.compute_length_histogram(
        profile.count_labels_by_length(Dataset(spark, data_dir).texts())
    )


def label_length_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each label's messages in each length bin."""
    df = Dataset(spark, data_dir).texts()
    return profile.compute_label_length_distribution(
        profile.count_labels_by_length(df), get_label_columns(df)
    )


def messages_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages partitioned by label and read them back."""
    dataset = Dataset(spark, data_dir)
    return export_by_label(
        spark, dataset.path("stored_messages"), dataset.output("by_label")
    )


def genre_top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent labels for each genre."""
    return profile.get_top_labels_by_group(
        _read_stored_messages(spark, data_dir), "genre"
    )


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences for each label pair."""
    return profile.compute_label_cooccurrence(_read_stored_messages(spark, data_dir))


def label_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each label combination."""
    return profile.count_label_sets(_read_stored_messages(spark, data_dir))


def length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper percentiles of message length for each label."""
    return profile.compute_length_quantiles(Dataset(spark, data_dir).texts())
