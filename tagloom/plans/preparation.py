"""Queries that prepare or audit a raw input batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagloom import schema
from tagloom.jobs.prepare import (
    Delivery,
    upsert_batch,
    prepare_batch,
    parse_raw_records,
)
from tagloom.operators import annotators, audit, prepare
from tagloom.plans.dataset import Dataset
from tagloom.session import run_concurrently
from tagloom.sources.csv import write_csv
from tagloom.sources.tables import write_table


def prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables to CSV, run the prepare job on them and read back its output.

    The job infers label names from the data; the returned DataFrame uses the standard names.
    """
    dataset = Dataset(spark, data_dir)
    csv_paths = [dataset.output("messages"), dataset.output("categories")]
    output_path = dataset.output("clean")
    raw_dfs = [dataset.texts("messages"), dataset.texts("message_categories")]
    run_concurrently(
        spark, [partial(write_csv, *args) for args in zip(raw_dfs, csv_paths)]
    )
    clean_df = prepare_batch(
        spark, Delivery(*csv_paths, n_labels=schema.N_LABELS), output_path
    )
    return clean_df.toDF(*schema.MESSAGE_COLUMNS, *schema.LABELS)


def prepare_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw batch into a copy of the stored table and return the result."""
    dataset = Dataset(spark, data_dir)
    stored_path = dataset.path("stored_messages")
    return upsert_batch(
        spark, dataset.delivery(), stored_path, dataset.output("merged")
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV records into typed columns with a status, quarantining invalid records."""
    dataset = Dataset(spark, data_dir)
    return parse_raw_records(
        spark, dataset.path("message_csv"), dataset.output("quarantine")
    )


def message_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw message to every packed label string with the same id."""
    return prepare.join_labels(*Dataset(spark, data_dir).raw_tables())


def label_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label names inferred from the batch and the number of rows matching each."""
    return audit.count_label_name_matches(*Dataset(spark, data_dir).raw_tables())


def label_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unparseable packed label strings to a quarantine table with the rejection reason."""
    dataset = Dataset(spark, data_dir)
    invalid_df = audit.find_invalid_strings(dataset.table("message_categories"))
    return write_table(invalid_df, dataset.output("quarantine"))


def label_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw digit values for each label in the batch."""
    return audit.count_label_digits(
        Dataset(spark, data_dir).table("message_categories")
    )


def label_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label names that differ from the expected name at their position."""
    return audit.find_label_name_mismatches(*Dataset(spark, data_dir).raw_tables())


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages without labels and labels without a message."""
    return audit.find_unmatched_ids(*Dataset(spark, data_dir).raw_tables())


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows that are deduplicated during preparation."""
    return audit.find_duplicate_rows(*Dataset(spark, data_dir).raw_tables())


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message-label pairs with conflicting values across label rows."""
    return audit.find_label_conflicts(
        Dataset(spark, data_dir).table("message_categories")
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-annotator agreement per label, which limits achievable model performance."""
    return annotators.label_agreement(Dataset(spark, data_dir).table("annotations"))


def annotator_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each annotator against the other annotators' majority vote on the same messages."""
    return annotators.annotator_scores(Dataset(spark, data_dir).table("annotations"))


def prepare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts to account for every row in the input batch."""
    return audit.reconcile_row_counts(*Dataset(spark, data_dir).raw_tables())
