"""Jobs that clean a raw input batch and overwrite or upsert into the stored wide table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagloom import schema
from tagloom.operators import prepare
from tagloom.schema import InputError, conform_to_schema
from tagloom.session import run_concurrently
from tagloom.sources import csv, files, scratch
from tagloom.sources.tables import (
    check_no_path_overlap,
    location,
    read_table,
    write_table,
)
from tagloom.sources.upsert_table import UpsertTable

log = logging.getLogger(__name__)

FORMATS = ("csv", "parquet")


class EmptyBatchError(InputError):
    """Raised when a batch has no valid label string with the specified number of labels."""


@dataclass(frozen=True)
class Delivery:
    """Paths and read options for a batch of messages and their labels.

    ``messages`` requires the columns ``id`` and ``message``, and ``categories`` requires ``id`` and
    ``categories``, in any order. All other columns are passed through. Label names and count are
    inferred from the data unless specified. A malformed CSV record raises an error if ``strict``
    is set and is quarantined otherwise.
    """

    messages: str
    categories: str
    format: str = "csv"
    labels: Sequence[str] | None = None
    n_labels: int | None = None
    strict: bool = False

    def __post_init__(self):
        if self.format not in FORMATS:
            raise ValueError(f"format must be one of {FORMATS}, not {self.format!r}")


def _read_inputs(
    spark: SparkSession, delivery: Delivery
) -> tuple[list[DataFrame], DataFrame | None]:
    """Return both inputs and their malformed records. Invalid input fails before any write."""
    input_specs = [(delivery.messages, "message"), (delivery.categories, "categories")]
    if delivery.format == "parquet":
        return [
            conform_to_schema(
                read_table(spark, path),
                f"id BIGINT, {text_col} STRING",
                path,
                keep_others=True,
            )
            for path, text_col in input_specs
        ], None
    scans = [
        partial(csv.scan_csv, spark, path, ["id", text_col])
        for path, text_col in input_specs
    ]
    tables = run_concurrently(spark, scans)
    malformed_dfs = []
    for table, (path, _) in zip(tables, input_specs):
        if delivery.strict:
            csv.raise_on_malformed_records(table, path)
        malformed_dfs.append(table.unreadable.withColumn("input", lit(path)))
    return [table.rows for table in tables], DataFrame.union(*malformed_dfs)


def _resolve_label_names(
    delivery: Delivery, messages: DataFrame, categories: DataFrame, n_labels: int
) -> list[str]:
    labels = delivery.labels or prepare.discover_labels(messages, categories, n_labels)
    if not labels and delivery.n_labels not in (None, schema.N_LABELS):
        raise EmptyBatchError(f"no message has a valid string of {n_labels} labels")
    if not labels:
        log.warning("no message has a valid string of %d labels", n_labels)
        labels = schema.LABELS if n_labels == schema.N_LABELS else [""] * n_labels
    return prepare.resolve_label_column_names(
        labels, prepare.get_non_label_columns(messages, categories)
    )


def _clean_batch(
    spark: SparkSession, delivery: Delivery, quarantine_path: str
) -> DataFrame:
    """Write rejected and malformed records to quarantine, then return the batch's clean rows."""
    input_dfs, malformed_df = _read_inputs(spark, delivery)
    n_labels = len(delivery.labels or ()) or delivery.n_labels
    n_labels = n_labels or prepare.infer_label_count(input_dfs[1]) or schema.N_LABELS
    actions = [
        partial(_resolve_label_names, delivery, *input_dfs, n_labels),
        lambda: write_table(
            prepare.find_rejected_pairs(*input_dfs, n_labels), quarantine_path
        ),
    ]
    if malformed_df is not None:
        actions.append(
            partial(
                write_table,
                malformed_df,
                files.get_sibling_path(quarantine_path, "records"),
            )
        )
    labels, *_ = run_concurrently(spark, actions)
    log.info(
        "the delivery has %d labels; what was set aside is in %s*",
        n_labels,
        quarantine_path,
    )
    return prepare.build_clean_table(*input_dfs, labels)


def _quarantine(
    spark: SparkSession,
    input_paths: list[str],
    target_path: str,
    override_path: str | None,
) -> str:
    quarantine_path = override_path or files.get_sibling_path(target_path, "quarantine")
    check_no_path_overlap(
        spark,
        input_paths,
        [
            target_path,
            quarantine_path,
            files.get_sibling_path(quarantine_path, "records"),
        ],
    )
    return quarantine_path


def prepare_batch(
    spark: SparkSession,
    delivery: Delivery,
    target_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Overwrite the table at ``target_path`` with the clean rows of an input batch.

    Message-label pairs that cannot be decoded go to ``quarantine_path``, by default a sibling of
    the target, and malformed CSV records go to ``<quarantine_path>_records``. The existing table
    is left unchanged if the run fails on its input or during the write.
    """
    quarantine_path = _quarantine(
        spark, [delivery.messages, delivery.categories], target_path, quarantine_path
    )
    with scratch.scope(spark, "delivery"):
        return write_table(_clean_batch(spark, delivery, quarantine_path), target_path)


def upsert_batch(
    spark: SparkSession,
    delivery: Delivery,
    base_table_path: str,
    target_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Upsert a batch into ``target_path``, initializing it from ``base_table_path`` if needed.

    The batch's clean rows replace all existing rows with the same id; other rows are unchanged.
    A batch whose columns do not match the table's is rejected. The upsert is atomic.
    """
    input_paths = [delivery.messages, delivery.categories, base_table_path]
    quarantine_path = _quarantine(spark, input_paths, target_path, quarantine_path)
    if files.count_glob_matches(spark, location(spark, target_path), "*.parquet"):
        raise FileExistsError(
            f"{target_path} is a plain table; merge into a copy of it"
        )
    table = UpsertTable(spark, location(spark, target_path))
    with scratch.scope(spark, "delivery"):
        clean_df = _clean_batch(spark, delivery, quarantine_path)
        if not table.exists():
            log.info("starting %s as a copy of %s", target_path, base_table_path)
            table.replace(read_table(spark, base_table_path))
        table.upsert(clean_df, "id")
    return table.read()


def parse_raw_records(
    spark: SparkSession, records_path: str, quarantine_path: str
) -> DataFrame:
    """Parse a table of raw CSV records and quarantine the invalid ones with their raw text."""
    check_no_path_overlap(spark, [records_path], [quarantine_path])
    parsed_df = csv.parse_records(
        read_table(spark, records_path, schema.CSV_RECORDS_SCHEMA)
    )
    invalid_df = parsed_df.filter(col("status") != "ok").select(
        "record_id", "status", "raw_text"
    )
    write_table(invalid_df, quarantine_path)
    return parsed_df.drop("raw_text")
