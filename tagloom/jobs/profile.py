"""Jobs that profile and export the stored wide table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.lengths import DEFAULT_BINS, LengthBins
from tagloom.operators import profile
from tagloom.operators.labelled import explode_labels
from tagloom.schema import get_label_columns
from tagloom.session import run_concurrently
from tagloom.sources import files, scratch
from tagloom.sources.tables import (
    check_no_path_overlap,
    read_table,
    read_texts,
    write_table,
)


def profile_table(
    spark: SparkSession,
    table_path: str,
    output_dir: str,
    top: int = profile.DEFAULT_TOP_K,
    bins: LengthBins = DEFAULT_BINS,
) -> dict[str, DataFrame]:
    """Write three summary tables under ``output_dir`` from one scan and return them by name."""
    df = read_texts(spark, table_path)
    labels = get_label_columns(df)
    with scratch.temporary_folder(spark, "profile") as temp_dir:
        counts_df = scratch.materialize(
            profile.count_labels_by_length(df, bins), temp_dir
        )
        summaries = {
            "top_labels": profile.get_top_labels(counts_df, labels, top),
            "length_histogram": profile.compute_length_histogram(counts_df, bins),
            "label_length_share": profile.compute_label_length_distribution(
                counts_df, labels, bins
            ),
        }
        output_paths = [files.join(output_dir, name) for name in summaries]
        check_no_path_overlap(spark, [table_path], output_paths)
        writes = [
            partial(write_table, *write_args)
            for write_args in zip(summaries.values(), output_paths)
        ]
        return dict(zip(summaries, run_concurrently(spark, writes)))


def export_by_label(
    spark: SparkSession, table_path: str, target_path: str
) -> DataFrame:
    """Write messages to ``category=<label>`` partitions, overwriting all existing partitions.

    Rebalancing coalesces a rare label into one file and splits a frequent one across many tasks.
    """
    check_no_path_overlap(spark, [table_path], [target_path])
    exploded_df = explode_labels(read_table(spark, table_path))
    written_df = write_table(
        exploded_df.hint("rebalance", "category"),
        target_path,
        partition_by=["category"],
    )
    return written_df.select(exploded_df.columns)
