"""Profiling summaries of a wide table: label frequency, co-occurrence and message length.

Each summary aggregates the label columns in wide format and unpivots afterwards, so only a few
rows per task are shuffled regardless of table size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    percentile_approx,
    posexplode,
    regexp_count,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tagloom.functions import flags
from tagloom.functions.lengths import DEFAULT_BINS, NO_BIN, LengthBins
from tagloom.functions.literals import array_of
from tagloom.functions.ratios import percentage
from tagloom.functions.text import word_count
from tagloom.operators.labelled import to_label_array
from tagloom.schema import get_label_columns

DEFAULT_TOP_K = 10
ALL_ROWS_LABEL = "(all)"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def count_labels(df: DataFrame, n_labels: int, *group_cols: Column | str) -> DataFrame:
    """Aggregate the ``actual`` flag array into ``n_rows`` and per-label ``counts`` for each group."""
    counts = flags.sum_per_label("actual", n_labels).alias("counts")
    return df.groupBy(*group_cols).agg(F.count("*").alias("n_rows"), counts)


def count_table_labels(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Apply ``count_labels`` to a wide table with one column per label."""
    return count_labels(to_label_array(df), len(get_label_columns(df)), *group_cols)


def _explode_label_counts(counts_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    long_df = counts_df.select(
        "*", posexplode("counts").alias("label_no", "count")
    ).drop("counts")
    return long_df.withColumn("category", flags.label_at(labels, col("label_no")))


def _rank_top_labels(counts_df: DataFrame, labels: Sequence[str], k: int) -> DataFrame:
    def sort_key(count: Column, index: Column) -> Column:
        return struct(
            (-count).alias("negated"), flags.label_at(labels, index).alias("category")
        )

    ranked = F.slice(sort_array(transform("counts", sort_key)), 1, k)
    return counts_df.select(
        "*", posexplode(ranked).alias("place", "entry")
    ).withColumns(
        {
            "position": col("place") + 1,
            "category": col("entry.category"),
            "count": -col("entry.negated"),
        }
    )


def compute_label_totals(df: DataFrame) -> DataFrame:
    """Return each label's row count and share of all rows."""
    long_df = _explode_label_counts(count_table_labels(df), get_label_columns(df))
    return long_df.select(
        "category", "count", try_divide("count", "n_rows").alias("share")
    )


def find_non_constant_labels(df: DataFrame) -> DataFrame:
    """Return the non-constant labels with their indices among all labels and within this subset."""
    non_constant_mask = transform(
        "counts", lambda n: ((n > 0) & (n < col("n_rows"))).cast("int")
    )
    category = flags.label_at(get_label_columns(df), col("label_no")).alias("category")
    return (
        count_table_labels(df)
        .select(
            posexplode(flags.positive_indices(non_constant_mask)).alias(
                "train_no", "label_no"
            )
        )
        .select(category, "label_no", "train_no")
    )


def get_non_constant_label_names(df: DataFrame) -> list[str]:
    """Return the names of the non-constant labels in column order."""
    non_constant = {row.category for row in find_non_constant_labels(df).collect()}
    return [label for label in get_label_columns(df) if label in non_constant]


def get_top_labels(
    counts_df: DataFrame, labels: Sequence[str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` labels across all ``count_table_labels`` groups, breaking ties by name."""
    totals_df = counts_df.agg(
        flags.sum_per_label("counts", len(labels)).alias("counts")
    )
    return _rank_top_labels(totals_df, labels, k).select(
        "position", "category", "count"
    )


def get_top_labels_by_group(
    df: DataFrame, group_col: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return up to ``k`` most frequent labels per group, with their share of the group's rows."""
    share = (col("count") / col("n_rows")).alias("share")
    return (
        _rank_top_labels(count_table_labels(df, group_col), get_label_columns(df), k)
        .filter(col("count") > 0)
        .select(group_col, "position", "category", "count", share)
    )


def count_labels_by_length(df: DataFrame, bins: LengthBins = DEFAULT_BINS) -> DataFrame:
    """Count labels per length bin (``bin_no``). All binned length summaries use this as input."""
    return count_table_labels(
        df, bins.number(word_count(col("message"))).alias("bin_no")
    )


def _fill_missing_bins(
    counts_df: DataFrame, n_labels: int, bins: LengthBins
) -> DataFrame:
    all_bins_df = counts_df.sparkSession.range(len(bins.names) + 1, numPartitions=1)
    zeros = array_repeat(lit(0).cast("bigint"), n_labels)
    return (
        all_bins_df.select(col("id").cast("int").alias("bin_no"))
        .join(broadcast(counts_df), "bin_no", "left")
        .select(
            "bin_no",
            bins.name(col("bin_no")).alias("word_count_bin"),
            zeroifnull("n_rows").alias("n_rows"),
            coalesce("counts", zeros).alias("counts"),
        )
    )


def compute_length_histogram(
    counts_df: DataFrame, bins: LengthBins = DEFAULT_BINS
) -> DataFrame:
    """Compute each bin's row count and share of all binned rows from ``count_labels_by_length``."""
    return (
        _fill_missing_bins(counts_df, 0, bins)
        .filter(col("bin_no") != NO_BIN)
        .agg(
            collect_list(struct("bin_no", "word_count_bin", "n_rows")).alias("bins"),
            F.sum("n_rows").alias("total"),
        )
        .select(inline("bins"), "total")
        .select(
            "word_count_bin",
            col("bin_no").alias("position"),
            col("n_rows").alias("count"),
            try_divide("n_rows", "total").alias("share"),
        )
    )


def compute_label_length_distribution(
    counts_df: DataFrame, labels: Sequence[str], bins: LengthBins = DEFAULT_BINS
) -> DataFrame:
    """Compute the percentage of each label's messages per bin from ``count_labels_by_length``.

    ``position`` is the chart sort order: label name ascending, then message length descending.
    """
    alphabetical_rank = array_position(array_of(sorted(labels)), col("category"))
    position = alphabetical_rank * len(bins.names) - col("bin_no") + 1
    return (
        _explode_label_counts(_fill_missing_bins(counts_df, len(labels), bins), labels)
        .filter(col("bin_no") != NO_BIN)
        .withColumn("total_count", F.sum("count").over(Window.partitionBy("category")))
        .select(
            "category",
            "word_count_bin",
            "count",
            "total_count",
            percentage(col("count"), col("total_count")).alias("percentage"),
            position.cast("int").alias("position"),
        )
    )


def build_label_length_grid(
    counts_df: DataFrame, labels: Sequence[str], bins: LengthBins = DEFAULT_BINS
) -> DataFrame:
    """Expand ``count_labels_by_length`` to every label-bin pair, including ``(all)`` and ``none``."""
    with_total_df = _fill_missing_bins(counts_df, len(labels), bins).withColumn(
        "counts", array_append("counts", col("n_rows"))
    )
    return _explode_label_counts(with_total_df, [*labels, ALL_ROWS_LABEL]).select(
        "category",
        coalesce("word_count_bin", lit("none")).alias("word_count_bin"),
        "count",
    )


def compute_length_quantiles(
    df: DataFrame, quantiles: Mapping[str, float] = QUANTILES, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate word count quantiles and the exact maximum for each observed label."""
    approx_quantiles = percentile_approx(
        "words", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        to_label_array(df)
        .select("actual", word_count(col("message")).alias("words"))
        .select("words", posexplode("actual").alias("label_no", "flag"))
        .filter(col("flag") == 1)
        .groupBy("label_no")
        .agg(
            F.count("*").alias("n_rows"),
            approx_quantiles.alias("at"),
            F.max("words").alias("max_words"),
        )
        .select(
            flags.label_at(get_label_columns(df), col("label_no")).alias("category"),
            "n_rows",
            *[col("at")[index].alias(name) for index, name in enumerate(quantiles)],
            "max_words",
        )
    )


def compute_label_cooccurrence(df: DataFrame) -> DataFrame:
    """Compute individual counts, the co-occurrence count and Jaccard similarity per label pair."""
    labels = get_label_columns(df)
    a = col("a")
    b = col("b")
    count_both = col("count_both")
    positives_df = (
        to_label_array(df)
        .select("actual", posexplode("actual").alias("a", "flag"))
        .filter(col("flag") == 1)
    )
    label_indices_df = df.sparkSession.range(len(labels), numPartitions=1)
    zeros = array_repeat(lit(0).cast("bigint"), len(labels))
    diagonal_count = F.max(when(a == b, count_both))
    return (
        label_indices_df.select(col("id").cast("int").alias("a"))
        .join(broadcast(count_labels(positives_df, len(labels), "a")), "a", "left")
        .select(a, posexplode(coalesce("counts", zeros)).alias("b", "count_both"))
        .withColumn("count_a", diagonal_count.over(Window.partitionBy(a)))
        .withColumn("count_b", diagonal_count.over(Window.partitionBy(b)))
        .filter(a < b)
        .select(
            flags.label_at(labels, a).alias("category_a"),
            flags.label_at(labels, b).alias("category_b"),
            "count_a",
            "count_b",
            count_both,
            try_divide(count_both, col("count_a") + col("count_b") - count_both).alias(
                "overlap"
            ),
        )
    )


def count_label_sets(df: DataFrame) -> DataFrame:
    """Return the row count and share of each observed label combination."""
    actual = flags.from_digits(col("flags"))
    return (
        to_label_array(df)
        .groupBy(flags.to_digits(col("actual")).alias("flags"))
        .count()
        .select(
            "flags",
            flags.positive_label_names(actual, get_label_columns(df)).alias("positive"),
            regexp_count("flags", lit("1")).alias("n_labels"),
            "count",
            (col("count") / df.agg(F.count("*")).scalar()).alias("share"),
        )
    )
