"""Data quality reports on the rows that preparation rejects, modifies and deduplicates.

None of the reports materializes the raw join. Each side is aggregated separately and the counts
are multiplied, so a heavily duplicated id costs no more than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    posexplode,
    split,
    when,
    zeroifnull,
)

from tagloom.functions import flags, packed
from tagloom.functions.literals import array_of
from tagloom.operators.prepare import (
    clean_messages,
    deduplicate_with_counts,
    decode_label_rows,
    discover_labels,
    find_invalid_rows,
    filter_valid_rows,
)
from tagloom.schema import MESSAGE_COLUMNS, N_LABELS


def find_invalid_strings(categories: DataFrame, n_labels: int = N_LABELS) -> DataFrame:
    """Return each distinct id and packed string that cannot be decoded, with the reason."""
    return deduplicate_with_counts(find_invalid_rows(categories, n_labels))


def _extract_label_names(categories: DataFrame, n_labels: int) -> DataFrame:
    names = packed.names(col("categories")).alias("names")
    return filter_valid_rows(categories, n_labels).select("id", names)


def _explode_label_names() -> Column:
    return posexplode(split("names", packed.SEPARATOR)).alias("label_no", "found")


def count_label_name_matches(
    messages: DataFrame, categories: DataFrame, n_labels: int = N_LABELS
) -> DataFrame:
    """Count name matches and mismatches per discovered label, over label rows with a message."""
    expected_labels = discover_labels(messages, categories, n_labels)
    is_match = col("found") == col("category")
    return (
        deduplicate_with_counts(_extract_label_names(categories, n_labels))
        .join(messages.select("id").distinct(), "id", "left_semi")
        .groupBy("names")
        .agg(F.sum("copies").alias("copies"))
        .select("copies", _explode_label_names())
        .withColumn("category", flags.label_at(expected_labels, col("label_no")))
        .groupBy("label_no", "category")
        .agg(
            F.sum(when(is_match, col("copies")).otherwise(0)).alias("n_agreeing"),
            F.sum(when(~is_match, col("copies")).otherwise(0)).alias("n_differing"),
        )
    )


def find_label_name_mismatches(
    messages: DataFrame, categories: DataFrame, n_labels: int = N_LABELS
) -> DataFrame:
    """Find item names that differ from the discovered labels, which positional decoding ignores.

    ``moved`` marks a name that is expected at another position, which suggests swapped items.
    """
    labels = discover_labels(messages, categories, n_labels)
    is_mismatch = (
        col("names") != packed.SEPARATOR.join(labels) if labels else lit(False)
    )
    return (
        _extract_label_names(categories, n_labels)
        .filter(is_mismatch)
        .select("id", _explode_label_names())
        .withColumn("expected", flags.label_at(labels, col("label_no")))
        .filter(col("found") != col("expected"))
        .groupBy("label_no", "found", "expected")
        .agg(count("*").alias("n_rows"), count_distinct("id").alias("n_ids"))
        .withColumn("moved", array_contains(array_of(labels), col("found")))
    )


def count_label_digits(categories: DataFrame, n_labels: int = N_LABELS) -> DataFrame:
    """Count the occurrences of each digit per label, with the flag that the digit is clamped to."""
    digits = flags.from_digits(packed.decode_digits(col("categories")))
    return (
        filter_valid_rows(categories, n_labels)
        .select(posexplode(digits).alias("label_no", "digit"))
        .groupBy("label_no", "digit")
        .count()
        .select("label_no", "digit", least("digit", lit(1)).alias("flag"), "count")
    )


def find_unmatched_ids(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the ids present in only one table, with their row counts. Null ids never match."""
    is_message = col("is_message")
    counts = (
        messages.select("id", lit(True).alias("is_message"))
        .union(categories.select("id", lit(False)))
        .groupBy("id")
        .agg(
            count_if(is_message).alias("messages"),
            count_if(~is_message).alias("message_categories"),
        )
    )
    return (
        counts.filter(
            col("id").isNull() | (least("messages", "message_categories") == 0)
        )
        .unpivot("id", ["messages", "message_categories"], "side", "n_rows")
        .filter(col("n_rows") > 0)
        .select("side", "id", "n_rows")
    )


def find_duplicate_rows(
    messages: DataFrame, categories: DataFrame, n_labels: int = N_LABELS
) -> DataFrame:
    """Return clean rows duplicated in the raw join, with their distinct packed string counts."""
    message_counts = deduplicate_with_counts(clean_messages(messages), "message_copies")
    label_counts = (
        deduplicate_with_counts(
            filter_valid_rows(categories, n_labels).select("id", "categories")
        )
        .groupBy("id", packed.decode_flags(col("categories")).alias("flags"))
        .agg(F.sum("copies").alias("label_copies"), count("*").alias("n_spellings"))
    )
    copies = (col("message_copies") * col("label_copies")).alias("copies")
    return (
        message_counts.join(label_counts, "id")
        .select(*MESSAGE_COLUMNS, "flags", copies, "n_spellings")
        .filter(col("copies") > 1)
    )


def find_label_conflicts(categories: DataFrame, n_labels: int = N_LABELS) -> DataFrame:
    """Find the (id, label) pairs that are set in some label rows and unset in others."""
    return (
        decode_label_rows(categories.filter(col("id").isNotNull()), n_labels)
        .select("id", flags.from_digits(col("flags")).alias("actual"))
        .groupBy("id")
        .agg(
            count("*").alias("n_rows"),
            flags.sum_per_label("actual", n_labels).alias("counts"),
        )
        .filter(col("n_rows") > 1)
        .select("id", "n_rows", posexplode("counts").alias("label_no", "n_set"))
        .select(
            "id", "label_no", "n_set", (col("n_rows") - col("n_set")).alias("n_unset")
        )
        .filter(least("n_set", "n_unset") > 0)
    )


def reconcile_row_counts(
    messages: DataFrame, categories: DataFrame, n_labels: int = N_LABELS
) -> DataFrame:
    """Return a single row of counts that reconciles the raw inputs with the clean table."""
    packed_col = col("categories")
    digits = col("digits")
    copies = col("copies")
    message_counts = (
        deduplicate_with_counts(clean_messages(messages))
        .groupBy("id")
        .agg(F.sum(copies).alias("n_messages"), count("*").alias("n_texts"))
    )
    label_counts = (
        categories.withColumn(
            "digits",
            when(
                packed.is_valid(packed_col, n_labels), packed.decode_digits(packed_col)
            ),
        )
        .groupBy("id", packed.clamp(digits).alias("flags"))
        .agg(
            count("*").alias("copies"), count_if(digits.rlike("[2-9]")).alias("clamped")
        )
        .groupBy("id")
        .agg(
            F.sum(copies).alias("n_strings"),
            F.sum(when(col("flags").isNull(), copies)).alias("n_invalid"),
            F.sum("clamped").alias("n_clamped"),
            count("flags").alias("n_answers"),
        )
    )
    n_messages = col("n_messages")
    n_strings = col("n_strings")
    n_clean = col("n_texts") * col("n_answers")
    counts_per_id = {
        "message_rows": n_messages,
        "category_rows": n_strings,
        "unmatched_messages": when(n_strings.isNull(), n_messages),
        "unmatched_categories": when(n_messages.isNull(), n_strings),
        "joined_rows": n_messages * n_strings,
        "rejected_rows": n_messages * col("n_invalid"),
        "clamped_rows": n_messages * col("n_clamped"),
        "duplicate_rows": n_messages * (n_strings - zeroifnull("n_invalid")) - n_clean,
        "clean_rows": n_clean,
        "clean_ids": (n_clean > 0).cast("bigint"),
    }
    totals = [
        zeroifnull(F.sum(value)).alias(name) for name, value in counts_per_id.items()
    ]
    return message_counts.join(label_counts, "id", "full").agg(*totals)
