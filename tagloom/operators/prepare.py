"""Validate, deduplicate and join the raw inputs into a clean table.

The inputs are two tables: ``messages`` and the packed label strings in ``categories``. Neither has
a unique key. Each side is deduplicated before the join, so an id that was labelled a million times
contributes only its few distinct label sets.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    octet_length,
    replace,
)

from tagloom.functions import packed
from tagloom.functions.missing import null_if_missing
from tagloom.operators.labelled import digits_to_label_columns
from tagloom.operators.skew import salted_join
from tagloom.schema import MESSAGE_COLUMNS, N_LABELS, quoted
from tagloom.sources.scratch import materialize

log = logging.getLogger(__name__)

ID_SAMPLE_SIZE = 100
MAX_BROADCAST_IDS = 250_000


def join_labels(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Inner join messages and label rows on non-null ``id``, without cleaning or deduplicating."""
    return salted_join(categories, messages, "id").select(
        *messages.columns, "categories"
    )


def _get_extra_columns(df: DataFrame, *excluded: str) -> list[str]:
    """Return the non-excluded columns: message columns in schema order, then the rest by name."""
    names = set(df.columns).difference(excluded)
    message_columns = [name for name in MESSAGE_COLUMNS if name in names]
    return message_columns + sorted(names.difference(message_columns))


def _nullify_missing_values(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the named columns, replacing missing-value markers in string columns with null."""
    dtypes = dict(df.dtypes)
    columns = {name: col(quoted(name)) for name in names}
    return [
        (null_if_missing(column) if dtypes[name] == "string" else column).alias(name)
        for name, column in columns.items()
    ]


def clean_messages(messages: DataFrame) -> DataFrame:
    """Replace missing-value markers in the messages with null."""
    return messages.select(
        "id", *_nullify_missing_values(messages, _get_extra_columns(messages, "id"))
    )


def infer_label_count(categories: DataFrame) -> int | None:
    """Return the most frequent item count of non-missing packed strings, the smallest on a tie."""
    packed_col = null_if_missing(col("categories"))
    without_separators = replace(packed_col, lit(packed.SEPARATOR))
    n_items = octet_length(packed_col) - octet_length(without_separators) + 1
    counts = categories.groupBy(n_items.alias("n_items")).count().dropna()
    most_frequent = counts.orderBy(desc("count"), "n_items").first()
    return most_frequent and most_frequent.n_items


def filter_valid_rows(categories: DataFrame, n_labels: int = N_LABELS) -> DataFrame:
    """Return the label rows that can be decoded."""
    return categories.filter(packed.is_valid(col("categories"), n_labels))


def find_invalid_rows(categories: DataFrame, n_labels: int = N_LABELS) -> DataFrame:
    """Return label rows that cannot be decoded, with ``reason``, ``n_items`` and ``first_bad``."""
    packed_col = col("categories")
    return (
        categories.filter(~packed.is_valid(packed_col, n_labels))
        .withColumn("fault", packed.decode_error(packed_col, n_labels))
        .select("id", "categories", "fault.*")
    )


def decode_label_rows(categories: DataFrame, n_labels: int = N_LABELS) -> DataFrame:
    """Decode each valid label row into its ``id`` and the digit string ``flags``."""
    flags = packed.decode_flags(col("categories")).alias("flags")
    return filter_valid_rows(categories, n_labels).select("id", flags)


def deduplicate_with_counts(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``count_column``."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_column))


def discover_labels(
    messages: DataFrame, categories: DataFrame, n_labels: int = N_LABELS
) -> list[str]:
    """Return the label names from the first valid packed string with a message, or an empty list.

    DataFrames are unordered, so "first" means the smallest id and then the smallest string. The
    smallest message ids are looked up, and the tables are joined only if none of them has labels.
    """

    def get_first_label_names(ids: list) -> list[str]:
        valid_df = filter_valid_rows(categories.filter(col("id").isin(ids)), n_labels)
        row = (
            valid_df.orderBy("id", "categories")
            .select(packed.names(col("categories")))
            .first()
        )
        return row[0].split(packed.SEPARATOR) if row else []

    message_ids = messages.select("id").filter(col("id").isNotNull())
    if names := get_first_label_names(
        [row.id for row in message_ids.orderBy("id").take(ID_SAMPLE_SIZE)]
    ):
        return names
    labelled_ids = filter_valid_rows(categories, n_labels).select("id").distinct()
    matched_ids = labelled_ids.join(message_ids.distinct(), "id", "left_semi")
    (first_id,) = matched_ids.agg(F.min("id")).first()
    return [] if first_id is None else get_first_label_names([first_id])


def resolve_label_column_names(
    labels: Sequence[str], reserved: Sequence[str] = ()
) -> list[str]:
    """Return a unique column name per label, adding an index suffix to empty or colliding names."""
    used_names = {name.lower() for name in (*MESSAGE_COLUMNS, *reserved)}
    names = []
    for index, label in enumerate(labels):
        name = label
        while not name or name.lower() in used_names:
            name = f"{name or 'label'}_{index}"
        if name != label:
            log.warning(
                "label %r cannot name a column; it is stored as %r", label, name
            )
        used_names.add(name.lower())
        names.append(name)
    return names


def get_non_label_columns(messages: DataFrame, categories: DataFrame) -> list[str]:
    """Return the wide table's non-label column names, adding a ``_labels`` suffix on collision."""
    names = ["id", *_get_extra_columns(messages, "id")]
    for name in _get_extra_columns(categories, "id", "categories"):
        while name.lower() in map(str.lower, names):
            name = f"{name}_labels"
        names.append(name)
    return names


def build_clean_table(
    messages: DataFrame, categories: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Build the wide table by joining each id's distinct messages to its distinct label sets.

    Joining distinct rows yields distinct rows, so the result needs no deduplication. Both sides are
    shuffled just for the join, which lets adaptive query execution split any id that is still
    skewed.
    """
    messages_df = clean_messages(messages)
    non_label_columns = get_non_label_columns(messages, categories)
    passthrough = _nullify_missing_values(
        categories, _get_extra_columns(categories, "id", "categories")
    )
    labels_df = filter_valid_rows(categories, len(labels))
    labels_df = labels_df.select(
        "id", *passthrough, packed.decode_flags(col("categories"))
    )
    joined_df = messages_df.distinct().join(labels_df.distinct(), "id")
    aliased_columns = [
        col(f"_{i}").alias(name) for i, name in enumerate(non_label_columns)
    ]
    positional_df = joined_df.toDF(
        *(f"_{i}" for i in range(len(non_label_columns))), "flags"
    )
    return positional_df.select(
        *aliased_columns, *digits_to_label_columns("flags", labels)
    )


def find_rejected_pairs(
    messages: DataFrame, categories: DataFrame, n_labels: int = N_LABELS
) -> DataFrame:
    """Return the distinct pairs that ``build_clean_table`` rejects, with reason and ``copies``.

    The rejected strings are materialized eagerly in scratch storage. If there are at most
    ``MAX_BROADCAST_IDS``, a broadcast semi join filters the messages during the scan, so that no
    other message is deduplicated or shuffled.
    """
    messages_df = messages.select(
        [name for name in MESSAGE_COLUMNS if name in messages.columns]
    )
    rejected = deduplicate_with_counts(find_invalid_rows(categories, n_labels))
    observation = Observation()
    rejected = materialize(rejected.observe(observation, count("*").alias("rows")))
    if observation.get["rows"] <= MAX_BROADCAST_IDS:
        messages_df = messages_df.join(
            broadcast(rejected.select("id")), "id", "left_semi"
        )
    message_counts = deduplicate_with_counts(
        clean_messages(messages_df), "message_copies"
    )
    # Use a sort-merge join: packed strings compress so well that their on-disk size could trigger
    # an oversized broadcast.
    return (
        message_counts.join(rejected.hint("merge"), "id")
        .withColumn("copies", col("copies") * col("message_copies"))
        .drop("message_copies")
    )


def find_unlabelled_messages(
    messages: DataFrame, categories: DataFrame, n_labels: int = N_LABELS
) -> DataFrame:
    """Return the distinct ``id`` and ``message`` pairs whose id has no valid label row."""
    labelled_ids = filter_valid_rows(categories, n_labels).select("id").distinct()
    messages_df = messages.filter(col("id").isNotNull()).select("id", "message")
    joined_df = salted_join(
        messages_df, labelled_ids.withColumn("labelled", lit(True)), "id", "left"
    )
    return joined_df.filter(col("labelled").isNull()).select("id", "message").distinct()
