"""Column expressions for flag arrays, which hold one 0 or 1 per label, in label order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    forall,
    lit,
    size,
    split,
    transform,
    when,
)

from tagloom.functions.literals import array_of
from tagloom.schema import quoted


def from_columns(labels: Sequence[str]) -> Column:
    """Build a flag array from the label columns of a wide table."""
    return expr(f"array({', '.join(map(quoted, labels))})").cast("array<int>")


def from_digits(digits: Column) -> Column:
    """Parse a digit string into an integer array."""
    return split(digits, "").cast("array<int>")


def to_digits(flags: Column) -> Column:
    """Encode a flag array as a digit string."""
    return array_join(flags.cast("array<string>"), "")


def label_at(labels: Sequence[str], index: Column) -> Column:
    """Return the label name at a zero-based index."""
    return array_of(labels)[index]


def positive_indices(flags: Column) -> Column:
    """Return the indices whose flag is 1."""
    indices = transform(flags, lambda flag, index: when(flag == 1, index))
    return F.filter(indices, lambda index: index.isNotNull())


def positive_label_names(flags: Column, labels: Sequence[str]) -> Column:
    """Return the names of the labels whose flag is 1, joined by semicolons."""
    label_names = transform(
        flags, lambda flag, index: when(flag == 1, label_at(labels, index))
    )
    return array_join(label_names, ";")


def is_complete(flags: Column, n_labels: int) -> Column:
    """Check whether the array holds a 0 or 1 for every label. Never returns null."""
    complete = (size(flags) == n_labels) & forall(flags, lambda flag: flag.isin(0, 1))
    return coalesce(complete, lit(False))


def align_to_labels(
    column: str, source_labels: Sequence[str], target_labels: Sequence[str]
) -> Column:
    """Reorder a per-label array to match ``target_labels``, filling missing labels with 0."""
    if list(source_labels) == list(target_labels):
        return col(column)
    expr_by_label = {
        label: f"{column}[{index}]" for index, label in enumerate(source_labels)
    }
    if not target_labels:
        return F.slice(column, 1, 0)
    return expr(
        f"array({', '.join(expr_by_label.get(label, '0') for label in target_labels)})"
    )


def sum_per_label(column: str, n_labels: int) -> Column:
    """Aggregate flag arrays into an array of positive row counts, one per label."""
    sum_exprs = ", ".join(
        f"coalesce(sum({column}[{index}]), 0)" for index in range(n_labels)
    )
    return expr(f"array({sum_exprs})").cast("array<bigint>")
