"""Validate and decode packed label strings such as ``relevant-1;aid_request-0``.

Items are decoded by position. An item's value is its last character, and its name is everything
but the last two. All functions except ``is_valid`` and ``decode_error`` expect valid strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

SEPARATOR = ";"
_ITEM = "[^;]*+(?<=[0-9])"
_ITEM_END = r"(?:;|\z)"


def is_valid(packed: Column, n_labels: int) -> Column:
    """Check for exactly ``n_labels`` items that all end in a digit. Never returns null."""
    return packed.isNotNull() & packed.rlike(
        rf"\A(?:{_ITEM};){{{n_labels - 1}}}+{_ITEM}\z"
    )


def decode_error(packed: Column, n_labels: int) -> Column:
    """Describe why a string is invalid as a struct of ``reason``, ``n_items`` and ``first_bad``."""
    items = split(packed, SEPARATOR)
    n_items = when(packed != "", size(items))
    valid_mask = transform(items, lambda item: item.rlike(r"[0-9]\z"))
    reason = (
        when(n_items.isNull(), "missing")
        .when(n_items != n_labels, "item_count")
        .otherwise("bad_value")
    )
    first_invalid_index = when(
        n_items == n_labels, array_position(valid_mask, False) - 1
    ).cast("int")
    return struct(
        reason.alias("reason"),
        n_items.alias("n_items"),
        first_invalid_index.alias("first_bad"),
    )


def names(packed: Column) -> Column:
    """Strip the values and return the item names, still joined by the separator."""
    return regexp_replace(packed, f"[^;]?[0-9](?={_ITEM_END})", "")


def decode_digits(packed: Column) -> Column:
    """Return the item values as a string with one digit per label."""
    return regexp_replace(packed, f"[^;]*([0-9]){_ITEM_END}", "$1")


def clamp(digits: Column) -> Column:
    """Clamp each digit in the string to a maximum of 1."""
    return regexp_replace(digits, "[2-9]", "1")


def decode_flags(packed: Column) -> Column:
    """Return the item values as a string with a 0 or 1 per label."""
    return clamp(decode_digits(packed))
