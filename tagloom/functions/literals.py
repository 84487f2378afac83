"""Array literals for query plans."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_of(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal of any length in one call, preserving its type even when empty."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
