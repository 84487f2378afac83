"""Surrogate row keys for joining back per-row results that require a shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tagloom.sources.scratch import materialize

ROW_KEY = "_row"


def join_by_row_key(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a surrogate key and left-join the output of ``transform`` (at most one row per key).

    Ids and texts are not unique, so neither can be the join key. The generated key is materialized
    first to keep it stable across both sides of the join and across task retries.
    """
    keyed_df = materialize(df.withColumn(ROW_KEY, monotonically_increasing_id()))
    return keyed_df.join(transform(keyed_df), ROW_KEY, "left").drop(ROW_KEY)
