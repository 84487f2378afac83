"""Join and ranking operators that handle key skew."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tagloom.session import get_shuffle_partitions

MIN_HOT_KEY_ROWS = 100_000


def find_hot_keys(
    df: DataFrame, key: str, min_rows: int = MIN_HOT_KEY_ROWS
) -> pa.Table:
    """Return keys larger than both ``min_rows`` and half an average partition, with ``_shards``.

    With P shuffle partitions, there are always fewer than 2P hot keys and 4P shards.
    """
    counts_df = (
        df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("_rows"))
    )
    total = counts_df.agg(F.sum("_rows")).scalar()
    shard_size = greatest(
        total / (2 * get_shuffle_partitions(df.sparkSession)), lit(min_rows)
    )
    shards_df = counts_df.select(
        key, ceil(col("_rows") / shard_size).cast("int").alias("_shards")
    )
    return shards_df.filter(col("_shards") > 1).toArrow()


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    min_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys in ``skewed`` to spread them across tasks.

    Hot keys are detected by counting rows per key. Their rows are salted, and only the matching
    rows in ``other`` are replicated, once per salt value. Other keys join as usual, so the result
    equals an unsalted join. The salt is derived from the row's content and input partition, so
    partitioning is deterministic across task retries.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join cannot be salted")
    hot_keys = find_hot_keys(skewed, key, min_rows)
    if not hot_keys.num_rows:
        return skewed.join(other, key, how)
    shards_df = broadcast(skewed.sparkSession.createDataFrame(hot_keys))
    n_shards = coalesce("_shards", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(shards_df, key, "left").withColumn("_salt", salt).drop("_shards")

    salted_df = add_salt(
        skewed, pmod(xxhash64(spark_partition_id(), "*"), n_shards).cast("int")
    )
    replicated_df = add_salt(other, explode(sequence(lit(0), n_shards - 1)))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in ``position``.

    Spark applies the limit within each input partition before the shuffle, so at most ``k`` rows
    per group are shuffled from each partition, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(col("position") <= k)
