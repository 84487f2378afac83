"""Skew-resistant group aggregates and connected components."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tagloom.llm.common import settle
from tagloom.session import get_shuffle_partitions

MIN_HOT_ROWS = 32
# Salts per partition. With only one, hashing would give some partitions several and others none.
_NUM_SALTS = 32


def with_group_totals(df: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Add group aggregates to each row without shuffling a large group into a single task.

    A key is hot if it has more than half the rows of an average partition, so there are fewer than
    two hot keys per partition. Hot keys are pre-aggregated and broadcast joined, and their rows are
    salted to distribute them evenly. All other keys use a window aggregate. ``df`` is scanned three
    times and should be materialized.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    threshold = max(MIN_HOT_ROWS, df.count() / (2 * n_partitions))
    agg_struct = struct(*(agg.alias(name) for name, agg in aggs.items()))
    agg_df = df.groupBy(key).agg(count("*").alias("_rows"), agg_struct.alias("_hot"))
    hot_df = agg_df.filter(col("_rows") > threshold).drop("_rows")
    is_hot = col("_hot").isNotNull()
    salt = when(is_hot, pmod(xxhash64(*df.columns), lit(_NUM_SALTS * n_partitions)))
    window = Window.partitionBy(key, "_salt")
    agg_cols = {
        name: when(is_hot, col("_hot")[name]).otherwise(agg.over(window))
        for name, agg in aggs.items()
    }
    salted_df = df.join(broadcast(hot_df), key, "left").withColumn("_salt", salt)
    return salted_df.withColumns(agg_cols).drop("_hot", "_salt")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (("high", "low"), ("low", "high"))
    pairs = (
        struct(col(a).alias("node"), col(b).alias("neighbour")) for a, b in directions
    )
    return edges.select(inline(array(*pairs)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency_df = with_group_totals(
        _symmetrize_edges(edges), "node", least=F.min("neighbour")
    )
    larger_df = adjacency_df.filter(col("neighbour") > col("node"))
    return larger_df.select(
        col("neighbour").alias("high"), least("node", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    adjacency_df = with_group_totals(edges, "high", least=F.min("low"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return adjacency_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one neighbour."""
    aggs = F.min("neighbour").alias("least"), F.max("neighbour").alias("most")
    nodes_df = _symmetrize_edges(edges).groupBy("node").agg(*aggs)
    return nodes_df.filter(col("least") < least("node", "most")).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a table of id pairs to ``component_id``, its smallest reachable id.

    The smallest id of each component is omitted from the result. Uses the alternating large-star /
    small-star algorithm (Kiveris et al., 2014), which never increases the edge count and in
    practice converges in a logarithmic number of steps. Each step is written to scratch storage.
    """
    endpoints = greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias(
        "low"
    )
    edges = pairs.select(*endpoints).filter(col("high") > col("low"))
    while not _is_star_forest(edges):
        edges = settle(_small_star(settle(_large_star(edges))))
    return edges.toDF("doc_id", "component_id").distinct()
