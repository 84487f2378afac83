"""Exact deduplication that handles skew from heavily duplicated texts.

Duplicates are aggregated in three stages: within each input partition, within each salted digest
group, and across salts. Every stage groups by the full text as well as its digest, so hash
collisions never merge different texts. Only built-in Spark functions are used.

Only hot digests are salted. All other texts are fully aggregated after the second stage, so the
corpus is shuffled only once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tagloom.llm.common import settle
from tagloom.llm.expressions import lower_ascii, sha256
from tagloom.session import get_shuffle_partitions

MIN_GROUP_SHARES = 4096
PARTITIONS_PER_SALT = 4


def _find_hot_digests(df: DataFrame, n_rows: int) -> DataFrame:
    """Find repeated digests in over ``1 / hot_key_limit`` of the rows, which caps their number."""
    hot_key_limit = max(MIN_GROUP_SHARES, 4 * get_shuffle_partitions(df.sparkSession))
    counts_df = df.groupBy("short_digest").count()
    return counts_df.filter(col("count") > max(1, n_rows // hot_key_limit))


def _aggregate_salted_groups(df: DataFrame, hot_digests_df: DataFrame) -> DataFrame:
    """Run stages 1 and 2: a partial aggregate per partition, then a final one per salted group.

    Each salt covers a few input partitions, whose row count bounds the size of a member list. The
    text is retained only for groups that need stage 3.
    """
    salt = when(col("count").isNotNull(), floor(col("partition") / PARTITIONS_PER_SALT))
    groups = (
        df.join(broadcast(hot_digests_df), "short_digest", "left")
        .groupBy("digest", salt.alias("salt"), "text")
        .agg(
            collect_list(struct("doc_id")).alias("members"),
            F.max("doc_id").alias("winner"),
        )
    )
    return groups.select(
        monotonically_increasing_id().alias("group_no"),
        "digest",
        when(col("salt").isNotNull(), col("text")).alias("text"),
        "members",
        "winner",
        size("members").cast("long").alias("n_members"),
    )


def _across_salts(groups: DataFrame) -> DataFrame:
    """Run stage 3: for each salted group, compute its text's max id and row count across salts."""
    return (
        groups.filter(col("text").isNotNull())
        .groupBy("digest", "text")
        .agg(
            collect_list("group_no").alias("groups"),
            F.max("winner").alias("overall_winner"),
            F.sum("n_members").alias("overall_size"),
        )
        .select(explode("groups").alias("group_no"), "overall_winner", "overall_size")
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Texts are duplicates if they are identical after ``normalize``, and the largest id in each group
    is kept. Ids may have any orderable type. Null and empty texts form one group. Repeated input
    rows are each counted and produce identical output rows. A null id sorts lowest, so it is
    ``kept`` only if its group has no non-null id.
    """
    text = normalize(coalesce(docs[text_col], lit("")))
    df = (
        docs.select(docs[id_col].alias("doc_id"), text.alias("text"))
        .withColumns({"digest": digest(col("text")), "partition": spark_partition_id()})
        .withColumn("short_digest", xxhash64("digest"))
    )
    groups = settle(_aggregate_salted_groups(df, _find_hot_digests(df, docs.count())))
    members_df = groups.join(_across_salts(groups), "group_no", "left").select(
        inline("members"),
        coalesce("overall_winner", "winner").alias("keep_id"),
        coalesce("overall_size", "n_members").alias("group_size"),
        "digest",
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return members_df.select("doc_id", "keep_id", "group_size", is_kept, "digest")
