"""Inter-annotator agreement metrics, per label and per annotator.

All metrics are derived from per-id vote counts, which avoids pairwise comparison of annotations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    posexplode,
    size,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from tagloom.functions import flags, packed
from tagloom.operators.prepare import filter_valid_rows
from tagloom.operators.profile import count_labels
from tagloom.operators.skew import salted_join, top_per_group
from tagloom.schema import N_LABELS
from tagloom.sources.scratch import materialize


def get_latest_votes(annotations: DataFrame, n_labels: int = N_LABELS) -> DataFrame:
    """Return the latest valid annotation per id and annotator as the flag array ``actual``.

    Rows with a null id or annotator are dropped. Timestamp ties go to the smallest ``categories``
    string.
    """
    key_cols = ["id", "annotator_id"]
    valid_df = filter_valid_rows(annotations.dropna(subset=key_cols), n_labels)
    latest_df = top_per_group(
        valid_df, key_cols, [desc("labelled_at"), "categories"], 1
    )
    return latest_df.select(
        *key_cols,
        flags.from_digits(packed.decode_flags(col("categories"))).alias("actual")
    )


def label_agreement(annotations: DataFrame, n_labels: int = N_LABELS) -> DataFrame:
    """Compute inter-annotator agreement per label, over ids with more than one vote.

    Both metrics are 1 for perfect agreement, 0 for chance agreement, and null for a label that is
    constant over those ids. Krippendorff's ``alpha`` weights each vote equally, so an item labelled
    by every annotator can dominate it. Fleiss's ``kappa`` weights each id equally.
    """
    n_votes = col("n_rows")
    n_positive = col("n_set")
    disagreement = 2.0 * n_positive * (n_votes - n_positive) / n_votes / (n_votes - 1)
    pos_rate = avg(n_positive / n_votes)
    return (
        count_labels(get_latest_votes(annotations, n_labels), n_labels, "id")
        .filter(n_votes > 1)
        .select(n_votes, posexplode("counts").alias("label_no", "n_set"))
        .groupBy("label_no")
        .agg(
            count("*").alias("n_ids"),
            count_if(disagreement > 0).alias("n_disputed"),
            (F.sum(n_votes * disagreement) / F.sum(n_votes)).alias("observed"),
            (1 - try_divide(avg(disagreement), 2 * pos_rate * (1 - pos_rate))).alias(
                "kappa"
            ),
            F.sum(n_positive).alias("n_set"),
            F.sum(n_votes).alias("n_rows"),
        )
        .withColumn("alpha", 1 - try_divide("observed", disagreement))
        .select("label_no", "n_ids", "n_disputed", "alpha", "kappa")
    )


def annotator_scores(annotations: DataFrame, n_labels: int = N_LABELS) -> DataFrame:
    """Score each annotator against the majority vote of the other annotators.

    Only ids with at least two other votes are compared. ``n_missed`` and ``n_extra`` count false
    negatives and false positives relative to that majority; ties are ignored. ``accuracy`` is the
    fraction of compared votes with neither kind of error.
    """
    votes = materialize(get_latest_votes(annotations, n_labels))
    n_others = col("n_rows") - 1

    def count_disagreements(flag_value: int) -> Column:
        def is_outvoted(flag: Column, n_positive: Column) -> Column:
            n_opposed = col("n_rows") - n_positive if flag_value else n_positive
            return (flag == flag_value) & (2 * n_opposed > n_others)

        outvoted = F.filter(zip_with("actual", "counts", is_outvoted), lambda x: x)
        return when(n_others >= 2, size(outvoted))

    return (
        salted_join(votes, count_labels(votes, n_labels, "id"), "id")
        .select(
            "annotator_id",
            count_disagreements(0).alias("missed"),
            count_disagreements(1).alias("extra"),
        )
        .groupBy("annotator_id")
        .agg(
            count("*").alias("n_votes"),
            count("missed").alias("n_compared"),
            zeroifnull(F.sum("missed")).alias("n_missed"),
            zeroifnull(F.sum("extra")).alias("n_extra"),
            count_if(col("missed") + col("extra") == 0).alias("n_exact"),
        )
        .withColumn("accuracy", try_divide("n_exact", "n_compared"))
    )
