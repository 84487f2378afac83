"""Word and term statistics for a corpus.

All counts use map-side aggregation, so even the most frequent word shuffles only one row per task.
Arrays are unnested with outer generators throughout: Spark adds an empty-array filter before a
plain ``explode``, which would evaluate the text preprocessing twice.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tagloom.functions import flags
from tagloom.functions.hashing import bucket_index, term_hash
from tagloom.functions.literals import array_of
from tagloom.functions.text import ascii_words
from tagloom.operators.features import TextFeaturizer
from tagloom.operators.labelled import fill_missing_labels, to_label_array
from tagloom.operators.lemmas import Lexicon
from tagloom.operators.profile import ALL_ROWS_LABEL, count_labels, count_table_labels
from tagloom.operators.skew import top_per_group
from tagloom.schema import get_label_columns

COLLISION_WIDTHS = (2**16, 2**18, 2**20, 2**22)
# 2^15 HyperLogLog registers give a standard error of 0.6%.
SKETCH_BITS = 15


def _is_bigram(term: Column) -> Column:
    return term.contains(" ")


def _count_term_and_doc_frequency(
    df: DataFrame, terms: Column, output_col: str
) -> DataFrame:
    """Count term and document frequency in one pass by prepending each row's distinct terms."""
    arrays_df = df.select(terms.alias("items")).withColumn(
        "distinct", array_distinct("items")
    )
    is_doc_marker = col("place") < col("n_distinct")
    return (
        arrays_df.withColumns(
            {"n_distinct": size("distinct"), "all": concat("distinct", "items")}
        )
        .select("n_distinct", posexplode_outer("all").alias("place", output_col))
        .filter(col(output_col).isNotNull())
        .groupBy(output_col)
        .agg(
            count_if(~is_doc_marker).alias("n_uses"),
            count_if(is_doc_marker).alias("n_rows"),
        )
    )


def explode_terms(df: DataFrame, featurizer: TextFeaturizer) -> DataFrame:
    """Return one ``term`` row per term occurrence."""
    return (
        featurizer.add_terms(df).select(explode_outer("terms").alias("term")).dropna()
    )


def count_terms(df: DataFrame, featurizer: TextFeaturizer) -> DataFrame:
    """Return each distinct term with its n-gram size, occurrence count and document frequency."""
    counts_df = _count_term_and_doc_frequency(
        featurizer.add_terms(df), col("terms"), "term"
    )
    ngram = when(_is_bigram(col("term")), 2).otherwise(1)
    return counts_df.select("term", ngram.alias("ngram"), "n_uses", "n_rows")


def build_lemma_vocabulary(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each distinct token with its lemma, lemmatization outcome and frequency."""
    lemma_lookup_df = lexicon.changes().withColumnRenamed("form", "token")
    nouns_df = lexicon.nouns.select(
        col("lemma").alias("token"), lit(True).alias("is_noun")
    )
    outcome = (
        when(col("irregular"), "exception")
        .when(col("lemma").isNotNull(), "ending")
        .when(col("is_noun"), "noun")
        .otherwise("unknown")
    )
    return (
        _count_term_and_doc_frequency(df, ascii_words(col("message")), "token")
        .join(lemma_lookup_df, "token", "left")
        .join(nouns_df.distinct(), "token", "left")
        .select(
            "token",
            coalesce("lemma", "token").alias("lemma"),
            outcome.alias("outcome"),
            "n_uses",
            "n_rows",
        )
    )


def count_hash_collisions(
    df: DataFrame, featurizer: TextFeaturizer, widths: Sequence[int] = COLLISION_WIDTHS
) -> DataFrame:
    """Count hash collisions among the corpus's distinct terms for each feature width."""
    width = explode(array_of(widths, "int")).alias("width")
    bucket_load = col("load")
    collisions_df = (
        explode_terms(df, featurizer)
        .distinct()
        .select(term_hash(col("term")).alias("hash"))
        .select("hash", width)
        .groupBy("width", bucket_index(col("hash"), col("width")))
        .agg(count("*").alias("load"))
        .groupBy("width")
        .agg(
            F.sum(bucket_load).alias("n_terms"),
            count("*").alias("used_buckets"),
            F.sum(when(bucket_load > 1, bucket_load)).alias("colliding_terms"),
            F.max(bucket_load).alias("max_load"),
        )
    )
    all_widths_df = df.sparkSession.range(1, numPartitions=1).select(width)
    return all_widths_df.join(broadcast(collisions_df), "width", "left").fillna(0)


def find_distinctive_lemmas(
    df: DataFrame, featurizer: TextFeaturizer, k: int = 10
) -> DataFrame:
    """Return each label's top ``k`` lemmas by share of positive rows minus share of negative rows."""
    labels = get_label_columns(df)
    totals = count_table_labels(df).first()
    n_positive = array_of(totals.counts, "bigint")[col("label_no")]
    n_negative = totals.n_rows - n_positive
    n_set, n_unset = col("n_set"), col("n_unset")
    # Rank by the score's integer numerator so floating-point error cannot break ties.
    numerator = (
        n_set.cast("decimal(19)") * n_negative
        - n_unset.cast("decimal(19)") * n_positive
    )
    lemmas_df = (
        featurizer.add_lemmas(to_label_array(df))
        .select("actual", explode_outer(array_distinct("lemmas")).alias("lemma"))
        .filter(col("lemma").isNotNull())
    )
    candidates_df = (
        count_labels(lemmas_df, len(labels), "lemma")
        .select("lemma", "n_rows", posexplode("counts").alias("label_no", "n_set"))
        .filter((n_set > 0) & (n_negative > 0))
        .withColumn("n_unset", col("n_rows") - n_set)
    )
    return top_per_group(
        candidates_df, ["label_no"], [numerator.desc(), "lemma"], k
    ).select(
        flags.label_at(labels, col("label_no")).alias("category"),
        "position",
        "lemma",
        n_set,
        n_unset,
        (n_set / n_positive - n_unset / n_negative).alias("score"),
    )


def estimate_vocabulary_sizes(df: DataFrame, featurizer: TextFeaturizer) -> DataFrame:
    """Estimate distinct term counts with HyperLogLog for each label and for ``(all)`` rows.

    Only the sketches (two per label per task) are shuffled, not the terms.
    """
    groups = [*get_label_columns(df), ALL_ROWS_LABEL]
    term = col("term")

    def estimate_distinct(cond: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(when(cond, col("hash")), SKETCH_BITS))

    sizes_df = (
        featurizer.add_terms(to_label_array(df))
        .select(
            "terms", flags.positive_indices(array_append("actual", 1)).alias("groups")
        )
        .select("groups", posexplode_outer("terms").alias("place", "term"))
        .withColumns({"hash": xxhash64(term), "is_pair": _is_bigram(term)})
        .withColumn("group_no", explode_outer("groups"))
        .groupBy("group_no")
        .agg(
            count_if(zeroifnull("place") == 0).alias("n_rows"),
            estimate_distinct(~col("is_pair")).alias("single_terms"),
            estimate_distinct(col("is_pair")).alias("pairs"),
        )
        .select(
            flags.label_at(groups, col("group_no")).alias("category"),
            "n_rows",
            "single_terms",
            (col("single_terms") + col("pairs")).alias("all_terms"),
        )
    )
    return fill_missing_labels(sizes_df, groups)


def find_frequent_terms(
    df: DataFrame,
    featurizer: TextFeaturizer,
    share: float = 0.001,
    error: float = 0.0001,
) -> DataFrame:
    """Find terms with at least ``share`` of all occurrences, without shuffling the vocabulary.

    Each batch emits only terms whose relative frequency exceeds ``error`` and sums the rest under
    a null term. An ``estimate`` therefore undercounts by at most ``error`` times the exact
    ``total``, and terms within that margin of the threshold may also be returned.
    """
    if not 0 <= error < share:
        raise ValueError(f"error must be below the share of {share}, not {error}")

    def count_heavy_hitters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = batch["terms"].flatten()
            terms, counts = occurrences.value_counts().flatten()
            masked_terms = pc.if_else(
                pc.greater(counts, error * len(occurrences)), terms, None
            )
            grouped = pa.table({"term": masked_terms, "n": counts}).group_by(
                "term", use_threads=False
            )
            yield from grouped.aggregate([("n", "sum")]).to_batches()

    threshold = share - error
    # The limit covers every term that can reach the threshold, plus the null term and grand total.
    candidates_df = (
        featurizer.add_terms(df)
        .select("terms")
        .mapInArrow(count_heavy_hitters, "term STRING, n_sum BIGINT")
        .rollup("term")
        .agg(F.sum("n_sum").alias("estimate"))
        .orderBy(desc("estimate"))
        .limit(math.ceil(1 / threshold) + 2)
    )
    return (
        candidates_df.agg(
            collect_list(struct("*")).alias("rows"), F.max("estimate").alias("total")
        )
        .select(inline("rows"), "total")
        .filter(col("term").isNotNull() & (col("estimate") >= threshold * col("total")))
    )
