"""Explain a model's weights and predictions by mapping hashed features back to terms."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    explode_outer,
    inline_outer,
    struct,
    when,
    zeroifnull,
)

from tagloom.functions import flags
from tagloom.functions.hashing import bucket_index, hash_sign, term_hash
from tagloom.kernels.vectors import top_contributing_terms as decisive_in_batch
from tagloom.learning.classifier import TextModel
from tagloom.operators.features import TextFeaturizer
from tagloom.operators.skew import salted_join, top_per_group
from tagloom.operators.vocabulary import explode_terms
from tagloom.sources.scratch import materialize

_CONTRIBUTIONS_TYPE = (
    "ARRAY<STRUCT<place: INT, position: INT, term: STRING, contribution: DOUBLE>>"
)


def _add_hash_buckets(terms: DataFrame, width: int) -> DataFrame:
    """Add each term's ``bucket_no`` and ``sign``.

    The hash is wrapped in ``explode`` so that Spark does not recompute it for the not-null filter
    inferred from a join on the bucket.
    """
    hashed = terms.withColumn("hash", explode(array(term_hash(col("term")))))
    columns = {
        "bucket_no": bucket_index(col("hash"), width),
        "sign": hash_sign(col("hash")),
    }
    return hashed.withColumns(columns).drop("hash")


def decisive_terms(requests: DataFrame, model: TextModel, k: int = 3) -> DataFrame:
    """Return up to ``k`` terms that increase the margin most, per request and predicted label.

    ``requests`` must have one row per ``id``. If the weights are small enough to broadcast, the
    terms are selected in the scoring UDF, with no join or shuffle.
    """
    get_top_terms = (
        _get_top_terms_by_join
        if model.linear.lookup is None
        else _get_top_terms_by_lookup
    )
    category = flags.label_at(model.labels, col("place")).alias("category")
    return get_top_terms(requests, model, k).select(
        "id", category, "position", "term", "contribution"
    )


def _get_top_terms_by_lookup(
    requests: DataFrame, model: TextModel, k: int
) -> DataFrame:
    lookup = model.linear.lookup
    feature_params = (model.featurizer.ngram_max, model.featurizer.width)

    @arrow_udf(_CONTRIBUTIONS_TYPE)
    def top_terms_udf(lemmas: pa.Array) -> pa.Array:
        return decisive_in_batch(lemmas, *feature_params, lookup.value, k)

    top_terms = model.featurizer.add_lemmas(requests).select(
        "id", top_terms_udf("lemmas").alias("best")
    )
    return top_terms.select("id", inline_outer("best")).dropna(subset="place")


def _get_top_terms_by_join(requests: DataFrame, model: TextModel, k: int) -> DataFrame:
    featurizer = model.featurizer
    label_index = col("place")
    featurized = featurizer.add_terms(requests)
    featurized = featurized.withColumn("vector", featurizer.vector(col("lemmas")))
    terms_if_nonzero = when(col("vector.norm") > 0, col("terms"))
    occurrences = (
        model.linear.transform(featurized)
        .select("id", "predicted", "vector.norm", terms_if_nonzero.alias("terms"))
        .select("id", "predicted", "norm", explode_outer("terms").alias("term"))
        .dropna(subset="term")
    )
    term_counts = occurrences.groupBy(occurrences.columns).count()
    term_counts = materialize(_add_hash_buckets(term_counts, featurizer.width))
    signed_weight = col("sign") * col("weight")
    contributions = (
        salted_join(term_counts, model.linear.placed_weights(), "bucket_no")
        .filter(when(col("predicted")[label_index] == 1, signed_weight) > 0)
        .select(
            "id",
            label_index,
            "term",
            (col("count") * signed_weight / col("norm")).alias("contribution"),
        )
    )
    return top_per_group(
        contributions, ["id", "place"], [desc("contribution"), "term"], k
    )


def get_top_weighted_buckets(
    coefficients: DataFrame, corpus: DataFrame, featurizer: TextFeaturizer, k: int = 10
) -> DataFrame:
    """Return each label's top ``k`` buckets by absolute weight, with their most frequent term.

    ``effect`` is the weight times that term's sign. If positive, the term favours the label.
    """
    weight = col("weight")
    sort_keys = [F.abs(weight).desc(), "bucket_no"]
    top_buckets = top_per_group(
        coefficients.filter(weight != 0), ["category"], sort_keys, k
    )
    term_counts = explode_terms(corpus, featurizer).groupBy("term").count()
    most_frequent = F.min(struct(-col("count"), "term", "sign"))
    bucket_terms = (
        _add_hash_buckets(term_counts, featurizer.width)
        .join(top_buckets, "bucket_no", "left_semi")
        .groupBy("bucket_no")
        .agg(most_frequent.alias("commonest"), count("*").alias("n_terms"))
    )
    return top_buckets.join(bucket_terms, "bucket_no", "left").select(
        "category",
        "position",
        "bucket_no",
        weight,
        "commonest.term",
        zeroifnull("n_terms").alias("n_terms"),
        (weight * col("commonest.sign")).alias("effect"),
    )
