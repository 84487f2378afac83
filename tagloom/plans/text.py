"""Queries for each text processing step and the resulting vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, size

from tagloom.functions.text import ascii_words, normalize, unicode_words
from tagloom.operators import vocabulary
from tagloom.operators.features import TextFeaturizer, explode_vector
from tagloom.plans.dataset import Dataset


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each request to lowercase ASCII letters, digits and spaces."""
    requests_df = Dataset(spark, data_dir).requests()
    return requests_df.select("id", normalize(col("message")).alias("normalized"))


def text_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each request and count its tokens."""
    df = (
        Dataset(spark, data_dir)
        .requests()
        .withColumn("words", ascii_words(col("message")))
    )
    return df.select(
        "id",
        array_join("words", " ").alias("tokens"),
        size("words").alias("word_count"),
    )


def text_lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each request and count the tokens that changed."""
    dataset = Dataset(spark, data_dir)
    df = dataset.requests().select("id", ascii_words(col("message")).alias("words"))
    df = dataset.featurizer().lexicon.lemmatize(df, col("words"), "lemmas")
    changed_lemmas = F.filter(
        "lemmas", lambda lemma, index: lemma != col("words")[index]
    )
    return df.select(
        "id",
        array_join("lemmas", " ").alias("lemmas"),
        size(changed_lemmas).alias("n_changed"),
    )


def lemma_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token in the stored messages with its lemma and frequency."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.build_lemma_vocabulary(
        dataset.texts(), dataset.featurizer().lexicon
    )


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram in the stored messages."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.count_terms(dataset.texts(), dataset.featurizer())


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each request's hashed, L2-normalized feature vector."""
    dataset = Dataset(spark, data_dir)
    return explode_vector(dataset.featurizer().transform(dataset.requests()), "id")


def custom_tokenizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hashed vectors for long documents using a tokenizer that keeps all Unicode letters."""
    featurizer = TextFeaturizer(
        tokenizer=unicode_words, ngram_max=1, text_column="text"
    )
    return explode_vector(
        featurizer.transform(Dataset(spark, data_dir).texts("documents")), "doc_id"
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hash collisions among stored terms for several feature vector sizes."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.count_hash_collisions(dataset.texts(), dataset.featurizer())


def label_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive lemmas for each label."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.find_distinctive_lemmas(dataset.texts(), dataset.featurizer())


def distinct_terms_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size of the stored messages, per label and overall."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.estimate_vocabulary_sizes(dataset.texts(), dataset.featurizer())


def frequent_terms_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that account for at least 0.1% of term occurrences in incoming requests."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.find_frequent_terms(dataset.requests(), dataset.featurizer())
