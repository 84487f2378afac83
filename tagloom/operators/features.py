"""Convert text to hashed feature vectors."""

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    expr,
    posexplode_outer,
    shiftright,
)

from tagloom.functions.hashing import DEFAULT_WIDTH
from tagloom.functions.text import Tokenizer, ascii_words, ngram_terms
from tagloom.kernels.vectors import hash_vectorize
from tagloom.operators.lemmas import Lexicon

VECTOR_TYPE = "STRUCT<buckets: ARRAY<INT>, counts: ARRAY<INT>, norm: DOUBLE>"


class TextFeaturizer(Transformer):
    """Transformer that adds ``vector``: signed counts of a text's hashed terms and their L2 norm.

    A feature's value is its count divided by the norm. Nothing is learned from the corpus, so a
    row's vector never depends on other rows and no shuffle is needed. Without a ``lexicon``,
    lemmatization is skipped. Null text is treated as empty.
    """

    def __init__(
        self,
        lexicon: Lexicon | None = None,
        *,
        tokenizer: Tokenizer = ascii_words,
        ngram_max: int = 2,
        width: int = DEFAULT_WIDTH,
        text_column: str = "message",
    ):
        super().__init__()
        if ngram_max not in (1, 2):
            raise ValueError(f"ngram_max must be 1 or 2, not {ngram_max}")
        if not 0 < width < 2**31:
            raise ValueError(f"width must be a positive 32-bit integer, not {width}")
        self.lexicon = lexicon
        self.tokenizer = tokenizer
        self.ngram_max = ngram_max
        self.width = width
        self.text_column = text_column

    def with_ngram_max(self, ngram_max: int) -> "TextFeaturizer":
        """Return a copy of this featurizer with the given ``ngram_max``."""
        return TextFeaturizer(
            self.lexicon,
            tokenizer=self.tokenizer,
            ngram_max=ngram_max,
            width=self.width,
            text_column=self.text_column,
        )

    def preload(self) -> None:
        """Broadcast the lexicon eagerly instead of on first use."""
        if self.lexicon is not None:
            self.lexicon.preload()

    def words(self) -> Column:
        """Return the text's tokens before lemmatization."""
        return coalesce(
            self.tokenizer(col(self.text_column)), array().cast("array<string>")
        )

    def add_lemmas(self, df: DataFrame, output_column: str = "lemmas") -> DataFrame:
        """Add an array column with each text's lemmas."""
        if self.lexicon is None:
            return df.withColumn(output_column, self.words())
        return self.lexicon.lemmatize(df, self.words(), output_column)

    def add_terms(self, df: DataFrame) -> DataFrame:
        """Add ``lemmas`` and ``terms``, the n-grams before hashing."""
        return self.add_lemmas(df).withColumn(
            "terms", ngram_terms(col("lemmas"), self.ngram_max)
        )

    def vector(self, lemmas: Column) -> Column:
        """Return the hashed feature vector for an array of lemmas.

        Spark's array functions are interpreted and would hash every occurrence of a term. The
        batch kernel is about five times faster, and shares one Python call with the lexicon
        lookup before it and the scoring after it.
        """
        ngram_max, width = self.ngram_max, self.width

        @arrow_udf(VECTOR_TYPE)
        def vectorize_udf(lemma_lists: pa.Array) -> pa.Array:
            return hash_vectorize(lemma_lists, ngram_max, width)

        return vectorize_udf(lemmas)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lemmatized = self.add_lemmas(dataset, "_lemmas")
        return lemmatized.withColumn("vector", self.vector(col("_lemmas"))).drop(
            "_lemmas"
        )


def explode_vector(df: DataFrame, *keys: str) -> DataFrame:
    """Explode non-zero ``vector`` entries into ``bucket_no``, ``signed_count`` and ``value``."""
    count = col("counts")[col("place")]
    return (
        df.select(*keys, "vector.*")
        .select("*", posexplode_outer("buckets").alias("place", "bucket_no"))
        .filter(col("place").isNotNull())
        .select(
            *keys,
            "bucket_no",
            count.alias("signed_count"),
            (count / col("norm")).alias("value"),
        )
    )


def collect_distinct_buckets(df: DataFrame) -> np.ndarray:
    """Collect the distinct non-null values of ``bucket_no`` in ascending order.

    They are sent to the driver as a bitmap, which is at most 192 KiB at the default width.
    """
    bitmap = (
        df.dropna(subset="bucket_no")
        .groupBy(shiftright("bucket_no", 6))
        .agg(bit_or(expr("shiftleft(1L, bucket_no & 63)")))
    )
    word_indices, bitmasks = map(np.asarray, bitmap.toArrow().columns)
    buckets = [64 * word_indices[(bitmasks >> bit) & 1 == 1] + bit for bit in range(64)]
    return np.sort(np.concatenate(buckets))
