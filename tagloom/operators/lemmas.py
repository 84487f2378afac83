"""Noun lemmatization with a DataFrame-backed lexicon."""

from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tagloom.kernels.vectors import lemmatize_words
from tagloom.operators.row_keys import ROW_KEY, join_by_row_key
from tagloom.operators.skew import salted_join, top_per_group

MAX_BROADCAST_FORMS = 1_000_000

# English (plural suffix, singular replacement) pairs, in priority order.
SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)
_CANDIDATE_SORT_KEYS = ("length", "differs", "rank", "lemma")


class Lexicon:
    """Known ``nouns`` (lemma) and irregular forms in ``exceptions`` (form, lemma, entry_no).

    A word's candidates are the word itself, followed by its listed exceptions or, if it has none,
    the results of ``SUFFIX_RULES``. Its lemma is the shortest candidate that is a known noun, with
    ties broken by candidate order. If no candidate is a known noun, the word is left unchanged.
    Every word is treated as a noun.
    """

    def __init__(
        self,
        nouns: DataFrame,
        exceptions: DataFrame,
        broadcast_limit: int = MAX_BROADCAST_FORMS,
    ):
        self.nouns = nouns
        self.exceptions = exceptions
        self._broadcast_limit = broadcast_limit

    def changes(self) -> DataFrame:
        """Return ``form``, ``lemma`` and ``irregular`` for words that differ from their lemma."""
        best_candidates = top_per_group(
            self._candidates(), ["form"], _CANDIDATE_SORT_KEYS, 1
        )
        return best_candidates.filter("differs").select("form", "lemma", "irregular")

    def lemmatize(self, df: DataFrame, words: Column, output_column: str) -> DataFrame:
        """Lemmatize an array of words and add the result as ``output_column``.

        Within the broadcast limit, this is a lookup with no shuffle. Above it, the words are
        joined to the lexicon and reassembled in their original order.
        """
        lookup = self._lookup
        if lookup is None:
            return self._lemmatize_by_join(df, words, output_column)

        @arrow_udf("array<string>")
        def lemmatize_udf(word_lists: pa.Array) -> pa.Array:
            return lemmatize_words(word_lists, *lookup.value)

        return df.withColumn(output_column, lemmatize_udf(words))

    def preload(self) -> None:
        """Broadcast the lookup table eagerly instead of on first use."""
        _ = self._lookup

    def _candidates(self) -> DataFrame:
        """Return one row per word form and candidate lemma that is a known noun.

        The suffix rules are applied in reverse, from nouns to plurals, so the result depends only
        on the lexicon and the corpus vocabulary never has to be computed.
        """
        nouns = self.nouns.select("lemma").filter("lemma != ''")
        plural_exprs = [
            f"CASE WHEN endswith(lemma, '{singular}') "
            f"THEN left(lemma, length(lemma) - {len(singular)}) || '{plural}' END"
            for plural, singular in SUFFIX_RULES
        ]
        forms = posexplode(expr(f"array(lemma, {', '.join(plural_exprs)})"))
        exception_forms = self.exceptions.select(col("form").alias("listed"))
        regular = (
            nouns.select(
                "lemma", forms.alias("rank", "form"), lit(False).alias("irregular")
            )
            .dropna(subset="form")
            .join(exception_forms, expr("form = listed AND form != lemma"), "left_anti")
        )
        irregular = self.exceptions.join(nouns, "lemma", "left_semi").selectExpr(
            "lemma", "entry_no AS rank", "form", "true AS irregular"
        )
        candidates = regular.unionByName(irregular)
        return candidates.selectExpr(
            "*", "length(lemma) AS length", "form != lemma AS differs"
        )

    @cached_property
    def _lookup(self) -> Broadcast | None:
        """The broadcast candidates, or None if they exceed the broadcast limit.

        They are sorted by priority so that a word's first match is its lemma.
        """
        candidates = self._candidates().limit(self._broadcast_limit + 1).toArrow()
        if candidates.num_rows > self._broadcast_limit:
            return None
        ordered = candidates.sort_by(
            [(name, "ascending") for name in _CANDIDATE_SORT_KEYS]
        )
        columns = [ordered[name].combine_chunks() for name in ("form", "lemma")]
        return self.nouns.sparkSession.sparkContext.broadcast(columns)

    def _lemmatize_by_join(
        self, df: DataFrame, words: Column, output_column: str
    ) -> DataFrame:
        def build_lemma_arrays(keyed_df: DataFrame) -> DataFrame:
            forms = keyed_df.select(ROW_KEY, posexplode(words).alias("place", "form"))
            indexed_lemma = struct("place", coalesce("lemma", "form").alias("lemma"))
            return (
                salted_join(forms, self.changes(), "form", "left")
                .groupBy(ROW_KEY)
                .agg(sort_array(collect_list(indexed_lemma))["lemma"].alias("_found"))
            )

        lemmas = coalesce("_found", array().cast("array<string>"))
        return (
            join_by_row_key(df, build_lemma_arrays)
            .withColumn(output_column, lemmas)
            .drop("_found")
        )
