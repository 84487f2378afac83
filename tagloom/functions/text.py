"""Text normalization, tokenization and n-gram extraction."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    greatest,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    translate,
    zip_with,
)

Tokenizer = Callable[[Column], Column]

# Contractions that are split into two tokens after the third letter.
FUSED_WORDS = ("cannot", "gimme", "lemme", "gonna", "wanna", "gotta")
_FUSED_WORD_LOOKAHEAD = f"(?=(?:{'|'.join(FUSED_WORDS)})(?![a-z0-9]))"


def _lowercase(text: Column) -> Column:
    return lower(coalesce(text, lit("")))


@dataclass(frozen=True)
class PatternTokenizer:
    """Tokenizer that extracts all matches of a Java regular expression from lowercased text.

    Any function that maps a text column to an array of strings can be used as a tokenizer, but
    a ``PatternTokenizer`` can also be saved with a model.
    """

    pattern: str

    def __call__(self, text: Column) -> Column:
        return regexp_extract_all(_lowercase(text), lit(self.pattern), 0)


ascii_words = PatternTokenizer(f"{_FUSED_WORD_LOOKAHEAD}...|[a-z0-9]+")
unicode_words = PatternTokenizer(r"[\p{L}\p{Nd}]+")


def normalize(text: Column) -> Column:
    """Lowercase the text and replace everything except ASCII letters and digits with spaces."""
    return regexp_replace(_lowercase(text), "[^a-z0-9]", " ")


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 if the text is null or has none."""
    return size(ascii_words(text))


def ngram_terms(tokens: Column, ngram_max: int) -> Column:
    """Return the unigrams, followed by space-joined bigrams if ``ngram_max`` is 2."""
    if ngram_max == 1:
        return tokens
    n_bigrams = greatest(size(tokens) - 1, lit(0))
    bigrams = zip_with(
        F.slice(tokens, 1, n_bigrams),
        F.slice(tokens, 2, n_bigrams),
        lambda left, right: concat(left, lit(" "), right),
    )
    return concat(tokens, bigrams)


def display_name(label: Column) -> Column:
    """Format a label for display, e.g. ``non-food_items`` becomes ``Non-Food Items``."""
    segments = regexp_extract_all(translate(label, "_", " "), lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(segments, lambda segment: initcap(segment)), "")
