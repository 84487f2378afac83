"""License detection using an exact set-similarity join (Xiao et al., 2008).

A text block matches a template when it contains at least a given fraction of the template's
distinct words. Words are sorted by ascending corpus frequency. Two sets can reach the required
overlap only if their prefixes intersect (prefix filter), the block has enough words (length
filter), and enough words follow the first common one (positional filter). Candidate pairs are then
verified on their full sets, so the join is exact. Only built-in Spark functions are used.

Blocks are lines, plus sliding word windows that span line breaks. The stride is the length of the
longest template and the window size is twice that, so some window contains the whole notice
regardless of line wrapping. A short template's words can co-occur in a window by chance (e.g. the
German "mit" near an Apache notice), so within windows they must also appear in order.

Texts are read once and never shuffled. Later stages see only the template words of each block.
The prefix filter is exact under any word order, so before frequencies are known it is applied to
whole texts with the longest words first. Windows are built only for texts that pass.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tagloom.functions.literals import array_of
from tagloom.llm.common import settle, select_doc_texts
from tagloom.llm.expressions import lower_ascii
from tagloom.llm.license_texts import PHRASES, TEMPLATES

_SEPARATORS = [code for code in range(128) if chr(code) not in ascii_lowercase + digits]
# Java regexes use a lookup table for listed characters, but test ranges sequentially.
WORD = "[^" + "".join(rf"\x{code:02X}" for code in _SEPARATORS) + "]+"
# Spark splits on a single literal character without compiling a regex.
LINES = "\n"
PARAGRAPHS = r"\n\s*\n"
MAX_TEMPLATE_WORDS = 100_000
LONG_TEMPLATE_WORDS = 10

LabelledTexts = Sequence[tuple[str, str]]


def _words(text: str) -> list[str]:
    words = re.findall(WORD, text.encode().lower().decode())
    if not words:
        raise ValueError(f"{text!r} has no words")
    return words


def _min_overlap(n_words: int, threshold: float) -> int:
    return math.ceil(Fraction(str(threshold)) * n_words)


def _get_prefix_words(
    templates: LabelledTexts, order: Sequence[str], threshold: float
) -> list[str]:
    """Return the templates' prefix words under ``order``. Every match contains at least one."""
    word_ranks = {word: rank for rank, word in enumerate(order)}
    prefix_words = set()
    for _, text in templates:
        words = sorted(set(_words(text)), key=word_ranks.get)
        prefix_words.update(
            words[: len(words) - _min_overlap(len(words), threshold) + 1]
        )
    return sorted(prefix_words)


def _has_any(words: Column, search_words: list[str]) -> Column:
    return exists(words, lambda word: word.isin(search_words))


def _phrase_positions(
    words: Column, present_words: Column, phrase: Sequence[str]
) -> Column:
    """Return the phrase's 0-based start positions, if all its words are in ``present_words``."""

    def starts_at(pos: Column) -> Column:
        return reduce(
            and_, (get(words, pos + i) == word for i, word in enumerate(phrase))
        )

    positions = F.filter(sequence(lit(0), size(words) - 1), starts_at)
    has_all = reduce(and_, (array_contains(present_words, word) for word in phrase))
    return when(has_all, positions).otherwise(array())


def _extract_match_features(
    texts: DataFrame,
    phrases: LabelledTexts,
    vocabulary: list[str],
    prefix_words: list[str],
    block_end: str,
    stride: int,
) -> DataFrame:
    """Extract each document's phrase positions and the template words of each block and window.

    Words are deduplicated within blocks, while windows keep their order and duplicates. Windows
    are null for texts that contain none of the ``prefix_words``.
    """
    search_words = sorted(
        {*vocabulary, *(word for _, phrase in phrases for word in _words(phrase))}
    )

    def tokenize_and_mask(block: Column) -> Column:
        words = regexp_extract_all(block, lit(WORD), 0)
        return transform(words, lambda word: when(word.isin(search_words), word))

    def filter_to_vocabulary(words: Column) -> Column:
        return F.filter(words, lambda word: word.isin(vocabulary))

    def extract_window(start: Column) -> Column:
        return filter_to_vocabulary(F.slice("words", start, 2 * stride))

    ascii_only = block_end in (LINES, PARAGRAPHS) and all(
        map(str.isascii, search_words)
    )
    lowered = lower_ascii(col("text"), keep_others=not ascii_only)
    blocks = transform(split(lowered, block_end), tokenize_and_mask)
    word_sets = transform("blocks", lambda block: array_compact(array_distinct(block)))
    present_words = flatten("sets")
    phrase_hits = (
        struct(
            lit(label).alias("label"),
            _phrase_positions(col("words"), present_words, _words(phrase)).alias(
                "places"
            ),
        )
        for label, phrase in phrases
    )
    starts = sequence(lit(1), greatest(size("words") - stride, lit(1)), lit(stride))
    windows = when(
        _has_any(present_words, prefix_words), transform(starts, extract_window)
    )
    return (
        texts.select("doc_id", blocks.alias("blocks"))
        .select("doc_id", flatten("blocks").alias("words"), word_sets.alias("sets"))
        .select(
            monotonically_increasing_id().alias("row_no"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            array(*phrase_hits)
            .cast("array<struct<label:string,places:array<long>>>")
            .alias("phrases"),
            transform("sets", filter_to_vocabulary).alias("blocks"),
            windows.alias("windows"),
        )
    )


def _order_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the template words by the number of blocks containing them, rarest first."""
    counts = dict(blocks.select(explode("words")).groupBy("col").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_template_prefixes(
    spark: SparkSession, templates: LabelledTexts, order: list[str], threshold: float
) -> DataFrame:
    """Return one row per prefix word of each template, with the template's sorted word ranks."""
    word_ranks = {word: rank for rank, word in enumerate(order)}
    rows = []
    for label, text in templates:
        ranks = [word_ranks[word] for word in dict.fromkeys(_words(text))]
        min_overlap = _min_overlap(len(ranks), threshold)
        rows.append(
            {
                "label": label,
                "template": sorted(ranks),
                "wording": ranks,
                "needed": min_overlap,
            }
        )
    structs = array_of(
        rows, "struct<label:string,template:array<int>,wording:array<int>,needed:int>"
    )
    prefix = F.slice("template", 1, size("template") - col("needed") + 1)
    ranked = spark.range(1, numPartitions=1).select(inline(structs))
    return ranked.select("*", posexplode(prefix).alias("template_place", "rank"))


def _lcs_length(ranks: Column, wording: Column) -> Column:
    """Return the longest common subsequence length. ``wording`` must not contain duplicates."""

    def update_tails(tails: Column, pos: Column) -> Column:
        """Update ``tails``, the smallest last value of an increasing subsequence of each length."""
        lower = F.filter(tails, lambda tail: tail < pos)
        return concat(lower, array(pos), F.slice(tails, size(lower) + 2, size(tails)))

    positions = array_remove(
        transform(ranks, lambda rank: array_position(wording, rank)), 0
    )
    return size(aggregate(positions, array().cast("array<long>"), update_tails))


def _matches(blocks: DataFrame, prefixes: DataFrame, order: list[str]) -> DataFrame:
    """Return each document's matched template labels and maximum containment score."""
    min_overlap = prefixes.agg(F.min("needed")).first()[0]
    frequent_first = lit(order[::-1])
    ranks = transform(
        "words", lambda word: len(order) - array_position(frequent_first, word)
    )
    prefix = F.slice("block", 1, greatest(size("block") - min_overlap + 1, lit(0)))
    block_prefixes = (
        blocks.filter(size("words") >= min_overlap)
        .select("row_no", "is_window", ranks.cast("array<int>").alias("ranks"))
        .withColumn("block", sort_array(array_distinct("ranks")))
        .select("*", posexplode(prefix).alias("block_place", "rank"))
    )
    length_filter = size("block") >= col("needed")
    max_overlap = least(
        size("block") - col("block_place"), size("template") - col("template_place")
    )
    ignore_order = ~col("is_window") | (size("template") >= LONG_TEMPLATE_WORDS)
    in_order = _lcs_length(col("ranks"), col("wording")) >= col("needed")
    return (
        block_prefixes.join(broadcast(prefixes), "rank")
        .filter(length_filter & (max_overlap >= col("needed")))
        .withColumn("overlap", size(array_intersect("block", "template")))
        .filter((col("overlap") >= col("needed")) & (ignore_order | in_order))
        .groupBy("row_no")
        .agg(
            collect_set("label").alias("template_labels"),
            F.max(col("overlap") / size("template")).alias("containment"),
        )
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.9,
    block_end: str = LINES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the license labels detected in each document.

    Words are delimited by ASCII punctuation, spaces and control characters, with A-Z lowercased.
    Blocks are split on the ``block_end`` pattern, such as ``LINES`` or ``PARAGRAPHS``. Notices that
    span blocks are matched in sliding windows, where a template with fewer than
    ``LONG_TEMPLATE_WORDS`` distinct words must reach the threshold with its words in order.

    The result has ``doc_id`` and ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` for phrase matches, which may span blocks; ``labels``, which also includes the
    matched templates; and ``score``: 1 if a phrase matches, otherwise the highest containment of a
    matched template, or 0. Labels are sorted and comma-separated. A text without words has zero
    counts, null positions and no labels. Duplicate rows and rows with null ids are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    template_words = [word for _, text in templates for word in set(_words(text))]
    if not 0 < len(template_words) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    vocabulary = sorted(set(template_words))
    texts = select_doc_texts(docs, id_col, text_col)
    stride = max(len(_words(text)) for _, text in templates)
    prefix_words = _get_prefix_words(
        templates, sorted(vocabulary, key=len, reverse=True), threshold
    )
    features = settle(
        _extract_match_features(
            texts, phrases, vocabulary, prefix_words, block_end, stride
        )
    )
    blocks, windows = (
        features.select(
            "row_no", explode(name).alias("words"), lit(is_window).alias("is_window")
        )
        for name, is_window in (("blocks", False), ("windows", True))
    )
    order = _order_by_frequency(blocks, vocabulary)
    prefixes = _build_template_prefixes(docs.sparkSession, templates, order, threshold)
    is_candidate = _has_any(
        col("words"), _get_prefix_words(templates, order, threshold)
    )
    matches = _matches(blocks.union(windows).filter(is_candidate), prefixes, order)

    positions = flatten("phrases.places")
    base_labels = F.filter("phrases", lambda phrase: size(phrase["places"]) > 0)[
        "label"
    ]
    return features.join(matches, "row_no", "left").select(
        "doc_id",
        "n_words",
        size(positions).cast("long").alias("n_base"),
        array_min(positions).alias("first_word"),
        array_max(positions).alias("last_word"),
        _format_labels(base_labels).alias("base_labels"),
        _format_labels(concat(base_labels, coalesce("template_labels", array()))).alias(
            "labels"
        ),
        when(size(positions) > 0, 1.0)
        .otherwise(zeroifnull("containment"))
        .alias("score"),
    )
