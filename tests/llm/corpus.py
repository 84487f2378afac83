"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

WORDS = [
    "".join(parts)
    for parts in product(["ka", "lo", "Mi", "ré", "tu", "sch", "ön"], repeat=3)
]

# Column names the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "ids start length piece n_tokens count digest salt key row label score bucket shard chunk "
    "offset sequence_id component_id kept words size rank n_chars _salt _row _hash _rank"
).split()


def generate_text(n_words: int, seed: int, vocabulary: list[str] = WORDS) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "1984 … !!",
    "It's  spaced   out ,\n\n and 'll wrap \n",
    " lead and trail ",
    "wide \u00a0 space \u2003 here \u3000 too \u0085 x \x1c y",
    "ΟΔΟΣ İstanbul e\u0301 \u0301 ǅ ß K",
    "東京は晴れ 😀 \U00020000 \x00 �",
    "▁marked▁ <s> <unk> <0x41> <|endoftext|> <|startoftext|>",
    " " * 75 + "deep" + " " * 33,
    "a" * 3000,
    "\r\r\r;\r\n",
    generate_text(60_000, seed=1),
]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts plus a duplicate row, an ID with two texts, and null and extreme IDs."""
    duplicate_row = 50, generate_text(30, seed=2)
    extra_rows = [
        duplicate_row,
        duplicate_row,
        (51, "one text"),
        (51, "another text"),
        (None, "no id"),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]


def create_documents_df(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs and add the ``CONFLICTING_COLUMNS``."""
    df = make_dataframe(spark, rows, "doc_id long, text string").coalesce(n_partitions)
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})
