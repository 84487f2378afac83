"""Tests for exact deduplication, including data skew and hash collisions."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql.functions import col, concat, length, lit, when

from tagloom.llm import exact_dedup
from tagloom.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.llm.plans import recorded_plans
from tests.support import to_multiset


def reference_groups(rows) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (i, keep_id, len(ids), i == keep_id, sha256(text).hexdigest()) for i in ids
        )
    return expected


def test_handles_edge_cases_and_non_ascii_text_without_python_udfs(spark):
    texts = [
        "Straße É",
        "STRAßE É",
        "straße é",
        "Same",
        "sAME",
        "same ",
        "\u212a",
        "k",
        "NO ID",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100)) + [(None, "alone")]
    with recorded_plans() as plans:
        assert to_multiset(
            find_exact_duplicates(create_documents_df(spark, rows))
        ) == reference_groups(rows)
    assert len(plans) > 1 and not re.search("Python|Arrow|Pandas", "".join(plans))


def make_skewed_corpus(spark):
    text = when(col("id") % 3 == 0, "Hot").otherwise(concat(lit("t"), col("id") % 5000))
    return spark.range(0, 12_000, 1, 32).select(
        col("id").alias("doc_id"), text.alias("text")
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs_df = make_skewed_corpus(spark)
    result_df = find_exact_duplicates(
        docs_df, digest=lambda text: length(text) % 2
    ).drop("digest")
    assert to_multiset(result_df) == Counter(
        row[:4] for row in reference_groups(docs_df.collect())
    )


def test_hot_key_is_aggregated_in_salted_groups(spark, monkeypatch):
    docs_df = make_skewed_corpus(spark)
    original_merge = exact_dedup._across_salts
    group_sizes = []

    def merge_spy(groups_df):
        group_sizes.extend(
            row.n_members for row in groups_df.where("text = 'hot'").collect()
        )
        return original_merge(groups_df)

    monkeypatch.setattr(exact_dedup, "_across_salts", merge_spy)
    assert to_multiset(find_exact_duplicates(docs_df)) == reference_groups(
        docs_df.collect()
    )
    assert group_sizes == [500] * 8


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
