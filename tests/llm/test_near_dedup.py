"""Check MinHash similarity estimates and compare clusters against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm.kernels.minhash import (
    compute_overlap_sizes,
    probe_orders,
    shingle_sets,
    compute_signatures,
)
from tagloom.llm.near_dedup import NearDuplicates
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import to_multiset


def reference_shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_clusters(rows, width: int = 5) -> Counter:
    doc_shingles = [(doc_id, reference_shingles(text, width)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (a, left), (b, right) in combinations(
        [s for s in doc_shingles if s[0] is not None and s[1]], 2
    ):
        if roots[a] != roots[b] and 7 * len(left & right) >= 3 * (
            len(left) + len(right)
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    assignments = [
        (doc_id, len(shingles), roots[doc_id] if shingles else doc_id)
        for doc_id, shingles in doc_shingles
    ]
    return Counter((*row, row[0] == row[2]) for row in assignments)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


TEXTS = st.text("aAbÉé \t\n\x0b\u00a0", max_size=30)


@given(TEXTS, TEXTS)
def test_overlap_sizes_match_exact_intersection_and_union(left, right):
    (intersection_size,), (union_size,) = compute_overlap_sizes(
        pa.array([left]), pa.array([right]), 3
    )
    left = reference_shingles(left, 3)
    right = reference_shingles(right, 3)
    assert (intersection_size, union_size) == (len(left & right), len(left | right))


@pytest.mark.parametrize("n_shared", [3, 30, 3000])
def test_signatures_estimate_jaccard_similarity_despite_empty_bins(n_shared):
    texts = []
    for pair in range(100):
        words = [f"{pair}-{n}" for n in range(n_shared * 4 // 3)]
        texts += [" ".join(words), " ".join(words[:n_shared])]
    signatures = compute_signatures(
        *shingle_sets(pa.array(texts), 1), probe_orders(240)
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        0.75, abs=0.015
    )


def test_clusters_match_reference_for_edits_chains_shared_passages_and_edge_cases(
    spark,
):
    original = generate_text(150, 10)
    passage = generate_text(80, 11)
    chain_words = generate_text(400, 12).split()
    texts = [
        *(apply_random_edits(original, seed % 9, seed) for seed in range(150)),
        *(
            f"{passage} {generate_text(2 + seed % 40, seed)}"
            for seed in range(100, 180)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *[generate_text(40, 13), generate_text(40, 13).replace("k", "K")] * 40,
        *("a b c d e f g h", "a b c d e f g", "a b c d e f", "a b", "A  b", "a b c"),
    ]
    rows = make_edge_case_rows() + list(
        zip(random.Random(0).sample(range(100, 2000), len(texts)), texts)
    )
    assert to_multiset(
        NearDuplicates().components(create_documents_df(spark, rows))
    ) == reference_clusters(rows)


def test_links_near_duplicates_that_do_not_match_their_bucket_hub(spark):
    # With one band, most documents share an LSH bucket and hub. Only paired documents match.
    shared_prefix = " ".join(f"common{n}" for n in range(400))
    rows = [
        (
            2 * pair + member,
            " ".join([shared_prefix, *(f"own{pair}-{n}" for n in range(100 + member))]),
        )
        for pair in range(12)
        for member in range(2)
    ]
    result_df = NearDuplicates(width=1, bands=1, rows_per_band=1).components(
        create_documents_df(spark, rows)
    )
    assert to_multiset(result_df) == reference_clusters(rows, width=1)
    assert result_df.filter("kept").count() == 12


def test_candidate_pairs_scale_linearly_with_cluster_size(spark, monkeypatch):
    confirm = NearDuplicates._confirmed
    pair_counts = []
    original = generate_text(150, 10)

    def count_and_confirm(self, edges, texts):
        pair_counts.append(edges.count())
        return confirm(self, edges, texts)

    monkeypatch.setattr(NearDuplicates, "_confirmed", count_and_confirm)
    rows = [
        (seed, apply_random_edits(original, seed % 7, seed)) for seed in range(2000)
    ]
    assert NearDuplicates().components(create_documents_df(spark, rows)).count() == 2000
    assert sum(pair_counts) < 10 * len(rows)


def test_empty_input_returns_no_clusters(spark):
    assert NearDuplicates().components(create_documents_df(spark, [])).collect() == []
