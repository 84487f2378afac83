"""Test Simple-8b word packing and write/read round trips for segments and full corpora."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.common import get_tokenizer_path
from tagloom.llm.kernels.simple8b import (
    BITS,
    IDS_PER_BLOCK,
    COUNTS,
    encode_segment,
    pack_words,
    parse_segment,
)
from tagloom.llm.queries import WORD_TOKENIZER
from tagloom.llm.token_files import read_token_files, write_token_files
from tagloom.session import overridden
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text


@st.composite
def runs_of_ids(draw) -> np.ndarray:
    rng = np.random.default_rng(draw(st.integers(0, 99)))
    bits_and_length = st.tuples(st.integers(0, 32), st.integers(1, 700))
    runs = draw(st.lists(bits_and_length, min_size=1, max_size=8))
    return np.concatenate([rng.integers(0, 2**bits, n, np.uint32) for bits, n in runs])


def reference_words(values: list[int]) -> list[int]:
    words, offset = [], 0
    while offset < len(values):
        remaining = values[offset : (offset // IDS_PER_BLOCK + 1) * IDS_PER_BLOCK]
        for selector, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS)):
            if count <= len(remaining) and max(remaining[:count]) < 2**bits:
                slots = (
                    value << slot * bits for slot, value in enumerate(remaining[:count])
                )
                words.append(selector << 60 | sum(slots))
                offset += count
                break
    return words


@settings(deadline=None)
@given(runs_of_ids())
def test_pack_words_matches_greedy_reference(ids):
    assert pack_words(ids)[0].tolist() == reference_words(ids.tolist())


@settings(deadline=None)
@given(runs_of_ids(), st.integers(1, 32), st.data())
def test_any_segment_slice_round_trips(ids, escape_bits, data):
    encoded = encode_segment(
        ids, np.array([0, len(ids)]), np.array([9]), 0, escape_bits
    )
    segment = parse_segment(encoded)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert (
        len(encoded) % 8 == 0
        and len(segment.escapes) == (ids >= 2**escape_bits - 1).sum()
    )
    assert (segment.ids(0, len(ids)) == ids).all()
    assert (segment.ids(start, stop) == ids[start:stop]).all()


def test_escaping_rare_large_ids_preserves_packing_density():
    ids = np.tile(np.array([1, 2, 3, 1, 2, 2**31, 1, 2, 3, 1], np.uint32), 100)
    escaped, unescaped = (
        parse_segment(encode_segment(ids, np.array([0, 1000]), np.array([1]), 0, bits))
        for bits in (3, 32)
    )
    assert len(escaped.words) == 50 and len(unescaped.words) > 200


def test_parse_segment_rejects_invalid_bytes():
    with pytest.raises(ValueError, match="not a segment"):
        parse_segment(bytes(64))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = make_edge_case_rows() + [
        (1000 - n, generate_text(n, seed=n)) for n in range(300)
    ]
    corpus_dir = tmp_path_factory.mktemp("tokens") / "with space"
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            create_documents_df(spark, rows),
            str(corpus_dir),
            get_tokenizer_path(WORD_TOKENIZER),
            2,
        )
    return rows, corpus_dir


def test_edge_case_rows_round_trip_in_id_order_with_contiguous_offsets(
    spark, corpus, library_ids
):
    rows, corpus_dir = corpus
    (corpus_dir / "tokens-0000000-999999.s8b").write_bytes(
        b"left by an attempt that was lost"
    )
    actual = read_token_files(spark, str(corpus_dir)).orderBy("start").collect()
    expected = Counter((i, (*library_ids(WORD_TOKENIZER, text), 2)) for i, text in rows)
    assert (
        Counter((row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in actual)
        == expected
    )
    sorted_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *sorted_ids]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert len(list(corpus_dir.glob("*.s8b"))) > 4


@pytest.mark.parametrize("low, high", [(50, 51), (760, 905), (100, 200), (9, 3)])
def test_doc_id_range_read_matches_filtered_full_scan(spark, corpus, low, high):
    expected_df = read_token_files(spark, str(corpus[1])).where(
        f"doc_id BETWEEN {low} AND {high}"
    )
    result_df = read_token_files(spark, str(corpus[1]), (low, high))
    assert sorted(result_df.collect()) == sorted(expected_df.collect())


def test_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    args = (
        create_documents_df(spark, []),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_digest_query_matches_library_token_ids(spark, small_data, library_ids):
    documents = pd.read_parquet(f"{small_data}/documents.parquet")
    expected = []
    start = 0
    for row in documents.sort_values("doc_id").itertuples():
        ids = np.array([*library_ids(WORD_TOKENIZER, row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_digests(spark, small_data).collect()) == expected
