"""Compare backtracking against BPE merging, and the codec against the SentencePiece library."""

from collections import Counter
from hashlib import sha256

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import queries, sentence_pieces
from tagloom.llm.common import get_tokenizer_path
from tagloom.llm.kernels.backtracking import BacktrackingEncoder, merge
from tagloom.llm.queries import PIECE_MODEL
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.support import to_multiset, get_executed_plan, make_dataframe


@pytest.fixture(scope="module")
def codec():
    return sentence_pieces.load_codec(get_tokenizer_path(PIECE_MODEL))


def test_backtracks_when_longest_match_is_incompatible_with_next_token():
    encoder = BacktrackingEncoder({"a": 0, "b": 0, "c": 0, "bc": -1, "ab": -2})
    assert [encoder.pieces[piece_id] for piece_id in encoder.split("abc")] == [
        "a",
        "bc",
    ]


@settings(max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), max_size=25
    ),
    st.text("ab", max_size=40),
)
def test_backtracking_matches_merging_for_any_vocabulary_with_tied_scores(scores, text):
    scores = {"a": 0, "b": 0} | scores
    encoder = BacktrackingEncoder(scores)
    assert [encoder.pieces[piece_id] for piece_id in encoder.split(text)] == merge(
        text, scores
    )


@settings(deadline=None, max_examples=300)
@given(data=st.data())
def test_encode_matches_library(codec, piece_library, data):
    pieces = st.integers(0, piece_library.get_piece_size() - 1).map(
        piece_library.id_to_piece
    )
    parts = pieces | st.text(max_size=4) | st.integers(1, 40).map(" ".__mul__)
    texts = data.draw(
        st.lists(st.lists(parts, max_size=12).map("".join), min_size=1, max_size=3)
    )
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(piece_library.encode, texts)
    )


def test_encode_matches_library_for_all_pieces_and_repeated_spaces(
    codec, piece_library
):
    pieces = map(piece_library.id_to_piece, range(piece_library.get_piece_size()))
    texts = [
        *(f"\n{piece}{piece}" for piece in pieces),
        *(" " * n + "x" for n in range(130)),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == piece_library.encode(
        texts, num_threads=1
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 28705, 229, 153, 132]) | st.integers(0, 300),
        max_size=8,
    )
)
def test_decode_matches_library(codec, piece_library, ids):
    id_lists = pa.array([ids, ids[::-1]], pa.list_(pa.int32()))
    assert codec.decode(id_lists).to_pylist() == [
        piece_library.decode(x) for x in (ids, ids[::-1])
    ]


def test_edge_case_rows_round_trip_without_shuffle(spark, piece_library):
    rows = make_edge_case_rows()
    model_path = get_tokenizer_path(PIECE_MODEL)
    encoded_df = sentence_pieces.encode(create_documents_df(spark, rows), model_path)
    expected = [(i, piece_library.encode(text or "")) for i, text in rows]
    assert sorted(map(str, map(tuple, encoded_df.collect()))) == sorted(
        map(str, expected)
    )
    decoded_df = sentence_pieces.decode(encoded_df, model_path)
    assert to_multiset(decoded_df) == Counter(
        (i, piece_library.decode(ids)) for i, ids in expected
    )
    assert "Exchange" not in get_executed_plan(decoded_df)


def test_handles_null_ids_out_of_vocabulary_ids_and_empty_input(spark):
    rows = [(1, None), (2, []), (3, [264, None]), (4, [32_000]), (5, [-1]), (6, [264])]
    model_path = get_tokenizer_path(PIECE_MODEL)
    decoded_df = sentence_pieces.decode(
        make_dataframe(spark, rows, "doc_id long, ids array<long>"), model_path
    )
    assert dict(decoded_df.collect()) == {
        1: "",
        2: "",
        3: None,
        4: None,
        5: None,
        6: "a",
    }
    assert (
        sentence_pieces.encode(create_documents_df(spark, []), model_path).collect()
        == []
    )


def test_round_trip_query_matches_library_ids_and_text(
    spark, small_data, piece_library
):
    expected = []
    for row in pd.read_parquet(f"{small_data}/documents.parquet").itertuples():
        ids = piece_library.encode(row.text or "")
        texts = ",".join(map(str, ids)), piece_library.decode(ids)
        expected.append(
            (row.doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert to_multiset(queries.piece_round_trip(spark, small_data)) == Counter(expected)
