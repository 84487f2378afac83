"""Check that every named query runs on edge-case and empty datasets."""

import math
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tagloom.llm import queries
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS
from tests.support import make_arrow_table

QUERIES = [
    queries.token_file_digests,
    queries.piece_round_trip,
    queries.packed_pieces,
    queries.near_copies,
    queries.backoff_scores,
    queries.license_labels,
    queries.predicted_languages,
    queries.page_texts,
    queries.nearest_vectors,
    queries.exact_copies,
]


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS * 2, [None] * 3, []], ids=["odd", "null", "empty"]
)
def test_queries_return_all_expected_ids(spark, tmp_path, texts):
    ids = [20 * i for i in range(len(texts))]
    vectors = [
        *((vec_id, [vec_id % 3, -0.5]) for vec_id in ids),
        (-20, [math.nan, 1]),
        (-40, None),
    ]
    languages = cycle(["xa", None, "xb"])
    tables = {
        "documents": (
            zip(ids, texts, languages),
            "doc_id long, text string, lang string",
        ),
        "pages": (zip(ids, texts), "page_id long, html string, url string"),
        "embeddings": (vectors if texts else [], "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        table = make_arrow_table(rows, schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat("clash", len(table)))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
        for query, rows in zip(QUERIES, results):
            assert {row[0] for row in rows} == set(ids), query.__name__
