"""Check that queries with a SQL equivalent exactly match its result in DuckDB."""

import pytest

from tagloom.llm import queries, queries_sql
from tests.support import assert_same_table, run_duckdb_query

CASES = [
    (queries.near_copies, queries_sql.NEAR_DUPLICATES),
    (queries.license_labels, queries_sql.LICENSE_LABELS),
    (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
]


@pytest.mark.parametrize(
    "query, sql", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    assert_same_table(
        query(spark, medium_data).toArrow(), run_duckdb_query(medium_data, sql)
    )
