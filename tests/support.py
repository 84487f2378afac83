"""Helpers for building small tables and comparing results."""

from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.schema import N_LABELS
from tests.by_hand import weighted_f1


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a Spark DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def weights_by_label(df: DataFrame) -> dict[str, dict[int, float]]:
    """Collect (label, bucket, weight) rows into a ``{label: {bucket: weight}}`` mapping."""
    weights = defaultdict(dict)
    for label, bucket, weight in df.collect():
        assert bucket not in weights[label]
        weights[label][bucket] = weight
    return weights


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def compute_f1_against_reviews(predictions: pd.DataFrame, data_dir: str) -> float:
    """Compute the weighted F1 of predicted ``flags`` against the valid reviews in ``data_dir``."""
    reviews = pd.read_parquet(f"{data_dir}/reviews.parquet").dropna()
    is_valid = reviews.actual.map(
        lambda flags: len(flags) == N_LABELS and set(flags) <= {0, 1}
    )
    joined = reviews[is_valid].merge(predictions, on="id")
    return weighted_f1(joined.actual, joined["flags"])
