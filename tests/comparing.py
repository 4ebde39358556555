"""Compare a job's result with its reference SQL query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(tables_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, tables_dir: str, query: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(tables_dir, query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float round-off."""
    assert actual.column_names == expected.column_names
    assert [_format_type(t) for t in actual.schema.types] == [
        _format_type(t) for t in expected.schema.types
    ]
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(
            pc.list_value_length(actual), pc.list_value_length(expected), name
        )
        _assert_same_values(pc.list_flatten(actual), pc.list_flatten(expected), name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, atol=1e-12, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual.drop_null(), expected.drop_null(), name)
