"""Helpers for comparing Spark results with DuckDB reference results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarterwatt.definitions import build_sql_definition

TOLERANCE = 1e-6


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Connect to an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def run_reference_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result as an Arrow table."""
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(build_sql_definition(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not _is_inexact_type(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column_name in expected.column_names:
        _assert_same_values(column_name, actual[column_name], expected[column_name])


def _is_inexact_type(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _assert_same_values(
    column_name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    if pa.types.is_list(expected.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), column_name
        _assert_same_values(
            column_name, pc.list_flatten(actual), pc.list_flatten(expected)
        )
        return
    assert actual.type == expected.type, column_name
    assert actual.is_null().equals(expected.is_null()), column_name
    if pa.types.is_floating(expected.type):
        np.testing.assert_allclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-9,
            atol=TOLERANCE,
            err_msg=column_name,
        )
    else:
        assert (
            actual.filter(pc.not_equal(actual, expected)).to_pylist() == []
        ), column_name
