"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import io
import json
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from spinledger.queries.statements import load_statement

Result = DataFrame | pa.Table


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_statement(data_dir, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    return pa.table(connect(data_dir).sql(load_statement(name)))


def rows(result: Result, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps in UTC."""
    table = _as_table(result)
    values = [table[column].to_pylist() for column in columns or table.column_names]
    return sort_rows(zip(*values))


def sort_rows(tuples) -> list[tuple]:
    """Sort tuples with nulls last. Floats only break ties, as they may have rounding errors."""

    def sort_key(row):
        exact_key = [
            (v is None, v) for v in (None if isinstance(v, float) else v for v in row)
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(tuples, key=sort_key)


def assert_same(
    result: Result, expected: pa.Table, json_columns: tuple[str, ...] = ()
) -> None:
    """Assert that schemas and rows match, ignoring row order and formatting in `json_columns`."""
    actual = _as_table(result)
    assert _signature(actual) == _signature(expected)
    actual = rows(_normalize_json_columns(actual, json_columns))
    expected = rows(_normalize_json_columns(expected, json_columns))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row)


def final_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a query's last step, as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _as_table(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type).removeprefix("large_").split("[")[0]) for f in table.schema
    ]


def _normalize_json_columns(table: pa.Table, columns: tuple[str, ...]) -> pa.Table:
    for column in columns:
        texts = [
            json.dumps(json.loads(text), sort_keys=True)
            for text in table[column].to_pylist()
        ]
        index = table.column_names.index(column)
        table = table.set_column(index, column, pa.array(texts, pa.string()))
    return table
