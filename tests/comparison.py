"""Helpers for comparing Spark results with reference SQL run on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns, then rounded floats, so floating-point error does not affect the order."""
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact = [str(value) for value, is_float in zip(row, float_mask) if not is_float]
        rounded = [
            f"{value + 0.0:.8e}"
            for value, is_float in zip(row, float_mask)
            if is_float and value is not None
        ]
        return exact, rounded, [value is None for value in row]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    row_pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    mismatches = [
        (row, expected_row)
        for row, expected_row in row_pairs
        if not all(map(_values_match, row, expected_row))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_table(actual.toArrow(), connection.sql(sql).to_arrow_table())
