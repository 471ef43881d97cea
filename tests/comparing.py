"""Helpers for comparing Spark and DuckDB query results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def list_parquet_files(directory):
    """List the Parquet files under a directory recursively. Every write generates new file names."""
    return sorted(Path(directory).rglob("*.parquet"))


def as_arrow(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def as_pandas(result):
    return as_arrow(result).to_pandas()


def collect_sorted_rows(result, *columns):
    """Return the rows as sorted tuples, with timezone-aware timestamps converted to naive UTC."""
    table = as_arrow(result)
    values = [
        map(_plain, table[name].to_pylist()) for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_results_equal(actual, expected):
    """Assert that two results have the same columns and rows, ignoring row order and floating-point error."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert_rows_equal(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_rows_equal(actual, expected):
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _values_match(left, right)
    ]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def _plain(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row):
    exact_key = [
        (value is not None, str(value) if isinstance(value, list) else value)
        for value in _mask_floats(row)
    ]
    return exact_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _mask_floats(row):
    return [0 if isinstance(value, float) else value for value in row]


def _values_match(left, right):
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
