"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.crosscheck import build_reference_sql, statements
from tillstar.sources.tables import SCHEMAS

# Columns that differ from run to run.
_NONDETERMINISTIC_COLUMNS = {"loaded_at", "files_before", "files_after"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def query_duckdb(
    data_dir: str, sql: str, views: Sequence[str] = ("sales",)
) -> list[tuple]:
    """Register the reference queries named in ``views``, run ``sql`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        for name in views:
            connection.execute(f"CREATE VIEW {name} AS {build_reference_sql(name)}")
        return connection.execute(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], in_order=False
) -> None:
    """Assert that the rows are equal, comparing floats to nine significant digits."""
    if not in_order:
        actual = sorted(actual, key=_row_sort_key)
        expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: pa.Table, query_name: str, data_dir: str, ignore_order=False
) -> None:
    """Assert that ``result`` has the same schema and rows as its reference SQL query.

    Row order is also checked if the query is sorted, unless ``ignore_order`` is set.
    """
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_reference_sql(query_name)).to_arrow_table()
    assert result.column_names == expected.column_names
    deterministic_columns = [
        column
        for column in result.column_names
        if column not in _NONDETERMINISTIC_COLUMNS
    ]
    result, expected = result.select(deterministic_columns), expected.select(
        deterministic_columns
    )
    assert _get_column_types(result) == _get_column_types(
        expected
    ), f"{_get_column_types(result)} instead of {_get_column_types(expected)}"
    is_sorted = (
        re.search(r"^ORDER BY", statements()[query_name], re.MULTILINE) is not None
    )
    assert_same_rows(
        _to_tuples(result),
        _to_tuples(expected),
        in_order=is_sorted and not ignore_order,
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _get_column_types(table: pa.Table) -> list[str]:
    return [
        f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
        for dtype in table.schema.types
    ]


def _row_sort_key(row: tuple) -> tuple:
    """Return a nulls-first sort key, rounding floats so numerical noise does not affect order."""
    return tuple(
        (value is not None, f"{value + 0.0:.6g}" if isinstance(value, float) else value)
        for value in row
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
