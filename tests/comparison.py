"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from startally import schemas
from startally.sources.tables import table_path
from startally.statements import prepend_shared_definitions


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples with timezone-aware timestamps."""
    return _to_tuples(df.toArrow())


def written_lines(folder: Path) -> list[str]:
    """Read the lines of all part files in filename order, without using Spark."""
    return [
        line
        for part_file in sorted(folder.glob("part-*"))
        for line in part_file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def _run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            path = Path(table_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB statement with access to the tables and shared definitions, and return its rows."""
    return _to_tuples(_run_sql(prepend_shared_definitions(statement), data_dir))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value.astimezone(UTC) if isinstance(value, datetime) else value
        for value in row
        if not isinstance(value, float)
    ]
    return repr(exact_values), [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that a result matches the column names, types and rows of a self-contained DuckDB statement."""
    expected = _run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))
