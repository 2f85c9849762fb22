"""Helpers for comparing Spark results against reference queries in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.sources.tables import TABLE_SCHEMAS, table_path
from ordermart.sql import expand_fragments

# Columns produced by floating-point division or model fitting. All others, including amounts, must match exactly.
INEXACT_COLUMNS = {
    "factor",
    "forecast_amount",
    "gap_seconds",
    "known_amount",
    "known_share",
    "mean_seconds",
    "orders_share",
    "p50_seconds",
    "p90_seconds",
    "predicted_amount",
    "retention",
    "share",
}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(expand_fragments(statement)).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_columns = sorted(table.column_names, key=lambda name: name in INEXACT_COLUMNS)
    table = table.sort_by([(name, "ascending") for name in sort_columns])
    # Cast temporal columns to strings, because a time zone offset can push a value outside Python's datetime range.
    columns = [
        column.cast(pa.string()) if pa.types.is_temporal(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _values_match(name: str, actual, expected) -> bool:
    if name in INEXACT_COLUMNS and actual is not None and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    names = expected.column_names
    assert actual.column_names == names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert row == expected_row or all(
            map(_values_match, names, row, expected_row)
        ), f"{names}: {row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(statement, data_dir))
