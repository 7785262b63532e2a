"""Run SQL statements in DuckDB and compare results, ignoring row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tidegate.plans import statements

TABLES = (
    "telemetry",
    "telemetry_lines",
    "feed_messages",
    "vessel_metadata",
    "vessel_register",
    "gates",
    "gate_revisions",
    "sea_regions",
    "ports",
)
STATEMENTS = statements.load(statements.FOLDER)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_named_statement(
    data_dir: str, name: str, outer_query: str | None = None
) -> pa.Table:
    """Run a named statement, optionally applying `outer_query` to its result."""
    sql_by_name = {
        **STATEMENTS,
        "final": f"-- uses: {name}\n{outer_query or f'FROM {name}'}\n",
    }
    return run_sql(data_dir, statements.standalone("final", sql_by_name))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    # Sort by non-float columns first so floating-point error cannot misalign the rows being compared.
    columns.sort(key=lambda column: pa.types.is_floating(column.type))

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that both tables have the same columns in the same order and the same rows in any order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
