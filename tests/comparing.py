"""Helpers for comparing job results with their reference SQL and with each other."""

import datetime
import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lectern.plain_sql import build_statements, prepend_common_ctes
from lectern.sources.tables import INPUT_TABLES

SQL_STATEMENTS = build_statements()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a query that can use the common CTEs of the reference SQL."""
    return run_sql(data_dir, prepend_common_ctes(sql))


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query with the common CTEs and return its rows as tuples."""
    return list(zip(*[column.to_pylist() for column in query(data_dir, sql).columns]))


def assert_matches_sql(result: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the job's reference SQL."""
    assert_same_rows(result.toArrow(), run_sql(data_dir, SQL_STATEMENTS[job_name]))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    rows = map(tuple, df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _sorted_rows(table: pa.Table) -> list[list]:
    def normalize(value):
        if isinstance(value, datetime.datetime):
            return value.astimezone(datetime.UTC).isoformat()
        return value if isinstance(value, float) else repr(value)

    rows = [[normalize(value) for value in row.values()] for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: [value for value in row if isinstance(value, str)]
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
