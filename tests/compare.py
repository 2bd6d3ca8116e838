"""Helpers for comparing Spark results with DuckDB queries or expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tiffinlake.plans import tables_sql
from tiffinlake.star.tables import METADATA_COLUMNS, FACT_CAMPAIGNS, TABLES
from tiffinlake.storage.warehouse import Warehouse

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
    return conn


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert actual_df.dtypes == list(zip(expected.columns, types)), (
            actual_df.dtypes,
            types,
        )
        assert_same_rows(actual_df, expected.fetchall())


def assert_tables_match_sql(
    warehouse: Warehouse, data_dir: str, but: Sequence[str] = ()
) -> None:
    """Assert that all 13 tables match a single load of the exports, ignoring columns in `but`."""
    projection = f"COLUMNS(lambda name: NOT list_contains({['', *but]}, name))"
    for table in TABLES:
        query_name = (
            "FACT_CAMPAIGNS_WITHOUT_LOAD_TIME"
            if table is FACT_CAMPAIGNS
            else table.name.upper()
        )
        expected_sql = f"SELECT {projection} FROM ({getattr(tables_sql, query_name)})"
        actual_df = warehouse.read(table.name).drop(
            *METADATA_COLUMNS, "loaded_at", *but
        )
        assert_matches_sql(actual_df, data_dir, expected_sql)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
