"""Helpers for comparing Spark results with each other, with expected rows and with the reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gemtally import plain_sql
from gemtally.concurrency import run_concurrently
from gemtally.plans.catalog import PUBLISHED_TABLES
from gemtally.sources.schemas import SCHEMAS
from gemtally.sources.warehouse import Warehouse

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table, schema in SCHEMAS.items():
            path = Path(data_dir, f"{table}.parquet")
            if files := [path] if path.is_file() else list(path.glob("*.parquet")):
                connection.read_parquet(list(map(str, files))).create_view(table)
            else:
                connection.sql(
                    f"CREATE TABLE {table} ({schema.replace('TIMESTAMP_LTZ', 'TIMESTAMPTZ')})"
                )
        return connection.sql(plain_sql.build_statement(name)).to_arrow_table()


def collect_rows(rows: Rows) -> list[tuple]:
    """Collect rows as tuples of Python values, preserving their order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(result: DataFrame | pa.Table, name: str, data_dir: str) -> None:
    """Assert that a result has the same columns, types and rows as the named reference SQL statement."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(name, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"found {_column_types(actual)}, expected {_column_types(expected)}"
    assert_same_rows(actual, expected)


def assert_tables_match_sql(
    spark: SparkSession, root: str, table_names: Iterable[str], data_dir: str
) -> None:
    """Assert that each named stored table matches the result of its reference SQL statement."""
    warehouse = Warehouse(spark, root)
    run_concurrently(
        spark,
        lambda name: assert_matches_sql(
            warehouse.read(PUBLISHED_TABLES[name]), name, data_dir
        ),
        list(table_names),
    )


def list_table_files(root: str) -> set[str]:
    """Return the paths of a warehouse's data files. Every write creates files with new names."""
    return {str(path) for path in Path(root).rglob("*.parquet")}


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (0, round(value, 6)) if isinstance(value, int | float) else (1, repr(value))
        for value in row
    ]


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right
