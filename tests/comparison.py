"""Helpers for comparing Spark results with the reference SQL definitions."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starmill.definitions import build_sql_definition
from tests.samples import EXTRACT_COLUMNS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB over a folder of extracts."""
    with duckdb.connect() as connection:
        for table in EXTRACT_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def get_expected_rows(name: str, data_dir: str) -> list[dict]:
    """Return the rows produced by the named SQL definition."""
    return run_sql(build_sql_definition(name), data_dir).to_pylist()


def collect_rows(df: DataFrame) -> Counter:
    """Collect a DataFrame into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and unordered rows, comparing floats to 11 significant digits."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, f"surplus: {extra[:5]}, missing: {missing[:5]}"


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(zip(*map(_values, table.columns), strict=True))


def _values(column: pa.ChunkedArray) -> list:
    if pa.types.is_floating(column.type):
        return [
            value if value is None else f"{value + 0.0:.10e}"
            for value in column.to_pylist()
        ]
    if pa.types.is_temporal(column.type):
        return column.cast(pa.string()).to_pylist()
    return column.to_pylist()
