"""Helpers for comparing a DataFrame with a DuckDB query result or a list of expected rows."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run `sql` in DuckDB, exposing the tables in `source_dir` as views of the same name."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            if (name := path.stem) in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def _to_arrow(df: DataFrame | pa.Table) -> pa.Table:
    return df.toArrow() if isinstance(df, DataFrame) else df


def collect_rows(df: DataFrame | pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in _to_arrow(df).columns), strict=True)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, with floats last so that rounding errors do not determine the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_matches_sql(df: DataFrame | pa.Table, sql: str, source_dir: str) -> None:
    """Assert that `df` matches the query's column names, types and rows, including duplicates."""
    actual = _sort_table(_to_arrow(df))
    expected = _sort_table(run_sql(sql, source_dir))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
