"""Helpers for SQL quoting, surrogate keys and row serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, md5, struct, to_json


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def surrogate_key(*columns: str, separator: str = "-") -> Column:
    """Return the MD5 hash of the columns joined by `separator`, treating nulls as empty strings."""
    string_cols = [
        expr(f"coalesce(CAST({quoted(name)} AS string), '')") for name in columns
    ]
    return md5(concat_ws(separator, *string_cols))


def row_json(*columns: str) -> Column:
    """Serialize the columns as a JSON object, preserving column order and null fields."""
    return to_json(struct(*map(quoted, columns)), {"ignoreNullFields": "false"})
