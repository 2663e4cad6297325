"""Shared SQL UDFs for querying the warehouse.

The function bodies are written in SQL, so Spark inlines them into the calling query.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTION_DEFINITIONS = {
    "area_of_circle": "(radius double) RETURNS double RETURN pi() * radius * radius",
    "string_reverse_nulls": (
        "(text string) RETURNS string RETURN CASE WHEN text IS NULL THEN 'string was null' END"
    ),
}


def register_sql_functions(spark: SparkSession, *names: str) -> None:
    """Register the named SQL UDFs (all by default) in this session. Idempotent."""
    for name in names or SQL_FUNCTION_DEFINITIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{SQL_FUNCTION_DEFINITIONS[name]}"
        )
