"""Column profiling, freshness checks and schema validation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from starmill.functions.dates import hours_between, timestamp
from starmill.functions.keys import sql_string_literal, quoted
from starmill.operators.joins import union_all
from starmill.operators.sketches import sketch_sql


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile column types and row, null and approximate distinct counts in one scan per table."""
    profile_dfs = []
    for table, df in tables.items():
        stats = ", ".join(
            f"""struct({sql_string_literal(name)} AS column_name, {position} AS position,
                       {sql_string_literal(data_type)} AS data_type, count(*) AS row_count,
                       count(*) - count({quoted(name)}) AS null_count,
                       hll_sketch_estimate({sketch_sql(name)}) AS distinct_estimate)"""
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        profile_dfs.append(
            df.selectExpr(
                f"{sql_string_literal(table)} AS name", f"array({stats}) AS report"
            )
        )
    return union_all(profile_dfs).selectExpr("name AS table_name", "inline(report)")


def check_freshness(
    tables: Mapping[str, DataFrame], column: str, now: datetime, warn_after_hours: float
) -> DataFrame:
    """Report the age of each table's latest row. Stale or empty tables get the status 'warn'."""
    latest_df = union_all(
        [
            df.selectExpr(
                f"{sql_string_literal(table)} AS table_name",
                f"max({column}) AS max_{column}",
            )
            for table, df in tables.items()
        ]
    )
    age_hours = hours_between(col(f"max_{column}"), timestamp(now))
    status = when(age_hours <= warn_after_hours, "pass").otherwise("warn")
    return latest_df.withColumns({"age_hours": age_hours, "status": status})


def find_type_mismatches(df: DataFrame, ddl: str) -> list[str]:
    """Return a message for each column that is missing, extra or mistyped relative to `ddl`."""
    actual = dict(df.dtypes)
    expected = {
        field.name: field.dataType.simpleString() for field in StructType.fromDDL(ddl)
    }
    return [
        f"{name} is {actual.get(name, 'missing')}, declared {expected.get(name, 'nowhere')}"
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    ]
