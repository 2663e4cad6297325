"""Approximate distinct counts using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from starmill.functions.dates import period_start
from starmill.functions.keys import quoted

# A sketch has 2**14 registers, for a standard error under 1 percent.
SKETCH_BITS = 14


def sketch_sql(column: str) -> str:
    """Return the SQL aggregate that sketches the non-null values of a column of any type."""
    name = quoted(column)
    return f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {SKETCH_BITS})"


def approx_distinct_by_period(df: DataFrame, date_col: str, column: str) -> DataFrame:
    """Count rows and estimate distinct `column` values per month, quarter, year and 'all'.

    Rows with a null date are excluded. Sketches are built once per month and merged for coarser
    grains, whereas an exact count would need another shuffle for each grain.
    """
    monthly_df = (
        df.where(isnotnull(date_col))
        .groupBy(period_start(date_col, "month").alias("month"))
        .agg(expr("count(*) AS size"), expr(f"{sketch_sql(column)} AS sketch"))
    )
    periods_df = monthly_df.selectExpr(
        """stack(4, 'month', month, 'quarter', trunc(month, 'quarter'),
                 'year', trunc(month, 'year'), 'all', NULL) AS (grain, period_start)""",
        "size",
        "sketch",
    )
    default_total_df = df.sparkSession.sql("SELECT 'all' AS grain, 0L AS size")
    return (
        periods_df.unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            expr("sum(size) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
        )
    )
