"""Jobs that list data quality failures, one job per check type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starmill.operators.checks import find_missing_values
from starmill.operators.joins import union_all
from starmill.plans import suites
from starmill.plans.project import Project


def _union_value_counts(
    value_counts: Mapping[str, DataFrame], value_name: str, value_type: str
) -> DataFrame:
    """Union the value counts of several columns. `value_counts` is keyed by column name."""
    return union_all(
        [
            counts_df.selectExpr(
                f"'{column}' AS column_name",
                f"CAST({column} AS {value_type}) AS {value_name}",
                "n_records",
            )
            for column, counts_df in value_counts.items()
        ]
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate line item, part-supplier and customer keys with their row counts."""
    project = Project(spark, source_dir)
    checks = (
        suites.unique("stg_line_items", "order_item_key"),
        suites.unique("stg_part_suppliers", "part_supplier_key"),
        suites.unique("stg_customers", "customer_key"),
    )
    duplicates = {check.column: check.failing_rows(project) for check in checks}
    return _union_value_counts(duplicates, "unique_field", "string")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line items with nulls in required columns, one row per null value."""
    line_items_df = Project(spark, source_dir)["src_lineitem"]
    return find_missing_values(line_items_df, suites.REQUIRED_LINE_COLUMNS).select(
        "column_name",
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_suppkey",
        "loaded_at",
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return codes and region names outside their column's accepted values, with row counts."""
    project = Project(spark, source_dir)
    checks = (
        suites.RAW_RETURN_FLAG_CHECK,
        suites.RAW_LINE_STATUS_CHECK,
        suites.RETURN_FLAG_CHECK,
        suites.REGION_CHECK,
    )
    invalid_values = {check.column: check.failing_rows(project) for check in checks}
    return _union_value_counts(invalid_values, "value_field", "string")


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orphaned foreign key values in the source tables with their row counts."""
    project = Project(spark, source_dir)
    orphans = {
        check.column: check.orphans(project) for check in suites.SOURCE_RELATIONSHIPS
    }
    return _union_value_counts(orphans, "from_field", "bigint")


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with a negative total and suppliers with a negative balance."""
    project = Project(spark, source_dir)
    key_columns = {
        suites.ORDER_TOTAL_CHECK: "order_key",
        suites.SUPPLIER_BALANCE_CHECK: "supplier_key",
    }
    return union_all(
        [
            check.failing_rows(project).selectExpr(
                f"'{check.column}' AS column_name",
                f"{key_column} AS row_key",
                f"{check.column} AS amount",
                f"'{check.severity}' AS severity",
            )
            for check, key_column in key_columns.items()
        ]
    )


def check_monthly_revenue_range(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return months with revenue outside the expected range, labelled 'below' or 'above'."""
    check = suites.MONTHLY_REVENUE_CHECK
    project = Project(spark, source_dir, warehouse_dir).for_net_sales("order_date")
    side = when(col(check.column) < check.lowest, "below").otherwise("above")
    return check.failing_rows(project).withColumn("side", side)
