"""Jobs that each build a single dimension, fact or calendar model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.grading import evaluate
from starmill.plans.build import publish_tables
from starmill.plans.project import Project
from starmill.plans.quality import record_check_results
from starmill.plans.suites import MART_CHECKS
from starmill.sources.tables import Warehouse


def _publish(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, name: str
) -> DataFrame:
    """Overwrite a model's table and record the results of checks that read only that table."""
    project = Project(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    publish_tables(project, warehouse, [name])
    if checks := [check for check in MART_CHECKS if check.reads == (name,)]:
        record_check_results(warehouse, evaluate(spark, checks, project))
    return project[name]


def order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line items that match an order, with unit prices, discount, tax and net amount."""
    return Project(spark, source_dir)["order_items"]


def part_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return part-supplier records enriched with part and supplier attributes."""
    return Project(spark, source_dir)["part_suppliers"]


def dim_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish customers with nation and region; report duplicate keys and invalid regions."""
    return _publish(spark, source_dir, warehouse_dir, "dim_customers")


def dim_suppliers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish suppliers with nation and region, and check the primary key."""
    return _publish(spark, source_dir, warehouse_dir, "dim_suppliers")


def dim_parts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the part dimension and check the primary key."""
    return _publish(spark, source_dir, warehouse_dir, "dim_parts")


def fct_order_items(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish line items sorted by date; report duplicate keys and missing supplier nations."""
    return _publish(spark, source_dir, warehouse_dir, "fct_order_items")


def fct_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish orders with line item totals, sorted by date, and check the primary key."""
    return _publish(spark, source_dir, warehouse_dir, "fct_orders")


def customer_tier(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each customer's lifetime value and the corresponding tier."""
    return _publish(spark, source_dir, warehouse_dir, "customer_tier")


def time_spine(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the daily time spine for metrics, covering the ten years up to the latest load."""
    return _publish(spark, source_dir, warehouse_dir, "time_spine")


def all_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a daily calendar from 1992 until one year after the latest load."""
    return Project(spark, source_dir)["all_days"]
