"""Staging views that rename raw columns to business names without filtering any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.project import Project


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order headers from the live source."""
    return Project(spark, source_dir)["stg_orders"]


def stg_line_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line items from the live source, with a surrogate key and codes mapped to labels."""
    return Project(spark, source_dir)["stg_line_items"]


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customers, including rows with duplicate keys."""
    return Project(spark, source_dir)["stg_customers"]


def stg_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product catalog."""
    return Project(spark, source_dir)["stg_parts"]


def stg_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the suppliers."""
    return Project(spark, source_dir)["stg_suppliers"]


def stg_part_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the supply offers, with a surrogate key for each part-supplier pair."""
    return Project(spark, source_dir)["stg_part_suppliers"]
