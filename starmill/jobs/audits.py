"""Audit jobs that diff tables and reconcile totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.models import customers, reconciliation, staging
from starmill.operators.compare import (
    find_changed_keys,
    count_column_differences,
    diff_rows,
)
from starmill.plans.project import Project

SIDES = ("live", "static")


def check_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rows whose occurrence counts differ between live orders and the static snapshot."""
    project = Project(spark, source_dir)
    return diff_rows(project["src_orders"], project["src_orders_static"], SIDES)


def order_column_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count matches and mismatches per column between live orders and the static snapshot.

    Snapshot rows that share a key are exact duplicates and are counted once.
    """
    project = Project(spark, source_dir)
    snapshot_df = project["src_orders_static"].dropDuplicates(["o_orderkey"])
    return count_column_differences(
        project["src_orders"], snapshot_df, "o_orderkey", SIDES
    )


def compare_customer_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers whose lifetime value or tier differs between live and snapshot orders."""
    project = Project(spark, source_dir)
    snapshot_df = project["src_orders_static"].withColumnsRenamed(
        staging.ORDER_COLUMN_MAP
    )
    old_df = customers.tiers(project["stg_customers"], snapshot_df)
    new_df = project["customer_tier"]
    return find_changed_keys(
        old_df, new_df, "customer_key", {"lifetime_value": "value", "tier_name": "tier"}
    )


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose total differs from the sum of their line items, with the reason."""
    project = Project(spark, source_dir)
    return reconciliation.order_total_mismatches(
        project["stg_orders"], project["stg_line_items"]
    )


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down monthly revenue differences between the order and line item fact tables."""
    project = Project(spark, source_dir)
    orders_df = project["stg_orders"]
    line_items_df = project["stg_line_items"]
    return reconciliation.reconcile_facts_by_month(
        orders_df, line_items_df, project["valid_offers"]
    )
