"""Revenue, customer and supplier reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from starmill.functions.money import ACCOUNT_FIELDS
from starmill.models import customers, revenue, sales, suppliers
from starmill.operators.pivot import find_categories, unpivot_sums
from starmill.operators.spines import filter_recent
from starmill.plans.project import Project
from starmill.plans.schedule import RUN_TIME
from starmill.session import materialize
from starmill.sources.tables import Warehouse


def gross_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return revenue per order, defined as the net amount times the sales team's multiplier."""
    return Project(spark, source_dir, warehouse_dir).for_net_sales("order_key")[
        "gross_revenue"
    ]


def monthly_gross_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum line item net sales by order month, logging types that differ from those declared."""
    project = Project(spark, source_dir, warehouse_dir).for_net_sales("order_date")
    return project["monthly_gross_revenue"]


def monthly_revenue_growth(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each month's revenue growth relative to the previous month with sales."""
    project = Project(spark, source_dir, warehouse_dir).for_net_sales("order_date")
    return project["monthly_revenue_growth"]


def order_items_since(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start_date: date = revenue.DEFAULT_START_DATE,
) -> DataFrame:
    """Return the line item facts for orders placed on or after `start_date`."""
    line_facts = Project(spark, source_dir, warehouse_dir)["fct_order_items"]
    return revenue.items_since(line_facts, start_date)


def ship_modes_pivot_fixed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    modes: Sequence[str] = revenue.SHIP_MODES,
) -> DataFrame:
    """Pivot yearly net sales on the given ship `modes`, for consumers that need a stable schema."""
    project = Project(spark, source_dir, warehouse_dir).for_net_sales(
        "order_date", "ship_mode"
    )
    return revenue.pivot_by_ship_mode(
        revenue.aggregate_by_year_and_mode(project["fct_order_items"]), modes
    )


def ship_modes_pivot_dynamic(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish `ship_modes_pivot`: yearly net sales with a column for each ship mode in the data.

    The table's schema depends on the data, so the result is unpivoted to one row per year and mode.
    """
    project = Project(spark, source_dir, warehouse_dir).for_net_sales(
        "order_date", "ship_mode"
    )
    yearly_sales = materialize(
        revenue.aggregate_by_year_and_mode(project["fct_order_items"])
    )
    modes = find_categories(yearly_sales, "ship_mode")
    pivoted_df = revenue.pivot_by_ship_mode(yearly_sales, modes)
    published_df = Warehouse(spark, warehouse_dir).publish(
        "ship_modes_pivot", pivoted_df
    )
    return unpivot_sums(published_df, "order_year", "ship_mode", "net_sales", modes)


def revenue_by_market_segment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return revenue and average order value of completed orders by customer market segment."""
    return Project(spark, source_dir, warehouse_dir)["revenue_by_market_segment"]


def segment_returns_monthly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute monthly revenue, average order value and return rate by market segment."""
    project = Project(spark, source_dir, warehouse_dir)
    orders = sales.orders_with_totals(project["stg_orders"], project["stg_line_items"])
    return customers.segment_returns(orders, project["dim_customers"])


def customer_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize orders per customer, sorted by gross sales descending, with the key masked."""
    summaries = Project(spark, source_dir, warehouse_dir)["customer_orders"]
    return summaries.orderBy(desc_nulls_last("total_gross_sales"), "name")


def agg_suppliers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the supplier count and total account balance by region and nation.

    Point `warehouse_dir` at another environment to use its published supplier dimension.
    """
    return Project(spark, source_dir, warehouse_dir)["agg_suppliers"]


def supplier_margin(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each supplier's margin as discounted sales minus supply cost."""
    project = Project(spark, source_dir, warehouse_dir)
    orders = project["stg_orders"]
    line_items = project["stg_line_items"]
    return suppliers.compute_margins(
        orders, line_items, project["valid_offers"], project["dim_suppliers"]
    )


def recent_order_amounts(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    lookback_days: int = 7,
    development: bool = True,
) -> DataFrame:
    """Return the `ACCOUNT_FIELDS` amounts for each order.

    In `development`, only orders within `lookback_days` are processed, to speed up the run.
    """
    project = Project(spark, source_dir)
    orders = project["stg_orders"]
    line_items = project["stg_line_items"]
    if development:
        orders = filter_recent(orders, "order_time", run_time, lookback_days)
    add_totals = (
        sales.few_orders_with_totals if development else sales.orders_with_totals
    )
    return add_totals(orders, line_items).select(
        "order_key", "order_time", *ACCOUNT_FIELDS
    )
