"""Streaming jobs. Each processes the files that have arrived since its last run, then returns.

Rerunning a job with the same `warehouse_dir` resumes from its checkpoint. `max_files` limits the
micro-batch size; all pending files are processed regardless.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.models.daily_orders import BEGIN
from starmill.models.web_orders import FEED
from starmill.operators.grading import worst_status_expr
from starmill.operators.history import make_scd2_table
from starmill.operators.merge import make_upsert_table
from starmill.plans.external import ExternalTable
from starmill.plans.layouts import TRADES
from starmill.plans.project import Project
from starmill.plans.suites import STREAMING_LINE_CHECKS
from starmill.sources.files import TextFolder
from starmill.sources.raw import stream_source
from starmill.sources.tables import Warehouse
from starmill.streaming import order_changes, order_lines, trade_files


def stream_fct_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_files: int | None = None,
    begin: date = BEGIN,
) -> DataFrame:
    """Update `fct_orders_live` totals from incoming line items, for orders on or after `begin`."""
    orders = Project(spark, source_dir)["stg_orders"]
    warehouse = Warehouse(spark, warehouse_dir)
    target_table, pending_table = map(
        warehouse.table, ("fct_orders_live", "fct_orders_waiting")
    )
    line_items = stream_source(spark, source_dir, "src_lineitem", max_files)
    order_lines.update_order_facts(
        line_items, orders, target_table, pending_table, begin
    )
    return target_table.read()


def stream_segment_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Update `segment_revenue_live` with completed order revenue by month and market segment."""
    project = Project(spark, source_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    target_table, pending_table = map(
        warehouse.table, ("segment_revenue_live", "segment_revenue_waiting")
    )
    line_items = stream_source(spark, source_dir, "src_lineitem", max_files)
    orders = project["stg_orders"]
    customers = project["dim_customers"]
    order_lines.update_segment_revenue(
        line_items, orders, customers, target_table, pending_table
    )
    return target_table.read()


def stream_line_checks(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Validate new line items, append failures to `line_failures` and return status by load day."""
    project = Project(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    failures = warehouse.table("line_failures")
    daily_counts = warehouse.table("line_checks_by_day")
    line_items = stream_source(spark, source_dir, "src_lineitem", max_files)
    order_lines.run_line_checks(
        line_items, STREAMING_LINE_CHECKS, project, failures, daily_counts
    )
    return daily_counts.read().withColumn(
        "status", worst_status_expr(STREAMING_LINE_CHECKS)
    )


def stream_orders_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Upsert each web order's latest state into `orders_live`, ignoring stale changes."""
    target_table = make_upsert_table(
        Warehouse(spark, warehouse_dir).table("orders_live"), FEED
    )
    feed = stream_source(spark, source_dir, "order_feed", max_files)
    order_changes.upsert_current_orders(feed, target_table)
    return target_table.read()


def stream_orders_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain SCD2 web order history in `orders_history_live`, handling late-arriving changes."""
    target_table = make_scd2_table(
        Warehouse(spark, warehouse_dir).table("orders_history_live"), FEED
    )
    feed = stream_source(spark, source_dir, "order_feed", max_files)
    order_changes.update_order_history(feed, target_table)
    return target_table.read().drop(FEED.updated_at, FEED.tie_breaker)


def stream_trade_files(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_files: int | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Ingest new trade files into `trades_live` and return daily volumes by market segment.

    Reads files from `files_dir` if given; otherwise reads their lines from the raw table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    volumes = warehouse.table("trade_volumes_live")
    if files_dir:
        lines = TextFolder(spark, files_dir).stream(max_files)
    else:
        lines = stream_source(spark, source_dir, "trade_lines", max_files).drop(
            "landed_at"
        )
    trade_files.ingest_trades(
        lines, ExternalTable(warehouse, "trades_live", TRADES), volumes
    )
    return volumes.read()
