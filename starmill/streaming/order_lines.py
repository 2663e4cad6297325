"""Maintain tables from the raw order line stream. Orders and dimensions are read as static tables.

The first batch is the backlog and is joined to the full static tables. Later batches are much
smaller, so the tables are prefiltered to each batch's join keys. Lines that arrive before their
order are aggregated per order, buffered and retried on each run. Counted lines are never retracted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, isnotnull, lit

from starmill.functions.money import ACCOUNT_FIELDS
from starmill.models import customers, pricing, sales, staging
from starmill.operators.checks import Check, Relationship
from starmill.operators.day_batches import PARTITION_COLUMN
from starmill.operators.joins import count_copies, prefilter_by_keys
from starmill.operators.relations import Relations
from starmill.operators.totals import add_to_daily_totals, add_to_totals
from starmill.sources.tables import Table
from starmill.streaming.batches import process_available_batches
from starmill.streaming.waiting import PendingJoinBuffer

BACKLOG = 0


def _process_order_totals(raw_lines_df: DataFrame, buffer: PendingJoinBuffer) -> None:
    """Retry pending order totals, then aggregate and process each new batch of lines."""
    buffer.retry()
    lines_df = staging.line_items(raw_lines_df).select(
        "order_key", "return_flag", *pricing.INPUT_COLUMNS
    )
    process_available_batches(
        lines_df,
        buffer.table,
        lambda df, batch_id: buffer.take(
            sales.aggregate_order_totals(df), batch=batch_id
        ),
    )


def update_order_facts(
    raw_lines_df: DataFrame,
    orders_df: DataFrame,
    table: Table,
    pending: Table,
    start_date: date,
) -> None:
    """Add new lines to their order totals, rewriting only the affected date partitions.

    Lines are buffered while their order is missing or has a null `order_time`.
    """
    keys = ["order_key", PARTITION_COLUMN, "customer_key"]
    headers_df = orders_df.withColumn(
        PARTITION_COLUMN, col("order_time").cast("date")
    ).select(keys)

    def join_orders(totals_df: DataFrame) -> DataFrame:
        lookup_df = (
            prefilter_by_keys(headers_df, totals_df, "order_key")
            if table.exists
            else headers_df
        )
        joined_df = totals_df.dropna(subset="order_key").join(
            lookup_df, "order_key", "left"
        )
        in_range_df = joined_df.where(
            coalesce(col(PARTITION_COLUMN) >= start_date, lit(True))
        )
        return in_range_df.withColumn("is_ready", isnotnull(PARTITION_COLUMN))

    def commit_totals(ready_df: DataFrame, **marks: Any) -> None:
        increments_df = ready_df.select(
            *keys, "line_count", "return_count", *ACCOUNT_FIELDS
        )
        add_to_daily_totals(table, increments_df, keys, PARTITION_COLUMN, **marks)

    _process_order_totals(
        raw_lines_df,
        PendingJoinBuffer(table, pending, "order_key", join_orders, commit_totals),
    )


def update_segment_revenue(
    raw_lines_df: DataFrame,
    orders_df: DataFrame,
    customers_df: DataFrame,
    table: Table,
    pending: Table,
) -> None:
    """Add new lines of finished orders to the revenue totals by month and market segment.

    Lines are buffered while their order is missing or unfinished, or its customer is missing.
    """
    keys = ["order_month", "market_segment"]
    finished_df = orders_df.where(col("status_code") == customers.FINISHED_STATUS)
    headers_df = finished_df.select(
        "order_key", "customer_key", "order_date", expr("1 AS order_count")
    )

    def prefilter_customers(df: DataFrame) -> DataFrame:
        if not table.exists:
            return customers_df
        return prefilter_by_keys(customers_df, df, "customer_key")

    def join_orders(totals_df: DataFrame) -> DataFrame:
        lookup_df = (
            prefilter_by_keys(headers_df, totals_df, "order_key")
            if table.exists
            else headers_df
        )
        customer_counts_df = count_copies(
            prefilter_customers(lookup_df), "customer_key"
        )
        lookup_df = lookup_df.join(customer_counts_df, "customer_key", "left_semi")
        joined_df = totals_df.dropna(subset="order_key").join(
            lookup_df, "order_key", "left"
        )
        return joined_df.withColumn("is_ready", isnotnull("customer_key"))

    def commit_totals(ready_df: DataFrame, **marks: Any) -> None:
        monthly_df = customers.aggregate_by_segment_month(
            ready_df, prefilter_customers(ready_df)
        )
        add_to_totals(
            table, monthly_df.select(*keys, "line_count", "revenue"), keys, **marks
        )

    _process_order_totals(
        raw_lines_df,
        PendingJoinBuffer(table, pending, "order_key", join_orders, commit_totals),
    )


def run_line_checks(
    raw_lines_df: DataFrame,
    checks: Mapping[str, Check],
    parents: Relations,
    failures: Table,
    daily_counts: Table,
    context_cols: Sequence[str] = ("l_orderkey", "l_linenumber"),
) -> None:
    """Store new lines that fail a data quality check, and count lines and failures per load day.

    Stored lines include `context_cols`, the checked columns and a flag column for each check.
    """
    columns = dict.fromkeys(
        [*context_cols, *(check.column for check in checks.values()), "loaded_at"]
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df
        for name, check in checks.items():
            should_prefilter = batch_id != BACKLOG and isinstance(check, Relationship)
            relations = (
                check.parents_of(batch_df, parents) if should_prefilter else parents
            )
            flagged_df = check.flag(flagged_df, name, relations)
        part = f"batch-{batch_id}"
        failed_df = failures.append(part, flagged_df.where(" OR ".join(checks))).read(
            [part]
        )

        all_lines_df = batch_df.selectExpr("loaded_at", "true AS line_count")
        increments_df = (
            all_lines_df.unionByName(failed_df, allowMissingColumns=True)
            .groupBy(col("loaded_at").cast("date").alias("load_day"))
            .agg(*(count_if(name).alias(name) for name in ("line_count", *checks)))
        )
        add_to_totals(daily_counts, increments_df, ["load_day"], batch=batch_id)

    process_available_batches(raw_lines_df.select(*columns), daily_counts, apply_batch)
