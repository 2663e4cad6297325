"""Reconciliation of order-level and line-level totals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from starmill.functions.dates import period_start
from starmill.functions.money import total_from_mills
from starmill.models.sales import join_orders_and_offers, aggregate_order_totals

TOLERANCE_PER_LINE = Decimal("0.01")


def order_total_mismatches(
    orders: DataFrame, lines: DataFrame, tolerance: Decimal = TOLERANCE_PER_LINE
) -> DataFrame:
    """Return orders whose booked and net line totals do not agree within `tolerance` per line."""
    comparison = orders.join(
        aggregate_order_totals(lines), "order_key", "left"
    ).selectExpr(
        "order_key",
        "total_price",
        "coalesce(line_count, 0) AS line_count",
        "net_item_sales_amount AS line_net",
        "total_price - net_item_sales_amount AS difference",
    )
    reason = (
        when(col("line_count") == 0, "no_lines")
        .when(isnull("difference"), "missing_amount")
        .when(F.abs("difference") > col("line_count") * tolerance, "mismatch")
    )
    return comparison.withColumn("reason", reason).where("reason IS NOT NULL")


def reconcile_facts_by_month(
    orders: DataFrame, lines: DataFrame, offers: DataFrame
) -> DataFrame:
    """Compare monthly revenue in order and line facts, counting dropped and duplicated lines.

    Order facts count a line once. Line facts count it once per valid supply offer.
    """
    return (
        join_orders_and_offers(orders, lines, offers, how="left")
        .groupBy(period_start("order_date", "month").alias("order_month"))
        .agg(
            expr("count(*) AS line_count"),
            expr("count_if(copies IS NULL) AS dropped_lines"),
            expr("count_if(copies > 1) AS multiplied_lines"),
            total_from_mills("net_mills").alias("order_revenue"),
            total_from_mills("net_mills * copies").alias("item_revenue"),
        )
    )
