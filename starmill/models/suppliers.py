"""Reports by supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from starmill.functions.money import hundredths_sql, ratio, total, total_from_mills
from starmill.models.pricing import with_mills
from starmill.models.staging import OFFER_KEY


def by_nation(suppliers: DataFrame) -> DataFrame:
    """Count suppliers and sum their account balances by region and nation."""
    return suppliers.groupBy("region", "nation").agg(
        count_distinct("supplier_key").alias("supplier_count"),
        total("account_balance", scale=2).alias("total_account_balance"),
    )


def compute_margins(
    orders: DataFrame, lines: DataFrame, offers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute discounted sales minus supply cost per supplier, over line facts that have both.

    Lines and offers are pre-aggregated by part and supplier to avoid join fan-out. The cost of
    all line-offer pairs equals the summed quantity times the summed unit cost.
    """
    complete_lines = lines.dropna(
        subset=["extended_price", "discount_percentage", "quantity"]
    )
    line_totals = (
        with_mills(complete_lines)
        .join(orders, "order_key", "left_semi")
        .groupBy(*OFFER_KEY)
        .agg(
            expr("count(*) AS lines"),
            total_from_mills("discounted_mills").alias("line_sales"),
            expr(f"sum({hundredths_sql('quantity')}) * 0.01 AS quantity"),
        )
    )
    offer_totals = (
        offers.dropna(subset=["cost"])
        .groupBy(*OFFER_KEY)
        .agg(expr("count(*) AS offers"), expr("sum(cost) AS unit_costs"))
    )
    supplier_totals = (
        line_totals.join(offer_totals, list(OFFER_KEY))
        .groupBy("supplier_key")
        .agg(
            expr("sum(lines * offers) AS item_count"),
            total("line_sales * offers").alias("sales"),
            total("quantity * unit_costs", scale=4).alias("cost"),
        )
    )
    margin = col("sales") - col("cost")
    return supplier_totals.join(suppliers, "supplier_key").select(
        "supplier_key",
        "nation",
        "region",
        "item_count",
        "sales",
        "cost",
        margin.alias("margin"),
        ratio(margin, col("sales")).alias("margin_rate"),
    )
