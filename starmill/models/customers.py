"""Reports by customer and market segment.

The customer source has duplicate keys, and an order counts once per matching customer row. Each
report pre-aggregates orders by customer and then weights by `copies`. This gives the same totals
as a direct join while avoiding join fan-out and skew from high-volume customers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starmill.functions.dates import period_start
from starmill.functions.money import ratio, total
from starmill.operators.joins import count_copies, aggregate_for_skew_join

FINISHED_STATUS = "F"
GROSS_UPLIFT = Decimal("1.09")

# Lifetime value tiers as (name, condition); the first match applies. The thresholds are defined
# by the business, including the gaps: 999999.50 and 2000000 have no tier.
TIERS = (
    ("tier1", "<= 200000"),
    ("tier2", "> 2000000"),
    ("tier3", "BETWEEN 1000000 AND 1999999"),
    ("tier4", "BETWEEN 0 AND 999999"),
)


def _weighted(amount: str, scale: int = 3) -> Column:
    return expr(f"CAST({amount} * copies AS decimal(38,{scale}))")


def lifetime_values(orders: DataFrame) -> DataFrame:
    """Sum the booked order totals for each non-null customer key."""
    lifetime_value = total("total_price", scale=2).alias("lifetime_value")
    return (
        orders.where("customer_key IS NOT NULL")
        .groupBy("customer_key")
        .agg(lifetime_value)
    )


def tiers(
    customers: DataFrame, orders: DataFrame, limits: tuple[tuple[str, str], ...] = TIERS
) -> DataFrame:
    """Return the lifetime value and tier of each known customer with orders."""
    key_counts = customers.groupBy("customer_key").agg(expr("count(*) AS copies"))
    when_clauses = " ".join(
        f"WHEN lifetime_value {condition} THEN '{name}'" for name, condition in limits
    )
    return (
        lifetime_values(orders)
        .join(key_counts, "customer_key")
        .select(
            "customer_key", _weighted("lifetime_value", scale=2).alias("lifetime_value")
        )
        .withColumn("tier_name", expr(f"CASE {when_clauses} END"))
    )


def order_summaries(order_facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize each customer's order history in one row, with the key masked for sharing."""
    order_history = aggregate_for_skew_join(
        order_facts,
        ["customer_key"],
        expr("count(*) AS orders"),
        expr("sum(gross_item_sales_amount) AS gross"),
        expr("sum(item_discount_amount) AS discount"),
        expr("sum(item_tax_amount) AS tax"),
        expr("sum(net_item_sales_amount) AS net"),
        expr("sum(return_count) AS returns"),
        expr("min(order_date) AS first_order_date"),
        expr("max(order_date) AS last_order_date"),
    )
    attribute_columns = ["name", "region", "nation", "phone_number"]
    return order_history.join(
        count_copies(customers, "customer_key", *attribute_columns), "customer_key"
    ).select(
        expr("CAST(NULL AS bigint) AS customer_key"),
        *attribute_columns,
        expr("orders * copies AS total_order_count"),
        _weighted(f"gross * {GROSS_UPLIFT}", scale=4).alias("total_gross_sales"),
        _weighted("discount").alias("total_discount_amount"),
        _weighted("tax").alias("total_tax_amount"),
        _weighted("net").alias("total_net_sales"),
        expr("returns * copies AS total_return_count"),
        "first_order_date",
        "last_order_date",
    )


def revenue_by_segment(
    order_facts: DataFrame, customers: DataFrame, status: str = FINISHED_STATUS
) -> DataFrame:
    """Compute total revenue and revenue per distinct order by market segment for one status."""
    per_customer = aggregate_for_skew_join(
        order_facts.where(col("status_code") == status),
        ["customer_key"],
        expr("count(*) AS orders"),
        expr("sum(net_item_sales_amount) AS net"),
    )
    revenue = total("net * copies")
    return (
        per_customer.join(
            count_copies(customers, "customer_key", "market_segment"), "customer_key"
        )
        .groupBy(col("market_segment").alias("customer__market_segment"))
        .agg(
            revenue.alias("revenue"),
            ratio(revenue, F.sum("orders")).alias("avg_order_value"),
        )
    )


def aggregate_by_segment_month(
    orders_with_totals: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate revenue and order, line and return counts by market segment and order month."""
    count_columns = ("order_count", "line_count", "return_count")
    per_customer = orders_with_totals.groupBy(
        "customer_key", period_start("order_date", "month").alias("order_month")
    ).agg(
        *(
            expr(f"sum({name}) AS {name}")
            for name in (*count_columns, "net_item_sales_amount")
        )
    )
    return (
        per_customer.join(
            count_copies(customers, "customer_key", "market_segment"), "customer_key"
        )
        .groupBy("market_segment", "order_month")
        .agg(
            *(expr(f"sum({name} * copies) AS {name}") for name in count_columns),
            total("net_item_sales_amount * copies").alias("revenue"),
        )
    )


def segment_returns(orders_with_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute revenue, average order value and line return rate by market segment and month."""
    monthly_totals = aggregate_by_segment_month(
        orders_with_totals.where("order_date IS NOT NULL"), customers
    )
    return monthly_totals.select(
        "market_segment",
        "order_month",
        "order_count",
        "revenue",
        ratio(col("revenue"), col("order_count")).alias("avg_order_value"),
        ratio(col("return_count"), col("line_count")).alias("return_rate"),
    )
