"""Revenue reports built from line facts or the output of `sales.aggregate_line_fact_sales`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lag, lit

from starmill.functions.dates import period_start
from starmill.functions.money import ratio, total
from starmill.operators.pivot import pivot_sums

SALES_FACTOR = Decimal("1.5")
DEFAULT_START_DATE = date(1999, 1, 1)

# Ship modes included in the fixed pivot, in column order.
SHIP_MODES = ("TRUCK", "RAIL", "SEA", "AIR", "EXPRESS AIR", "POST", "PICKUP")


def per_order(line_facts: DataFrame, factor: Decimal = SALES_FACTOR) -> DataFrame:
    """Compute gross revenue per order as the sales team defines it: net amount times `factor`."""
    revenue = (total("net_item_sales_amount") * lit(factor)).cast("decimal(38,4)")
    return line_facts.groupBy("order_key").agg(revenue.alias("gross_revenues"))


def per_month(line_facts: DataFrame) -> DataFrame:
    """Sum net sales by order month. Finance calls this metric gross revenue."""
    month = period_start("order_date", "month").alias("order_month")
    return line_facts.groupBy(month).agg(
        total("net_item_sales_amount").alias("gross_revenue")
    )


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Compute revenue growth over the previous month with sales. Null months sort last.

    An unpartitioned window is safe because the input has one row per calendar month.
    """
    month_window = Window.orderBy(asc_nulls_last("order_month"))
    revenue = col("gross_revenue")
    previous_revenue = col("previous_month_revenue")
    return monthly.withColumn(
        "previous_month_revenue", lag(revenue).over(month_window)
    ).withColumn("growth_rate", ratio(revenue - previous_revenue, previous_revenue))


def items_since(
    line_facts: DataFrame, start_date: date = DEFAULT_START_DATE
) -> DataFrame:
    """Return line facts for orders on or after `start_date`, excluding null order dates."""
    return line_facts.where(col("order_date") >= lit(start_date))


def aggregate_by_year_and_mode(line_facts: DataFrame) -> DataFrame:
    """Sum net sales by order year and ship mode, as input to the pivots."""
    year = F.year("order_date").alias("order_year")
    net_sales = total("net_item_sales_amount").alias("net_sales")
    return line_facts.groupBy(year, "ship_mode").agg(net_sales)


def pivot_by_ship_mode(
    yearly_sales: DataFrame, modes: Sequence[str] = SHIP_MODES
) -> DataFrame:
    """Pivot `aggregate_by_year_and_mode` output to one row per year and one column per mode."""
    return pivot_sums(yearly_sales, "order_year", "ship_mode", "net_sales", modes)
