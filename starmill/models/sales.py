"""Order items, and the line and order facts built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
)

from starmill.functions.keys import surrogate_key
from starmill.functions.money import total_from_mills
from starmill.models.pricing import with_amounts, with_mills
from starmill.models.staging import LINE_KEY, OFFER_KEY
from starmill.operators.joins import (
    count_copies,
    prefilter_by_keys,
    aggregate_for_skew_join,
)
from starmill.operators.layout import sorted_by

# The output columns of each model, in order.
ORDER_ITEM_COLUMNS = """
    order_item_key order_key customer_key part_key supplier_key order_date order_status_code
    return_flag line_number order_item_status_code ship_date commit_date receipt_date ship_mode
    extended_price quantity base_price discount_percentage discounted_price
    gross_item_sales_amount discounted_item_sales_amount item_discount_amount tax_rate
    item_tax_amount net_item_sales_amount""".split()
LINE_FACT_COLUMNS = """
    order_item_key order_key order_date customer_key part_key supplier_key order_item_status_code
    return_flag line_number ship_date commit_date receipt_date ship_mode supplier_cost base_price
    discount_percentage discounted_price tax_rate nation_key order_item_count quantity
    gross_item_sales_amount discounted_item_sales_amount item_discount_amount item_tax_amount
    net_item_sales_amount""".split()
ORDER_FACT_COLUMNS = """
    order_key order_date customer_key status_code priority_code clerk_name ship_priority
    order_count return_count gross_item_sales_amount item_discount_amount item_tax_amount
    net_item_sales_amount""".split()


def _join_lines_to_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    headers = orders.selectExpr(
        "order_key", "customer_key", "order_date", "status_code AS order_status_code"
    )
    items = lines.withColumnRenamed("status_code", "order_item_status_code")
    return items.join(headers, "order_key")


def _with_key_and_amounts(lines: DataFrame) -> DataFrame:
    """Add the surrogate key and amounts. Call after the last shuffle, as they double row size."""
    key = surrogate_key(*LINE_KEY)
    gross = col("extended_price")
    keyed_lines = lines.withColumns(
        {"order_item_key": key, "gross_item_sales_amount": gross}
    )
    return with_amounts(keyed_lines)


def order_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join lines to their order's customer, date and status, and add line amounts."""
    items = _join_lines_to_orders(orders, lines)
    return _with_key_and_amounts(items).selectExpr(*ORDER_ITEM_COLUMNS)


def line_facts(
    orders: DataFrame,
    lines: DataFrame,
    part_suppliers: DataFrame,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Return order items with supplier cost and nation, one row per matching supply offer."""
    offers = part_suppliers.selectExpr(
        *OFFER_KEY, "cost AS supplier_cost", "nation_key"
    )
    joined = _join_lines_to_orders(orders, lines).join(offers, list(OFFER_KEY))
    facts = _with_key_and_amounts(sorted_by(joined, *sort_by))
    return facts.withColumn("order_item_count", lit(1)).selectExpr(*LINE_FACT_COLUMNS)


def build_item_summary(items: DataFrame, part_suppliers: DataFrame) -> DataFrame:
    """Return each order item's natural key, date, net amount and line fact counts by nation."""
    offer_counts = count_copies(part_suppliers, *OFFER_KEY, "nation_key")
    facts = collect_list(struct("nation_key", "copies")).alias("facts")
    joined = items.join(
        aggregate_for_skew_join(offer_counts, OFFER_KEY, facts), list(OFFER_KEY), "left"
    )
    return joined.select(*LINE_KEY, "order_date", "net_item_sales_amount", "facts")


def expand_item_summary(summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Expand an item summary back into order item and line fact rows, with its columns only."""
    items = summary.withColumn("order_item_key", surrogate_key(*LINE_KEY))
    copy_index = explode(sequence(lit(1), "copies")).alias("copy")
    facts = items.select("*", inline("facts")).select("*", copy_index)
    return items.drop("facts"), facts.drop("facts", "copies", "copy")


def aggregate_order_totals(lines: DataFrame) -> DataFrame:
    """Count lines and returns and sum each amount per order key."""
    return (
        with_mills(lines)
        .groupBy("order_key")
        .agg(
            expr("count(*) AS line_count"),
            expr("count_if(return_flag = 'returned') AS return_count"),
            total_from_mills("gross_mills", scale=2).alias("gross_item_sales_amount"),
            total_from_mills("discount_mills").alias("item_discount_amount"),
            total_from_mills("tax_mills").alias("item_tax_amount"),
            total_from_mills("net_mills").alias("net_item_sales_amount"),
        )
    )


def orders_with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the orders that have lines, with all their columns plus `aggregate_order_totals`.

    Lines are aggregated first, so the join is one-to-one however many lines an order has.
    """
    return orders.join(aggregate_order_totals(lines), "order_key").withColumn(
        "order_count", lit(1)
    )


def few_orders_with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute `orders_with_totals` for a subset of orders, prefiltering to skip unrelated lines."""
    return orders_with_totals(orders, prefilter_by_keys(lines, orders, "order_key"))


def order_facts(
    orders: DataFrame, lines: DataFrame, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per order that has lines, with its header columns and totals."""
    return sorted_by(
        orders_with_totals(orders, lines).selectExpr(*ORDER_FACT_COLUMNS), *sort_by
    )


def valid_offers(
    offers: DataFrame, parts: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the offers that line facts can match: those whose part and supplier both exist."""
    return offers.join(parts, "part_key", "left_semi").join(
        suppliers, "supplier_key", "left_semi"
    )


def join_orders_and_offers(
    orders: DataFrame, lines: DataFrame, offers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return lines of known orders with mills, `order_date` and a valid offer count (`copies`)."""
    matched = with_mills(lines).join(
        count_copies(offers, *OFFER_KEY), list(OFFER_KEY), how
    )
    return matched.join(orders.select("order_key", "order_date"), "order_key")


def aggregate_line_fact_sales(
    orders: DataFrame, lines: DataFrame, offers: DataFrame, *group_by: str
) -> DataFrame:
    """Sum the line facts' net amount by `group_by`, for reports that only roll it up further.

    Each line's amount is multiplied by its offer count to avoid join fan-out.
    """
    net_sales = total_from_mills("net_mills * copies").alias("net_item_sales_amount")
    return (
        join_orders_and_offers(orders, lines, offers).groupBy(*group_by).agg(net_sales)
    )
