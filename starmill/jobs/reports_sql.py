"""The revenue, customer and supplier reports in DuckDB SQL."""

from starmill.jobs.marts_sql import (
    DIM_CUSTOMERS,
    DIM_SUPPLIERS,
    FCT_ORDER_ITEMS,
    FCT_ORDERS,
    ORDER_LINES,
)

GROSS_REVENUE = f"""
SELECT order_key, sum(1.5 * net_item_sales_amount) AS gross_revenues
FROM ({FCT_ORDER_ITEMS}) GROUP BY ALL"""

MONTHLY_GROSS_REVENUE = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       sum(net_item_sales_amount) AS gross_revenue
FROM ({FCT_ORDER_ITEMS}) GROUP BY ALL"""

MONTHLY_REVENUE_GROWTH = f"""
SELECT *, lag(gross_revenue) OVER (ORDER BY order_month NULLS LAST) AS previous_month_revenue,
       (gross_revenue - previous_month_revenue)
           / nullif(CAST(previous_month_revenue AS DOUBLE), 0) AS growth_rate
FROM ({MONTHLY_GROSS_REVENUE})"""

ORDER_ITEMS_SINCE = (
    f"SELECT * FROM ({FCT_ORDER_ITEMS}) WHERE order_date >= DATE '1999-01-01'"
)

SHIP_MODES_PIVOT_FIXED = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       sum(net_item_sales_amount) FILTER (ship_mode = 'TRUCK') AS truck,
       sum(net_item_sales_amount) FILTER (ship_mode = 'RAIL') AS rail,
       sum(net_item_sales_amount) FILTER (ship_mode = 'SEA') AS sea,
       sum(net_item_sales_amount) FILTER (ship_mode = 'AIR') AS air,
       sum(net_item_sales_amount) FILTER (ship_mode = 'EXPRESS AIR') AS express_air,
       sum(net_item_sales_amount) FILTER (ship_mode = 'POST') AS post,
       sum(net_item_sales_amount) FILTER (ship_mode = 'PICKUP') AS pickup
FROM ({FCT_ORDER_ITEMS}) GROUP BY ALL"""

SHIP_MODES_PIVOT_DYNAMIC = f"""
WITH sums AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year, ship_mode,
           sum(net_item_sales_amount) AS net_sales
    FROM ({FCT_ORDER_ITEMS}) GROUP BY ALL),
grid AS (
    SELECT order_year, unnest((SELECT list(DISTINCT ship_mode) FROM sums)) AS ship_mode
    FROM (SELECT DISTINCT order_year FROM sums))
SELECT grid.*, net_sales
FROM grid
LEFT JOIN sums
       ON sums.order_year IS NOT DISTINCT FROM grid.order_year AND sums.ship_mode = grid.ship_mode
WHERE grid.ship_mode IS NOT NULL"""

REVENUE_BY_MARKET_SEGMENT = f"""
SELECT market_segment AS customer__market_segment, sum(net_item_sales_amount) AS revenue,
       CAST(revenue AS DOUBLE) / count(DISTINCT order_key) AS avg_order_value
FROM ({FCT_ORDERS}) JOIN ({DIM_CUSTOMERS}) USING (customer_key)
WHERE status_code = 'F' GROUP BY market_segment"""

SEGMENT_RETURNS_MONTHLY = f"""
SELECT market_segment, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(*) AS order_count, sum(net_item_sales_amount) AS revenue,
       CAST(revenue AS DOUBLE) / count(*) AS avg_order_value,
       sum(return_count) / sum(lines) AS return_rate
FROM ({FCT_ORDERS})
JOIN (SELECT l_orderkey AS order_key, count(*) AS lines FROM src_lineitem GROUP BY ALL)
     USING (order_key)
JOIN ({DIM_CUSTOMERS}) USING (customer_key)
WHERE order_date IS NOT NULL GROUP BY market_segment, order_month"""

CUSTOMER_ORDERS = f"""
SELECT CAST(NULL AS BIGINT) AS customer_key, name, region, nation, phone_number,
       count(*) AS total_order_count, 1.09 * sum(gross_item_sales_amount) AS total_gross_sales,
       sum(item_discount_amount) AS total_discount_amount, sum(item_tax_amount) AS total_tax_amount,
       sum(net_item_sales_amount) AS total_net_sales,
       CAST(sum(return_count) AS BIGINT) AS total_return_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ({FCT_ORDERS}) AS facts JOIN ({DIM_CUSTOMERS}) USING (customer_key)
GROUP BY facts.customer_key, name, region, nation, phone_number"""

AGG_SUPPLIERS = f"""
SELECT region, nation, count(DISTINCT supplier_key) AS supplier_count,
       sum(account_balance) AS total_account_balance
FROM ({DIM_SUPPLIERS}) GROUP BY ALL"""

SUPPLIER_MARGIN = f"""
SELECT *, CAST(sales AS DECIMAL(38,4)) - cost AS margin,
       margin / nullif(CAST(sales AS DOUBLE), 0) AS margin_rate
FROM (SELECT supplier_key, nation, region, count(*) AS item_count,
             sum(discounted_item_sales_amount) AS sales,
             sum(CAST(quantity AS DECIMAL(20,2)) * supplier_cost) AS cost
      FROM ({FCT_ORDER_ITEMS}) JOIN ({DIM_SUPPLIERS}) USING (supplier_key)
      WHERE discounted_item_sales_amount + quantity + supplier_cost IS NOT NULL
      GROUP BY ALL)"""

RECENT_ORDER_AMOUNTS = f"""
SELECT o_orderkey AS order_key, o_ordertime AS order_time,
       sum(l_extendedprice) AS gross_item_sales_amount, sum(discount) AS item_discount_amount,
       sum(tax) AS item_tax_amount, sum(net) AS net_item_sales_amount
FROM ({ORDER_LINES})
WHERE o_ordertime >= TIMESTAMP '2025-02-22 06:00:00' GROUP BY ALL"""
