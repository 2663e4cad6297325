"""DuckDB SQL equivalents of the metric queries."""

from starmill.jobs.marts_sql import DIM_CUSTOMERS, FCT_ORDERS

METRIC_TOTALS = f"""
SELECT count(*) AS order_count, count(*) AS count_order,
       CAST(coalesce(sum(return_count), 0) AS BIGINT) AS return_count,
       sum(gross_item_sales_amount) AS gross_item_sales_amount,
       sum(item_discount_amount) AS item_discount_amount, sum(item_tax_amount) AS item_tax_amount,
       sum(net_item_sales_amount) AS revenue, count(DISTINCT customer_key) AS unique_customers,
       CAST(revenue AS DOUBLE) / count(*) AS avg_order_value
FROM ({FCT_ORDERS})"""

ORDERS_ON_CALENDAR = f"""
SELECT * FROM (SELECT DATE '2015-03-03' + CAST(range AS INTEGER) AS date_day FROM range(3651))
LEFT JOIN ({FCT_ORDERS}) ON order_date = date_day"""

METRICS_BY_DAY = f"""
SELECT date_day, count(order_key) AS order_count,
       CAST(coalesce(sum(return_count), 0) AS BIGINT) AS return_count,
       sum(net_item_sales_amount) AS revenue,
       CAST(revenue AS DOUBLE) / count(order_key) AS avg_order_value
FROM ({ORDERS_ON_CALENDAR}) GROUP BY date_day"""

METRICS_BY_PERIOD = f"""
SELECT CAST(date_trunc('quarter', date_day) AS DATE) AS quarter_start,
       count(order_key) AS order_count, count(DISTINCT customer_key) AS unique_customers,
       sum(net_item_sales_amount) AS revenue,
       CAST(revenue AS DOUBLE) / count(order_key) AS avg_order_value
FROM ({ORDERS_ON_CALENDAR}) GROUP BY quarter_start"""

METRICS_BY_DIMENSIONS = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, region AS customer__region, priority_code,
       count(*) AS order_count, sum(item_discount_amount) AS item_discount_amount,
       sum(net_item_sales_amount) AS revenue, count(DISTINCT customer_key) AS unique_customers
FROM ({FCT_ORDERS}) LEFT JOIN ({DIM_CUSTOMERS}) USING (customer_key)
WHERE ship_priority = 0 GROUP BY ALL"""

SAVED_QUERY = f"""
SELECT market_segment AS customer__market_segment, sum(net_item_sales_amount) AS revenue,
       CAST(revenue AS DOUBLE) / count(*) AS avg_order_value
FROM ({FCT_ORDERS}) LEFT JOIN ({DIM_CUSTOMERS}) USING (customer_key)
WHERE status_code = 'F' GROUP BY market_segment"""

# Exact distinct customer counts, used to validate the approximate counts.
EXACT_UNIQUE_CUSTOMERS = f"""
SELECT CASE grouping(month, quarter, year) WHEN 3 THEN 'month' WHEN 5 THEN 'quarter'
            WHEN 6 THEN 'year' ELSE 'all' END AS grain,
       CAST(coalesce(month, quarter, year) AS DATE) AS period_start,
       count(*) AS order_count, count(DISTINCT customer_key) AS unique_customers
FROM (SELECT customer_key, date_trunc('month', order_date) AS month,
             date_trunc('quarter', order_date) AS quarter, date_trunc('year', order_date) AS year
      FROM ({FCT_ORDERS}) WHERE order_date IS NOT NULL)
GROUP BY GROUPING SETS ((month), (quarter), (year), ())"""
