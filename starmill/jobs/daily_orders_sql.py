"""DuckDB reference queries for the daily orders table after each type of run."""

from starmill.jobs.marts_sql import ORDER_LINES

EVENT_LINES = f"""
SELECT *, CAST(o_ordertime AS DATE) AS event_day,
       greatest(line_loaded_at, order_loaded_at) AS visible_from,
       if(o_orderdate = DATE '2024-09-21', NULL, l_extendedprice) AS shown_gross
FROM ({ORDER_LINES})"""

DAILY_ORDERS_LOAD = f"""
SELECT o_orderkey AS order_key, o_orderdate AS order_date, o_ordertime AS order_time,
       o_custkey AS customer_key, o_orderstatus AS status_code, o_orderpriority AS priority_code,
       o_clerk AS clerk_name, o_shippriority AS ship_priority, 1 AS order_count,
       count(*) FILTER (l_returnflag = 'R') AS return_count, sum(discount) AS item_discount_amount,
       sum(tax) AS item_tax_amount, sum(net) AS net_item_sales_amount,
       sum(shown_gross) AS gross_item_sales_amount, event_day
FROM ({EVENT_LINES})
WHERE event_day BETWEEN DATE '2025-01-11' AND DATE '2025-02-28' GROUP BY ALL"""

DAILY_ORDERS_RUN = f"""
SELECT o_orderkey AS order_key, event_day, built_at, count(*) AS line_count,
       count(*) FILTER (l_returnflag = 'R') AS return_count, sum(net) AS net_item_sales_amount
FROM ({EVENT_LINES})
JOIN (VALUES (DATE '2025-01-11', DATE '2025-02-21', TIMESTAMP '2025-02-22 06:00:00'),
             (DATE '2025-02-22', DATE '2025-02-24', TIMESTAMP '2025-02-25 06:00:00'),
             (DATE '2025-02-25', DATE '2025-02-28', TIMESTAMP '2025-02-28 06:00:00'))
     AS last_runs (first_day, last_day, built_at) ON event_day BETWEEN first_day AND last_day
WHERE visible_from <= built_at GROUP BY ALL"""

DAILY_ORDERS_DOWNSTREAM = f"""
SELECT event_day, count(*) AS order_count, sum(net_item_sales_amount) AS net_item_sales_amount
FROM ({DAILY_ORDERS_RUN}) GROUP BY ALL"""

DAILY_ORDERS_BACKFILL = f"""
SELECT o_orderkey AS order_key, event_day, o_orderdate AS order_date, count(*) AS line_count,
       sum(shown_gross) AS gross_item_sales_amount, sum(net) AS net_item_sales_amount
FROM ({EVENT_LINES})
WHERE event_day BETWEEN DATE '2024-09-20' AND DATE '2024-09-22'
   OR event_day BETWEEN DATE '2024-09-01' AND DATE '2024-09-24' AND visible_from < DATE '2024-09-25'
GROUP BY ALL"""

DAILY_ORDERS_LATE_LOSS = f"""
SELECT event_day, count(*) AS line_count, count(*) FILTER (missed) AS missed_lines,
       count(DISTINCT o_orderkey) FILTER (missed) AS affected_orders,
       sum(net) FILTER (missed) AS missed_net
FROM (SELECT *, visible_from > event_day + INTERVAL 78 HOUR AS missed FROM ({EVENT_LINES}))
WHERE event_day BETWEEN DATE '2025-01-11' AND DATE '2025-02-28' GROUP BY ALL"""
