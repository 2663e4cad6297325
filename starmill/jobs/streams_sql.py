"""Expected contents of the streaming jobs' tables after all input is processed, in DuckDB SQL."""

from starmill.jobs.files_sql import NUMBERED_BARS, VOLUMES
from starmill.jobs.marts_sql import DIM_CUSTOMERS, ORDER_LINES
from starmill.jobs.web_orders_sql import COLUMNS, USABLE, latest_change_sql

STREAM_FCT_ORDERS = f"""
SELECT o_orderkey AS order_key, CAST(o_ordertime AS DATE) AS event_day, o_custkey AS customer_key,
       count(*) AS line_count, count(*) FILTER (l_returnflag = 'R') AS return_count,
       sum(l_extendedprice) AS gross_item_sales_amount, sum(discount) AS item_discount_amount,
       sum(tax) AS item_tax_amount, sum(net) AS net_item_sales_amount
FROM ({ORDER_LINES}) WHERE event_day >= DATE '2025-01-11' GROUP BY ALL"""

STREAM_SEGMENT_REVENUE = f"""
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month, market_segment,
       count(*) AS line_count, sum(net) AS revenue
FROM ({ORDER_LINES}) JOIN ({DIM_CUSTOMERS}) ON customer_key = o_custkey
WHERE o_orderstatus = 'F' GROUP BY ALL"""

STREAM_LINE_CHECKS = """
SELECT *, CASE WHEN unknown_order + unknown_part + unknown_supplier + bad_line_status > 0
               THEN 'error' WHEN bad_return_flag > 0 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT CAST(lines.loaded_at AS DATE) AS load_day, count(*) AS line_count,
             count(l_orderkey) - count(o_orderkey) AS unknown_order,
             count(l_partkey) - count(p_partkey) AS unknown_part,
             count(l_suppkey) - count(s_suppkey) AS unknown_supplier,
             count(*) FILTER (l_returnflag NOT IN ('R', 'A')) AS bad_return_flag,
             count(*) FILTER (l_linestatus NOT IN ('P', 'F', 'O')) AS bad_line_status
      FROM src_lineitem AS lines
      LEFT JOIN src_orders ON o_orderkey = l_orderkey
      LEFT JOIN src_part ON p_partkey = l_partkey
      LEFT JOIN src_supplier ON s_suppkey = l_suppkey
      GROUP BY ALL)"""

LINE_FAILURES = """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_returnflag, l_linestatus, lines.loaded_at,
       l_orderkey IS DISTINCT FROM o_orderkey AS unknown_order,
       l_partkey IS DISTINCT FROM p_partkey AS unknown_part,
       l_suppkey IS DISTINCT FROM s_suppkey AS unknown_supplier,
       coalesce(l_returnflag NOT IN ('R', 'A'), false) AS bad_return_flag,
       coalesce(l_linestatus NOT IN ('P', 'F', 'O'), false) AS bad_line_status
FROM src_lineitem AS lines
LEFT JOIN src_orders ON o_orderkey = l_orderkey
LEFT JOIN src_part ON p_partkey = l_partkey
LEFT JOIN src_supplier ON s_suppkey = l_suppkey
WHERE unknown_order OR unknown_part OR unknown_supplier OR bad_return_flag OR bad_line_status"""

STREAM_ORDERS_UPSERT = (
    f"SELECT {COLUMNS}, change_id FROM ({USABLE}) {latest_change_sql('order_id')}"
)

STREAM_ORDERS_HISTORY = f"""
SELECT order_id, customer_id, status, order_date, platform, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY order_id ORDER BY modified_at) AS valid_to
FROM (SELECT * FROM ({USABLE}) {latest_change_sql("order_id, modified_at")})"""

STREAM_TRADE_FILES = f"""
SELECT trade_date, market_segment, count(*) AS bar_count, {VOLUMES}
FROM ({NUMBERED_BARS}) GROUP BY ALL"""
