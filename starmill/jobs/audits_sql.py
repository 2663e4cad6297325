"""DuckDB reference queries for the table diff and reconciliation jobs."""

from starmill.jobs.marts_sql import (
    AMOUNTS,
    CUSTOMER_TIER,
    ORDER_LINES,
    PART_SUPPLIERS,
    TIER,
)

CHECK_EQUALITY = """
WITH live AS (SELECT * EXCLUDE (o_ordertime, loaded_at) FROM src_orders)
SELECT 'live' AS side, count(*) AS surplus, *
FROM (SELECT * FROM live EXCEPT ALL SELECT * FROM src_orders_static) GROUP BY ALL
UNION ALL
SELECT 'static', count(*), *
FROM (SELECT * FROM src_orders_static EXCEPT ALL SELECT * FROM live) GROUP BY ALL"""

ORDER_COLUMN_DIFF = "\nUNION ALL ".join(
    f"""
SELECT '{name}' AS column_name,
       count(*) FILTER (matched AND a IS NOT DISTINCT FROM b) AS equal_rows,
       count(*) FILTER (matched AND a <> b) AS differing_rows,
       count(b) FILTER (matched AND a IS NULL) AS null_in_live,
       count(a) FILTER (matched AND b IS NULL) AS null_in_static,
       count(*) - count(frozen_key) AS only_live, count(*) - count(live_key) AS only_static
FROM (SELECT live.o_orderkey AS live_key, frozen.o_orderkey AS frozen_key,
             live_key = frozen_key AS matched, live.{name} AS a, frozen.{name} AS b
      FROM src_orders AS live
      FULL JOIN (SELECT DISTINCT * FROM src_orders_static) AS frozen USING (o_orderkey))"""
    for name in """o_custkey o_orderstatus o_totalprice o_orderdate o_orderpriority o_clerk
                   o_shippriority o_comment""".split()
)

COMPARE_CUSTOMER_TIERS = f"""
WITH frozen AS (
    SELECT *, {TIER} AS tier_name
    FROM (SELECT c_custkey AS customer_key, sum(o_totalprice) AS lifetime_value
          FROM src_orders_static JOIN src_customer ON c_custkey = o_custkey GROUP BY ALL))
SELECT customer_key,
       CASE WHEN frozen.customer_key IS NULL THEN 'added'
            WHEN live.customer_key IS NULL THEN 'removed' ELSE 'modified' END AS change,
       frozen.lifetime_value AS old_value, live.lifetime_value AS new_value,
       frozen.tier_name AS old_tier, live.tier_name AS new_tier
FROM frozen FULL JOIN ({CUSTOMER_TIER}) AS live USING (customer_key)
WHERE change <> 'modified' OR old_value IS DISTINCT FROM new_value"""

ORDER_TOTAL_RECONCILIATION = f"""
SELECT *, total_price - line_net AS difference,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN difference IS NULL THEN 'missing_amount'
            WHEN abs(difference) > 0.01 * line_count THEN 'mismatch' END AS reason
FROM (SELECT o_orderkey AS order_key, o_totalprice AS total_price,
             count(l_orderkey) AS line_count, sum(net) AS line_net
      FROM src_orders LEFT JOIN (SELECT *, {AMOUNTS} FROM src_lineitem) ON l_orderkey = o_orderkey
      GROUP BY ALL)
WHERE reason IS NOT NULL"""

FACT_RECONCILIATION = f"""
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month, count(*) AS line_count,
       count(*) FILTER (matches = 0) AS dropped_lines,
       count(*) FILTER (matches > 1) AS multiplied_lines,
       sum(net) AS order_revenue, sum(net * nullif(matches, 0)) AS item_revenue
FROM (SELECT *, (SELECT count(*) FROM ({PART_SUPPLIERS})
                 WHERE part_key = l_partkey AND supplier_key = l_suppkey) AS matches
      FROM ({ORDER_LINES}))
GROUP BY ALL"""
