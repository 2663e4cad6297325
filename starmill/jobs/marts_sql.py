"""DuckDB SQL equivalents of the dimension, fact and calendar models."""

from starmill.jobs.staging_sql import (
    STG_CUSTOMERS,
    STG_LINE_ITEMS,
    STG_ORDERS,
    STG_PART_SUPPLIERS,
    STG_PARTS,
    STG_SUPPLIERS,
)

# Discount, tax and net amount expressions for a SELECT list over `src_lineitem`.
AMOUNTS = """
    CAST(-l_extendedprice * l_discount AS DECIMAL(16,3)) AS discount,
    CAST(CAST(l_extendedprice + discount AS DECIMAL(30,3)) * l_tax AS DECIMAL(16,3)) AS tax,
    CAST(l_extendedprice + discount + tax AS DECIMAL(16,3)) AS net"""

# Raw line items joined to raw orders, with the derived amounts and both load timestamps.
ORDER_LINES = f"""
SELECT lines.* EXCLUDE (loaded_at), orders.* EXCLUDE (loaded_at), {AMOUNTS},
       lines.loaded_at AS line_loaded_at, orders.loaded_at AS order_loaded_at
FROM src_lineitem AS lines JOIN src_orders AS orders ON o_orderkey = l_orderkey"""

# DuckDB divides decimals in floating point, so compute the unit price with integer arithmetic.
ORDER_ITEMS = f"""
SELECT order_item_key, order_key, o_custkey AS customer_key, part_key, supplier_key,
       o_orderdate AS order_date, o_orderstatus AS order_status_code, return_flag, line_number,
       status_code AS order_item_status_code, ship_date, commit_date, receipt_date, ship_mode,
       extended_price, quantity,
       CAST(sign(cents) * sign(hundredths)
            * ((2000 * abs(cents) + abs(hundredths)) // (2 * abs(hundredths)))
            * 0.001 AS DECIMAL(16,3)) AS base_price,
       discount_percentage,
       CAST(base_price * paid_share AS DECIMAL(16,3)) AS discounted_price,
       extended_price AS gross_item_sales_amount,
       CAST(extended_price * paid_share AS DECIMAL(16,3)) AS discounted_item_sales_amount,
       CAST(extended_price * (paid_share - 1) AS DECIMAL(16,3)) AS item_discount_amount,
       tax_rate,
       CAST(CAST(extended_price + item_discount_amount AS DECIMAL(30,3)) * tax_rate
            AS DECIMAL(16,3)) AS item_tax_amount,
       CAST(extended_price + item_discount_amount + item_tax_amount
            AS DECIMAL(16,3)) AS net_item_sales_amount
FROM (SELECT *, CAST(extended_price * 100 AS BIGINT) AS cents,
             nullif(CAST(quantity * 100 AS BIGINT), 0) AS hundredths,
             CAST(1 - discount_percentage AS DECIMAL(20,2)) AS paid_share
      FROM ({STG_LINE_ITEMS}))
JOIN src_orders ON o_orderkey = order_key"""

PART_SUPPLIERS = f"""
SELECT part_supplier_key, part_key, name AS part_name, manufacturer, brand, type AS part_type,
       size AS part_size, container, retail_price, supplier_key, supplier_name, supplier_address,
       phone_number, account_balance, nation_key, available_quantity, cost
FROM ({STG_PART_SUPPLIERS})
JOIN ({STG_PARTS}) USING (part_key)
JOIN ({STG_SUPPLIERS}) USING (supplier_key)"""

GEOGRAPHY = """
SELECT n_nationkey AS nation_key, n_name AS nation, r_name AS region
FROM src_nation JOIN src_region ON r_regionkey = n_regionkey"""

DIM_CUSTOMERS = f"""
SELECT customer_key, name, address, nation, region, phone_number, account_balance, market_segment
FROM ({STG_CUSTOMERS}) JOIN ({GEOGRAPHY}) USING (nation_key)"""

DIM_SUPPLIERS = f"""
SELECT supplier_key, supplier_name, supplier_address, nation, region, phone_number, account_balance
FROM ({STG_SUPPLIERS}) JOIN ({GEOGRAPHY}) USING (nation_key)"""

DIM_PARTS = f"""
SELECT part_key, manufacturer, name, brand, type, size, container, retail_price
FROM ({STG_PARTS})"""

FCT_ORDER_ITEMS = f"""
SELECT order_item_key, order_key, order_date, customer_key, part_key, supplier_key,
       order_item_status_code, return_flag, line_number, ship_date, commit_date, receipt_date,
       ship_mode, cost AS supplier_cost, base_price, discount_percentage, discounted_price,
       tax_rate, nation_key, 1 AS order_item_count, quantity, gross_item_sales_amount,
       discounted_item_sales_amount, item_discount_amount, item_tax_amount, net_item_sales_amount
FROM ({ORDER_ITEMS}) JOIN ({PART_SUPPLIERS}) USING (part_key, supplier_key)"""

FCT_ORDERS = f"""
SELECT order_key, order_date, customer_key, status_code, priority_code, clerk_name, ship_priority,
       1 AS order_count, count(*) FILTER (l_returnflag = 'R') AS return_count,
       sum(l_extendedprice) AS gross_item_sales_amount, sum(discount) AS item_discount_amount,
       sum(tax) AS item_tax_amount, sum(net) AS net_item_sales_amount
FROM ({STG_ORDERS}) JOIN (SELECT *, {AMOUNTS} FROM src_lineitem) ON l_orderkey = order_key
GROUP BY ALL"""

# Map `lifetime_value` to a tier using the upper bound of each range.
TIER = """
    CASE WHEN lifetime_value <= 200000 THEN 'tier1' WHEN lifetime_value <= 999999 THEN 'tier4'
         WHEN lifetime_value < 1000000 THEN NULL WHEN lifetime_value <= 1999999 THEN 'tier3'
         WHEN lifetime_value > 2000000 THEN 'tier2' END"""

CUSTOMER_TIER = f"""
SELECT *, {TIER} AS tier_name
FROM (SELECT c_custkey AS customer_key, sum(o_totalprice) AS lifetime_value
      FROM src_orders JOIN src_customer ON c_custkey = o_custkey GROUP BY ALL)"""

TIME_SPINE = """
WITH run AS (
    SELECT CAST(timezone('America/Los_Angeles', timezone('UTC', max(loaded_at))) AS DATE) AS today
    FROM src_orders)
SELECT CAST(day AS DATE) AS date_day,
       CAST(date_trunc('quarter', day) AS DATE) AS almost_fiscal_quarter
FROM (SELECT unnest(generate_series(today - 3650, today, INTERVAL 1 DAY)) AS day FROM run)"""

ALL_DAYS = """
SELECT CAST(unnest(range(DATE '1992-01-01', run_date + INTERVAL 1 YEAR, INTERVAL 1 DAY))
            AS DATE) AS date_day
FROM (SELECT CAST(max(loaded_at) AS DATE) AS run_date FROM src_orders)"""
