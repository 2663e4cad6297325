"""The staging views in DuckDB SQL."""

STG_ORDERS = """
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS status_code,
       o_totalprice AS total_price, o_orderdate AS order_date, o_ordertime AS order_time,
       o_orderpriority AS priority_code, o_clerk AS clerk_name, o_shippriority AS ship_priority,
       o_comment AS comment
FROM src_orders"""

STG_LINE_ITEMS = """
SELECT md5(concat(l_orderkey, '-', l_linenumber)) AS order_item_key, l_orderkey AS order_key,
       l_partkey AS part_key, l_suppkey AS supplier_key, l_linenumber AS line_number,
       l_quantity AS quantity, l_extendedprice AS extended_price,
       l_discount AS discount_percentage, l_tax AS tax_rate,
       coalesce(flags.meaning, 'unknown') AS return_flag,
       l_returnflag IS DISTINCT FROM 'A' AS is_return, statuses.meaning AS status_code,
       l_shipdate AS ship_date, l_commitdate AS commit_date, l_receiptdate AS receipt_date,
       l_shipinstruct AS ship_instructions, l_shipmode AS ship_mode, l_comment AS comment
FROM src_lineitem
LEFT JOIN (VALUES ('R', 'returned'), ('A', 'accepted')) AS flags (code, meaning)
       ON flags.code = l_returnflag
LEFT JOIN (VALUES ('P', 'returned'), ('F', 'billed'), ('O', 'shipped')) AS statuses (code, meaning)
       ON statuses.code = l_linestatus"""

STG_CUSTOMERS = """
SELECT c_custkey AS customer_key, c_name AS name, c_address AS address, c_nationkey AS nation_key,
       c_phone AS phone_number, c_acctbal AS account_balance, c_mktsegment AS market_segment,
       c_comment AS comment
FROM src_customer"""

STG_PARTS = """
SELECT p_partkey AS part_key, p_name AS name, p_mfgr AS manufacturer, p_brand AS brand,
       p_type AS type, p_size AS size, p_container AS container, p_retailprice AS retail_price,
       p_comment AS comment
FROM src_part"""

STG_SUPPLIERS = """
SELECT s_suppkey AS supplier_key, s_name AS supplier_name, s_address AS supplier_address,
       s_nationkey AS nation_key, s_phone AS phone_number, s_acctbal AS account_balance,
       s_comment AS comment
FROM src_supplier"""

STG_PART_SUPPLIERS = """
SELECT md5(concat(ps_partkey, '-', ps_suppkey)) AS part_supplier_key, ps_partkey AS part_key,
       ps_suppkey AS supplier_key, ps_availqty AS available_quantity, ps_supplycost AS cost,
       ps_comment AS comment
FROM src_partsupp"""
