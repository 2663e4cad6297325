"""DuckDB reference queries for the shared column functions."""

AMOUNTS_IN_DOLLARS = """
SELECT change_id, amount_cents, try_cast(amount_cents * 0.01 AS DECIMAL(16,2)) AS amount_dollars,
       try_cast(amount_cents * 0.01 AS DECIMAL(16,0)) AS whole_dollars
FROM order_feed"""

PART_AREAS = """
SELECT p_partkey AS part_key, p_size AS radius, pi() * power(p_size, 2) AS area FROM src_part"""

MISSING_COMMENT_MARKERS = """
SELECT o_orderkey AS order_key, if(o_comment IS NULL, 'string was null', NULL) AS marker
FROM src_orders"""
