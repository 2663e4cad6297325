"""DuckDB SQL equivalents of the jobs that list data quality failures."""

from starmill.jobs.marts_sql import DIM_CUSTOMERS
from starmill.jobs.reports_sql import MONTHLY_GROSS_REVENUE
from starmill.jobs.staging_sql import STG_LINE_ITEMS, STG_PART_SUPPLIERS

CHECK_UNIQUE = f"""
WITH keys (column_name, unique_field) AS (
    SELECT 'order_item_key', order_item_key FROM ({STG_LINE_ITEMS})
    UNION ALL SELECT 'part_supplier_key', part_supplier_key FROM ({STG_PART_SUPPLIERS})
    UNION ALL SELECT 'customer_key', CAST(c_custkey AS VARCHAR) FROM src_customer)
SELECT column_name, unique_field, count(*) AS n_records
FROM keys GROUP BY ALL HAVING count(*) > 1"""

CHECK_NOT_NULL = "\nUNION ALL ".join(
    f"""SELECT '{column}' AS column_name, l_orderkey, l_linenumber, l_partkey, l_suppkey, loaded_at
        FROM src_lineitem WHERE {column} IS NULL"""
    for column in "l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice".split()
)

CHECK_ACCEPTED_VALUES = f"""
WITH unexpected (column_name, value_field) AS (
    SELECT 'l_returnflag', l_returnflag FROM src_lineitem WHERE l_returnflag NOT IN ('R', 'A')
    UNION ALL
    SELECT 'l_linestatus', l_linestatus FROM src_lineitem WHERE l_linestatus NOT IN ('P', 'F', 'O')
    UNION ALL
    SELECT 'return_flag', return_flag FROM ({STG_LINE_ITEMS})
    WHERE return_flag NOT IN ('normal', 'returned', 'awaiting return')
    UNION ALL
    SELECT 'region', region FROM ({DIM_CUSTOMERS})
    WHERE region NOT IN ('AFRICA', 'MIDDLE EAST', 'ASIA', 'EUROPE', 'AMERICA'))
SELECT column_name, value_field, count(*) AS n_records FROM unexpected GROUP BY ALL"""

CHECK_RELATIONSHIPS = "\nUNION ALL ".join(
    f"""SELECT '{foreign_key}' AS column_name, {foreign_key} AS from_field, count(*) AS n_records
        FROM {child} ANTI JOIN {parent} ON {parent_key} = {foreign_key}
        WHERE {foreign_key} IS NOT NULL GROUP BY {foreign_key}"""
    for child, foreign_key, parent, parent_key in (
        ("src_orders", "o_custkey", "src_customer", "c_custkey"),
        ("src_lineitem", "l_orderkey", "src_orders", "o_orderkey"),
        ("src_lineitem", "l_partkey", "src_part", "p_partkey"),
        ("src_lineitem", "l_suppkey", "src_supplier", "s_suppkey"),
        ("src_partsupp", "ps_partkey", "src_part", "p_partkey"),
        ("src_partsupp", "ps_suppkey", "src_supplier", "s_suppkey"),
        ("src_supplier", "s_nationkey", "src_nation", "n_nationkey"),
        ("src_nation", "n_regionkey", "src_region", "r_regionkey"),
    )
)

CHECK_NON_NEGATIVE = """
SELECT 'total_price' AS column_name, o_orderkey AS row_key, o_totalprice AS amount,
       'error' AS severity
FROM src_orders WHERE o_totalprice < 0
UNION ALL
SELECT 'account_balance', s_suppkey, s_acctbal, 'warn' FROM src_supplier WHERE s_acctbal < 0"""

CHECK_MONTHLY_REVENUE_RANGE = f"""
SELECT *, if(gross_revenue < 1000000, 'below', 'above') AS side
FROM ({MONTHLY_GROSS_REVENUE}) WHERE gross_revenue NOT BETWEEN 1000000 AND 1000000000"""
