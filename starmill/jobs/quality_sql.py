"""The check suites and failure tables in DuckDB SQL."""

from typing import NamedTuple

from starmill.jobs import audits_sql, marts_sql, reports_sql, staging_sql
from starmill.sources.raw import SCHEMAS

# One CTE per model, for use in a WITH clause.
MODELS = f"""
stg_customers AS ({staging_sql.STG_CUSTOMERS}),
stg_orders AS ({staging_sql.STG_ORDERS}),
stg_line_items AS ({staging_sql.STG_LINE_ITEMS}),
stg_parts AS ({staging_sql.STG_PARTS}),
stg_suppliers AS ({staging_sql.STG_SUPPLIERS}),
stg_part_suppliers AS ({staging_sql.STG_PART_SUPPLIERS}),
stg_nations AS (SELECT n_nationkey AS nation_key FROM src_nation),
stg_regions AS (SELECT r_regionkey AS region_key FROM src_region),
order_items AS ({marts_sql.ORDER_ITEMS}),
part_suppliers AS ({marts_sql.PART_SUPPLIERS}),
dim_customers AS ({marts_sql.DIM_CUSTOMERS}),
dim_suppliers AS ({marts_sql.DIM_SUPPLIERS}),
dim_parts AS ({marts_sql.DIM_PARTS}),
fct_order_items AS ({marts_sql.FCT_ORDER_ITEMS}),
fct_orders AS ({marts_sql.FCT_ORDERS}),
time_spine AS ({marts_sql.TIME_SPINE}),
customer_tier AS ({marts_sql.CUSTOMER_TIER}),
gross_revenue AS ({reports_sql.GROSS_REVENUE}),
monthly_gross_revenue AS ({reports_sql.MONTHLY_GROSS_REVENUE}),
monthly_revenue_growth AS ({reports_sql.MONTHLY_REVENUE_GROWTH}),
revenue_by_market_segment AS ({reports_sql.REVENUE_BY_MARKET_SEGMENT}),
customer_orders AS ({reports_sql.CUSTOMER_ORDERS}),
agg_suppliers AS ({reports_sql.AGG_SUPPLIERS}),
order_items_since AS ({reports_sql.ORDER_ITEMS_SINCE})"""

# SQL literals for the status of a failing check.
ERROR, WARN = "'error'", "'warn'"


class _Check(NamedTuple):
    """A check on `model.column`, with a failure condition and the status to report on failure.

    The condition can reference `value` and `copies`, the number of rows with that value.
    """

    target: str
    name: str
    broken_if: str
    status: str = ERROR

    @property
    def failing(self) -> str:
        """SQL that selects `value` and `n_records` for each failure."""
        model, column = self.target.split(".")
        group_by_value = self.name in ("unique", "accepted_values")
        return f"""
SELECT {"DISTINCT value, copies" if group_by_value else "value, CAST(1 AS BIGINT)"} AS n_records
FROM (SELECT checked.{column} AS value, count(*) OVER (PARTITION BY value) AS copies
      FROM {model} AS checked)
WHERE {self.broken_if}"""

    @property
    def graded(self) -> str:
        model, column = self.target.split(".")
        return f"""
SELECT '{model}' AS model, '{column}' AS column_name, '{self.name}' AS check_name,
       count(*) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE {self.status} END AS status
FROM ({self.failing})"""

    @property
    def listed(self) -> str:
        model, column = self.target.split(".")
        return f"""
SELECT '{self.name}_{model}_{column}' AS test_name, '{model}' AS model_name,
       CAST(value AS VARCHAR) AS failing_value, n_records
FROM ({self.failing})"""


def _unique(target: str, status: str = ERROR) -> _Check:
    return _Check(target, "unique", "value IS NOT NULL AND copies > 1", status)


def _key(target: str, status: str = ERROR) -> tuple[_Check, _Check]:
    return _unique(target, status), _Check(target, "not_null", "value IS NULL", status)


def _accepted_values(
    target: str, values: tuple[str, ...], status: str = ERROR
) -> _Check:
    return _Check(target, "accepted_values", f"value NOT IN {values}", status)


def _relationships(target: str, parent: str) -> _Check:
    table, key = parent.split(".")
    is_orphan = f"value IS NOT NULL AND value NOT IN (SELECT {key} FROM {table})"
    return _Check(target, "relationships", is_orphan)


def _all(*queries: str) -> str:
    return "\nUNION ALL".join(queries)


def _check_results_sql(*checks: _Check) -> str:
    return _all(*(check.graded for check in checks))


_SOURCE_SUITE = (
    *_key("src_orders.o_orderkey"),
    *_key("src_customer.c_custkey", WARN),
    *_key("src_nation.n_nationkey", WARN),
    *_key("src_part.p_partkey", WARN),
    *_key("src_region.r_regionkey", WARN),
    *_key("src_supplier.s_suppkey", WARN),
    _relationships("src_orders.o_custkey", "src_customer.c_custkey"),
    _relationships("src_lineitem.l_orderkey", "src_orders.o_orderkey"),
    _relationships("src_lineitem.l_partkey", "src_part.p_partkey"),
    _relationships("src_lineitem.l_suppkey", "src_supplier.s_suppkey"),
    _relationships("src_partsupp.ps_partkey", "src_part.p_partkey"),
    _relationships("src_partsupp.ps_suppkey", "src_supplier.s_suppkey"),
    _relationships("src_supplier.s_nationkey", "src_nation.n_nationkey"),
    _relationships("src_nation.n_regionkey", "src_region.r_regionkey"),
    _accepted_values("src_lineitem.l_returnflag", ("R", "A"), WARN),
    _accepted_values("src_lineitem.l_linestatus", ("P", "F", "O")),
)

_STAGING_SUITE = (
    *_key("stg_orders.order_key"),
    *_key("stg_nations.nation_key"),
    *_key("stg_regions.region_key"),
    *_key("stg_parts.part_key"),
    *_key("stg_suppliers.supplier_key"),
    *_key("stg_part_suppliers.part_supplier_key"),
    *_key("stg_line_items.order_item_key", WARN),
    _Check("stg_customers.customer_key", "not_null", "value IS NULL"),
    _accepted_values("stg_line_items.status_code", ("returned", "billed", "shipped")),
    _accepted_values(
        "stg_line_items.return_flag",
        ("normal", "returned", "awaiting return"),
        "CASE WHEN failures > 10000 THEN 'error' WHEN failures > 1000 THEN 'warn' ELSE 'pass' END",
    ),
    _Check("stg_orders.total_price", "non_negative", "value < 0"),
    _Check("stg_suppliers.account_balance", "non_negative", "value < 0", WARN),
)

_MART_SUITE = (
    *_key("order_items.order_item_key"),
    *_key("part_suppliers.part_supplier_key"),
    *_key("dim_customers.customer_key"),
    *_key("dim_parts.part_key"),
    *_key("dim_suppliers.supplier_key"),
    *_key("fct_orders.order_key"),
    *_key("order_items_since.order_item_key"),
    *_key("fct_order_items.order_item_key", WARN),
    _unique("customer_tier.customer_key"),
    _unique("customer_orders.customer_key"),
    _unique("monthly_gross_revenue.order_month"),
    _Check("fct_order_items.nation_key", "not_null", "value IS NULL"),
    _relationships("fct_orders.customer_key", "dim_customers.customer_key"),
    _accepted_values(
        "dim_customers.region",
        ("AFRICA", "MIDDLE EAST", "ASIA", "EUROPE", "AMERICA"),
        WARN,
    ),
    _Check(
        "monthly_gross_revenue.gross_revenue", "between", "value < 1e6 OR value > 1e9"
    ),
)

SOURCE_CHECKS = _check_results_sql(*_SOURCE_SUITE)
STAGING_CHECKS = _check_results_sql(*_STAGING_SUITE)
MART_CHECKS = _check_results_sql(*_MART_SUITE)

SOURCE_TESTS = f"SELECT * EXCLUDE (model) FROM ({SOURCE_CHECKS})"
FROZEN_ORDERS_TESTS = _check_results_sql(
    *_key("src_orders_static.o_orderkey"),
    _relationships("src_orders_static.o_custkey", "src_customer.c_custkey"),
)
STAGING_TESTS = f"WITH {MODELS} {STAGING_CHECKS}"
MART_TESTS = f"WITH {MODELS} {MART_CHECKS}"

# The central failure table after running all three suites, excluding the row JSON and run time.
SUITE_FAILURES = f"WITH {MODELS} {_all(*(check.listed for check in _SOURCE_SUITE + _STAGING_SUITE + _MART_SUITE))}"

SINGULAR_TESTS = f"""
WITH failing (test_name, order_key) AS (
    SELECT 'received_before_shipped', l_orderkey FROM src_lineitem WHERE l_receiptdate < l_shipdate
    UNION ALL SELECT 'shipped_before_ordered', l_orderkey
              FROM src_lineitem JOIN src_orders ON o_orderkey = l_orderkey
              WHERE l_shipdate < o_orderdate
    UNION ALL SELECT 'line_without_offer', l_orderkey FROM src_lineitem
              ANTI JOIN src_partsupp ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
              WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
    UNION ALL SELECT 'total_differs_from_lines', order_key
              FROM ({audits_sql.ORDER_TOTAL_RECONCILIATION}) WHERE reason = 'mismatch')
SELECT tests.test_name, severity, count(failing.test_name) AS failures,
       count(DISTINCT order_key) AS affected_orders, if(failures = 0, 'pass', severity) AS status
FROM (VALUES ('received_before_shipped', 'error'), ('shipped_before_ordered', 'warn'),
             ('line_without_offer', 'error'), ('total_differs_from_lines', 'warn'))
     AS tests (test_name, severity)
LEFT JOIN failing ON failing.test_name = tests.test_name GROUP BY tests.test_name, severity"""


def _is_orphan_sql(column: str, key: str, parent: str) -> str:
    valid_keys_sql = f"SELECT {key} FROM {parent} WHERE outcome = 'kept'"
    return f"{column} IS NOT NULL AND {column} NOT IN ({valid_keys_sql})"


def _is_duplicate_sql(table: str, key: str) -> str:
    columns = ["loaded_at", *SCHEMAS[table].split()[::2]]
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in columns)
    return f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) > 1"


def _quarantine_cte(name: str, amount: str = "NULL", **rules: str) -> str:
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    return f"""
{name} AS (SELECT *, 'src_{name}' AS table_name, CAST({amount} AS DECIMAL(12,2)) AS value,
                  CASE {cases} WHEN true THEN 'kept' END AS outcome FROM src_{name})"""


_QUARANTINE_RULES = {
    "region": {},
    "part": {},
    "nation": {
        "orphan": f"n_regionkey IS NULL OR {_is_orphan_sql('n_regionkey', 'r_regionkey', 'region')}"
    },
    "supplier": {
        "orphan": f"s_nationkey IS NULL OR {_is_orphan_sql('s_nationkey', 'n_nationkey', 'nation')}"
    },
    "customer": {
        "repeated": _is_duplicate_sql("src_customer", "c_custkey"),
        "orphan": f"c_nationkey IS NULL OR {_is_orphan_sql('c_nationkey', 'n_nationkey', 'nation')}",
    },
    "orders": {
        "amount": "o_totalprice",
        "invalid": "o_totalprice < 0",
        "orphan": _is_orphan_sql("o_custkey", "c_custkey", "customer"),
    },
    "partsupp": {
        "amount": "ps_supplycost",
        "repeated": _is_duplicate_sql("src_partsupp", "ps_partkey, ps_suppkey"),
        "invalid": "ps_supplycost < 0",
        "orphan": f"""{_is_orphan_sql("ps_partkey", "p_partkey", "part")}
                      OR {_is_orphan_sql("ps_suppkey", "s_suppkey", "supplier")}""",
    },
    "lineitem": {
        "amount": "l_extendedprice",
        "repeated": _is_duplicate_sql("src_lineitem", "l_orderkey, l_linenumber"),
        "invalid": "l_quantity < 0 OR l_linestatus NOT IN ('P', 'F', 'O')",
        "orphan": f"""{_is_orphan_sql("l_orderkey", "o_orderkey", "orders")}
                      OR {_is_orphan_sql("l_partkey", "p_partkey", "part")}
                      OR {_is_orphan_sql("l_suppkey", "s_suppkey", "supplier")}""",
    },
}

SOURCE_QUARANTINE = f"""
WITH {", ".join(_quarantine_cte(name, **rules) for name, rules in _QUARANTINE_RULES.items())}
SELECT table_name, outcome, count(*) AS row_count, sum(value) AS amount
FROM ({_all(*(f" SELECT table_name, outcome, value FROM {name}" for name in _QUARANTINE_RULES))})
GROUP BY ALL"""

QUALITY_GATE = """
WITH counts (position, failures) AS (
    SELECT 1, count(*) FROM (SELECT 1 FROM src_orders GROUP BY o_orderkey HAVING count(*) > 1)
    UNION ALL SELECT 2, count(*) FROM src_lineitem WHERE l_quantity < 0
    UNION ALL SELECT 3, count(*) FROM src_partsupp WHERE ps_supplycost < 0
    UNION ALL SELECT 4, count(*) FROM src_orders WHERE o_totalprice < 0
    UNION ALL SELECT 5, count(l_orderkey)
              FROM src_lineitem ANTI JOIN src_orders ON o_orderkey = l_orderkey)
SELECT *, concat('TEST ', position, ': ', if(failures = 0, 'PASS', 'FAIL')) AS message
FROM counts
WHERE position <= coalesce((SELECT min(position) FROM counts WHERE failures > 0), 5)"""


def _failure_json_sql(*columns: str) -> str:
    fields = (
        f"""'"{name}":' || coalesce(CAST({name} AS VARCHAR), 'null')"""
        for name in columns
    )
    return f"'{{' || concat_ws(',', {', '.join(fields)}) || '}}' AS test_failures_json"


def _line_and_price_failures(load_filter: str) -> str:
    return f"""
SELECT 'unique_line' AS test_name, 'src_lineitem' AS model_name,
       {_failure_json_sql("l_orderkey", "l_linenumber", "n_records")}
FROM (SELECT l_orderkey, l_linenumber, count(*) AS n_records
      FROM src_lineitem WHERE {load_filter} GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'order_price_non_negative', 'src_orders', {_failure_json_sql("o_orderkey", "o_custkey", "o_totalprice")}
FROM src_orders WHERE {load_filter} AND o_totalprice < 0"""


def _all_failures(load_filter: str) -> str:
    return f"""
{_line_and_price_failures(load_filter)}
UNION ALL
SELECT 'order_has_customer', 'src_orders', {_failure_json_sql("o_orderkey", "o_custkey")}
FROM src_orders ANTI JOIN (SELECT * FROM src_customer WHERE {load_filter}) ON c_custkey = o_custkey
WHERE {load_filter} AND o_custkey IS NOT NULL
UNION ALL
SELECT 'supplier_balance_non_negative', 'src_supplier',
       {_failure_json_sql("s_suppkey", "s_nationkey", "s_acctbal")}
FROM src_supplier WHERE {load_filter} AND s_acctbal < 0"""


FAILURE_CENTRAL = f"""
SELECT *, TIMESTAMP '2025-03-01 06:00:00' AS _timestamp FROM ({_all_failures("true")})"""


def _keyed_failures(as_of: str) -> str:
    """Return SQL that keys failures on their first JSON field, or first two for `unique_line`."""
    return f"""
SELECT test_name, model_name, test_failures_json AS shown,
       string_split(shown, ',')[:if(test_name = 'unique_line', 2, 1)] AS key
FROM ({_all_failures(f"loaded_at <= TIMESTAMP '{as_of}'")})"""


FAILURE_CHANGES = f"""
SELECT CASE WHEN earlier.shown IS NULL THEN 'new' WHEN later.shown IS NULL THEN 'gone'
            ELSE 'changed' END AS change,
       test_name, model_name, coalesce(later.shown, earlier.shown) AS test_failures_json
FROM ({_keyed_failures("2025-01-31 06:00:00")}) AS earlier
FULL JOIN ({_keyed_failures("2025-03-01 06:00:00")}) AS later USING (test_name, model_name, key)
WHERE earlier.shown IS DISTINCT FROM later.shown"""

FAILURE_HISTORY = _all(
    *(
        f"""
SELECT md5(concat_ws('-', test_name, test_failures_json, '{run_time}')) AS sk_id, *,
       TIMESTAMP '{run_time}' AS _timestamp
FROM ({_line_and_price_failures(f"loaded_at <= TIMESTAMP '{run_time}'")})"""
        for run_time in ("2025-01-31 06:00:00", "2025-03-01 06:00:00")
    )
)

LAST_LOADS = _all(
    *(
        f" SELECT 'src_{name}' AS table_name, max(loaded_at) AS max_loaded_at FROM src_{name}"
        for name in "orders lineitem customer supplier part partsupp nation region".split()
    )
)

SOURCE_FRESHNESS = f"""
SELECT *, (epoch_us(TIMESTAMP '2025-03-01 06:00:00') - epoch_us(max_loaded_at)) / 36e8 AS age_hours,
       if(age_hours <= 12, 'pass', 'warn') AS status
FROM ({LAST_LOADS})"""
