"""Data quality check suites for sources, staging models and marts."""

from __future__ import annotations

from starmill.models import oddities
from starmill.models.staging import LINE_KEY, OFFER_KEY
from starmill.operators.checks import (
    AcceptedValues,
    Between,
    Check,
    NonNegative,
    NotNull,
    Relationship,
    SingularCheck,
    Unique,
)

# Maps each surrogate key to the natural key columns it is derived from.
KEY_PARTS = {"order_item_key": LINE_KEY, "part_supplier_key": OFFER_KEY}


def unique(model: str, column: str, severity: str = "error") -> Check:
    """Create a `Unique` check, using the natural key columns if `column` is a surrogate key."""
    return Unique(model, column, KEY_PARTS.get(column, ()), severity=severity)


def primary_key_checks(
    model: str, column: str, severity: str = "error"
) -> tuple[Check, Check]:
    """Return the uniqueness and not-null checks for a primary key column."""
    return unique(model, column, severity), NotNull(model, column, severity=severity)


ORDER_CUSTOMER_FK = Relationship("src_orders", "o_custkey", "src_customer", "c_custkey")
LINE_ORDER_FK = Relationship("src_lineitem", "l_orderkey", "src_orders", "o_orderkey")
LINE_PART_FK = Relationship("src_lineitem", "l_partkey", "src_part", "p_partkey")
LINE_SUPPLIER_FK = Relationship(
    "src_lineitem", "l_suppkey", "src_supplier", "s_suppkey"
)

SOURCE_RELATIONSHIPS = (
    ORDER_CUSTOMER_FK,
    LINE_ORDER_FK,
    LINE_PART_FK,
    LINE_SUPPLIER_FK,
    Relationship("src_partsupp", "ps_partkey", "src_part", "p_partkey"),
    Relationship("src_partsupp", "ps_suppkey", "src_supplier", "s_suppkey"),
    Relationship("src_supplier", "s_nationkey", "src_nation", "n_nationkey"),
    Relationship("src_nation", "n_regionkey", "src_region", "r_regionkey"),
)

# Accepted values for categorical columns.
RAW_RETURN_FLAG_CHECK = AcceptedValues(
    "src_lineitem", "l_returnflag", ("R", "A"), severity="warn"
)
RAW_LINE_STATUS_CHECK = AcceptedValues("src_lineitem", "l_linestatus", ("P", "F", "O"))
LINE_STATUS_CHECK = AcceptedValues(
    "stg_line_items", "status_code", ("returned", "billed", "shipped")
)
RETURN_FLAG_CHECK = AcceptedValues(
    "stg_line_items",
    "return_flag",
    ("normal", "returned", "awaiting return"),
    warn_above=1_000,
    error_above=10_000,
)
REGION_CHECK = AcceptedValues(
    "dim_customers",
    "region",
    ("AFRICA", "MIDDLE EAST", "ASIA", "EUROPE", "AMERICA"),
    severity="warn",
)

ORDER_TOTAL_CHECK = NonNegative("stg_orders", "total_price")
SUPPLIER_BALANCE_CHECK = NonNegative(
    "stg_suppliers", "account_balance", severity="warn"
)
MONTHLY_REVENUE_CHECK = Between(
    "monthly_gross_revenue", "gross_revenue", 1_000_000, 1_000_000_000
)

SOURCE_CHECKS = (
    *primary_key_checks("src_orders", "o_orderkey"),
    *primary_key_checks("src_customer", "c_custkey", "warn"),
    *primary_key_checks("src_nation", "n_nationkey", "warn"),
    *primary_key_checks("src_part", "p_partkey", "warn"),
    *primary_key_checks("src_region", "r_regionkey", "warn"),
    *primary_key_checks("src_supplier", "s_suppkey", "warn"),
    *SOURCE_RELATIONSHIPS,
    RAW_RETURN_FLAG_CHECK,
    RAW_LINE_STATUS_CHECK,
)

FROZEN_ORDER_CHECKS = (
    *primary_key_checks("src_orders_static", "o_orderkey"),
    Relationship("src_orders_static", "o_custkey", "src_customer", "c_custkey"),
)

STAGING_CHECKS = (
    *primary_key_checks("stg_orders", "order_key"),
    *primary_key_checks("stg_nations", "nation_key"),
    *primary_key_checks("stg_regions", "region_key"),
    *primary_key_checks("stg_parts", "part_key"),
    *primary_key_checks("stg_suppliers", "supplier_key"),
    *primary_key_checks("stg_part_suppliers", "part_supplier_key"),
    *primary_key_checks("stg_line_items", "order_item_key", "warn"),
    NotNull("stg_customers", "customer_key"),
    LINE_STATUS_CHECK,
    RETURN_FLAG_CHECK,
    ORDER_TOTAL_CHECK,
    SUPPLIER_BALANCE_CHECK,
)

MART_CHECKS = (
    *primary_key_checks("order_items", "order_item_key"),
    *primary_key_checks("part_suppliers", "part_supplier_key"),
    *primary_key_checks("dim_customers", "customer_key"),
    *primary_key_checks("dim_parts", "part_key"),
    *primary_key_checks("dim_suppliers", "supplier_key"),
    *primary_key_checks("fct_orders", "order_key"),
    *primary_key_checks("order_items_since", "order_item_key"),
    *primary_key_checks("fct_order_items", "order_item_key", "warn"),
    Unique("customer_tier", "customer_key"),
    Unique("customer_orders", "customer_key"),
    Unique("monthly_gross_revenue", "order_month"),
    NotNull("fct_order_items", "nation_key"),
    Relationship("fct_orders", "customer_key", "dim_customers", "customer_key"),
    REGION_CHECK,
    MONTHLY_REVENUE_CHECK,
)

MODEL_CHECKS = STAGING_CHECKS + MART_CHECKS

SINGULAR_CHECKS = (
    SingularCheck("stg_line_items", "order_key", oddities.received_before_shipped),
    SingularCheck(
        "stg_line_items",
        "order_key",
        oddities.line_without_offer,
        ("stg_part_suppliers",),
    ),
    SingularCheck(
        "stg_line_items",
        "order_key",
        oddities.shipped_before_ordered,
        ("stg_orders",),
        severity="warn",
    ),
    SingularCheck(
        "stg_orders",
        "order_key",
        oddities.total_differs_from_lines,
        ("stg_line_items",),
        severity="warn",
    ),
)

SUITES = {
    "source": SOURCE_CHECKS,
    "frozen_orders": FROZEN_ORDER_CHECKS,
    "staging": STAGING_CHECKS,
    "mart": MART_CHECKS,
    "singular": SINGULAR_CHECKS,
}

# Checks that must pass before anything is published, in evaluation order.
BLOCKING_CHECKS = (
    Unique("src_orders", "o_orderkey"),
    NonNegative("src_lineitem", "l_quantity"),
    NonNegative("src_partsupp", "ps_supplycost"),
    NonNegative("src_orders", "o_totalprice"),
    LINE_ORDER_FK,
)

# Source checks applied to streaming line items, keyed by the name of their failure count.
STREAMING_LINE_CHECKS = {
    "unknown_order": LINE_ORDER_FK,
    "unknown_part": LINE_PART_FK,
    "unknown_supplier": LINE_SUPPLIER_FK,
    "bad_return_flag": RAW_RETURN_FLAG_CHECK,
    "bad_line_status": RAW_LINE_STATUS_CHECK,
}

# Columns required for a line item to be usable.
REQUIRED_LINE_COLUMNS = (
    "l_orderkey",
    "l_partkey",
    "l_suppkey",
    "l_linenumber",
    "l_quantity",
    "l_extendedprice",
)

# Checks whose failing rows are stored. Each name maps to the check, the key columns that identify
# a failure, and the additional columns to store.
TRACKED_CHECKS = {
    "unique_line": (
        Unique("src_lineitem", "order_item_key", ("l_orderkey", "l_linenumber")),
        ("l_orderkey", "l_linenumber"),
        ("n_records",),
    ),
    "order_has_customer": (ORDER_CUSTOMER_FK, ("o_orderkey",), ("o_custkey",)),
    "order_price_non_negative": (
        NonNegative("src_orders", "o_totalprice"),
        ("o_orderkey",),
        ("o_custkey", "o_totalprice"),
    ),
    "supplier_balance_non_negative": (
        NonNegative("src_supplier", "s_acctbal"),
        ("s_suppkey",),
        ("s_nationkey", "s_acctbal"),
    ),
}
