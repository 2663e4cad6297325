"""Staging models that rename raw columns to business names, preserving all rows and values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmill.functions.keys import surrogate_key

# Raw column names mapped to business names, per table.
CUSTOMER_COLUMN_MAP = {
    "c_custkey": "customer_key",
    "c_name": "name",
    "c_address": "address",
    "c_nationkey": "nation_key",
    "c_phone": "phone_number",
    "c_acctbal": "account_balance",
    "c_mktsegment": "market_segment",
    "c_comment": "comment",
}
ORDER_COLUMN_MAP = {
    "o_orderkey": "order_key",
    "o_custkey": "customer_key",
    "o_orderstatus": "status_code",
    "o_totalprice": "total_price",
    "o_orderdate": "order_date",
    "o_ordertime": "order_time",
    "o_orderpriority": "priority_code",
    "o_clerk": "clerk_name",
    "o_shippriority": "ship_priority",
    "o_comment": "comment",
}
LINE_SALE_COLUMN_MAP = {
    "l_orderkey": "order_key",
    "l_partkey": "part_key",
    "l_suppkey": "supplier_key",
    "l_linenumber": "line_number",
    "l_quantity": "quantity",
    "l_extendedprice": "extended_price",
    "l_discount": "discount_percentage",
    "l_tax": "tax_rate",
}
LINE_SHIPPING_COLUMN_MAP = {
    "l_shipdate": "ship_date",
    "l_commitdate": "commit_date",
    "l_receiptdate": "receipt_date",
    "l_shipinstruct": "ship_instructions",
    "l_shipmode": "ship_mode",
    "l_comment": "comment",
}
PART_COLUMN_MAP = {
    "p_partkey": "part_key",
    "p_name": "name",
    "p_mfgr": "manufacturer",
    "p_brand": "brand",
    "p_type": "type",
    "p_size": "size",
    "p_container": "container",
    "p_retailprice": "retail_price",
    "p_comment": "comment",
}
SUPPLIER_COLUMN_MAP = {
    "s_suppkey": "supplier_key",
    "s_name": "supplier_name",
    "s_address": "supplier_address",
    "s_nationkey": "nation_key",
    "s_phone": "phone_number",
    "s_acctbal": "account_balance",
    "s_comment": "comment",
}
OFFER_COLUMN_MAP = {
    "ps_partkey": "part_key",
    "ps_suppkey": "supplier_key",
    "ps_availqty": "available_quantity",
    "ps_supplycost": "cost",
    "ps_comment": "comment",
}
NATION_COLUMN_MAP = {
    "n_nationkey": "nation_key",
    "n_name": "name",
    "n_regionkey": "region_key",
    "n_comment": "comment",
}
REGION_COLUMN_MAP = {
    "r_regionkey": "region_key",
    "r_name": "name",
    "r_comment": "comment",
}

# Labels for the one-letter codes on order lines.
RETURN_FLAGS = {"R": "returned", "A": "accepted"}
LINE_STATUSES = {"P": "returned", "F": "billed", "O": "shipped"}

# The natural keys used to build the surrogate keys `order_item_key` and `part_supplier_key`.
LINE_KEY = ("order_key", "line_number")
OFFER_KEY = ("part_key", "supplier_key")


def _build_rename_exprs(column_map: Mapping[str, str]) -> list[str]:
    return [f"{raw} AS {business}" for raw, business in column_map.items()]


def _build_case_expr(
    column: str, labels: Mapping[str, str], otherwise: str = "NULL"
) -> str:
    cases = " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in labels.items())
    return f"CASE {column} {cases} ELSE {otherwise} END"


def customers(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*_build_rename_exprs(CUSTOMER_COLUMN_MAP))


def orders(raw: DataFrame, *keep: str) -> DataFrame:
    """Stage order headers. `keep` lists raw columns to pass through, such as `loaded_at`."""
    return raw.selectExpr(*_build_rename_exprs(ORDER_COLUMN_MAP), *keep)


def line_items(raw: DataFrame, *keep: str) -> DataFrame:
    """Stage lines with a surrogate key and code labels. `is_return` is true unless accepted."""
    return_flag = _build_case_expr("l_returnflag", RETURN_FLAGS, otherwise="'unknown'")
    lines = raw.selectExpr(
        *_build_rename_exprs(LINE_SALE_COLUMN_MAP),
        f"{return_flag} AS return_flag",
        f"{return_flag} <> 'accepted' AS is_return",
        f"{_build_case_expr('l_linestatus', LINE_STATUSES)} AS status_code",
        *_build_rename_exprs(LINE_SHIPPING_COLUMN_MAP),
        *keep,
    )
    return lines.select(surrogate_key(*LINE_KEY).alias("order_item_key"), "*")


def parts(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*_build_rename_exprs(PART_COLUMN_MAP))


def suppliers(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*_build_rename_exprs(SUPPLIER_COLUMN_MAP))


def offers(raw: DataFrame) -> DataFrame:
    """Stage supply offers with a surrogate key built from the part and supplier keys."""
    key = surrogate_key(*OFFER_KEY).alias("part_supplier_key")
    return raw.selectExpr(*_build_rename_exprs(OFFER_COLUMN_MAP)).select(key, "*")


def nations(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*_build_rename_exprs(NATION_COLUMN_MAP))


def regions(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*_build_rename_exprs(REGION_COLUMN_MAP))
